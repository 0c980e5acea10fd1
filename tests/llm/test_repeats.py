import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_every_nth_word,
    generate_text,
)
from tillroll.llm import repeats
from tillroll.llm.burrows_wheeler import merge, transform
from tillroll.llm.repeats import remove_duplicate_substrings


def reference_remove_repeats(texts, length):
    """Return each text's removed spans and kept bytes, using a set of all previously seen windows."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def to_result_tuples(rows):
    return [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]


def assert_matches_reference(spark, texts, length, **options):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, texts), length, **options
    ).orderBy("doc_id")
    assert to_result_tuples(result_df.collect()) == reference_remove_repeats(
        texts, length
    )


SHARD_STRATEGY = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=40
).map(bytes)


@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=5), st.integers(1, 30))
@settings(deadline=None, max_examples=300)
def test_bwt_merge_returns_rotation_order_and_lcp_array(shards, depth):
    transforms = [transform(np.frombuffer(shard, np.uint8), depth) for shard in shards]
    prefixes = [
        (shard * (depth + 1))[start : start + depth]
        for shard, transformed in zip(shards, transforms)
        for start in transformed.starts
    ]
    merged = merge([transformed.symbols for transformed in transforms], depth)
    assert merged.rows.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    prefixes.sort()
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp


@pytest.mark.parametrize("length", [1, 9, 25, 100])
def test_handles_duplicates_near_duplicates_and_overlaps(spark, length):
    passage = generate_text(1, 60, "el")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 300),
        generate_text(2, 300),
        replace_every_nth_word(generate_text(2, 300), 25),
        "ab" * 200,
    ]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 40)}"
        for n in range(10, 30)
    ]
    texts += [f"<{generate_text(3, 99)[:size]}>" for size in (97, 98, 99, 100, 101)]
    assert_matches_reference(spark, texts, length)


def test_long_text_is_fully_searched_across_shards_and_groups(spark):
    long_text = generate_text(4, 60_000)
    texts = [
        f"{long_text} {long_text[100_000:200_000]}",
        replace_every_nth_word(long_text, 40),
        long_text[-100:],
        long_text[8_150:8_250],
    ]
    assert_matches_reference(spark, texts, 100, group_bytes=2**18)


def test_frequent_text_is_split_into_groups_of_bounded_size(spark, monkeypatch):
    search_group = repeats._search_group

    def search_with_size_check(chunks, length):
        assert chunks["content"].nbytes < 5 * 2**15
        return search_group(chunks, length)

    monkeypatch.setattr(repeats, "_search_group", search_with_size_check)
    line = generate_text(5, 40)[:80]
    texts = [generate_text(6, 50)] * 1_500 + [
        replace_every_nth_word(generate_text(7, 60), 30, n) for n in range(300)
    ]
    texts += [
        f"{generate_text(n % 900, 8)} {line} {generate_text(n % 700 + 1, 8)}"
        for n in range(1_500)
    ]
    assert_matches_reference(spark, texts, 100, group_bytes=2**15)


@pytest.mark.parametrize("length", [12, 100])
def test_handles_anchor_ties_in_periodic_and_two_letter_texts(spark, length):
    rng = np.random.default_rng(length)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 9_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    periods = [
        "".join(rng.choice(list("aé\n"), n)) for n in (1, 2, 7, 46, 47, 99, 100, 101)
    ]
    texts = [period * (700 // len(period)) + "." + period * 2 for period in periods]
    texts += ["".join(rng.choice(list("ab"), 4_000, p=[0.98, 0.02])) for _ in range(3)]
    assert_matches_reference(
        spark, [*texts, fibonacci[-1], *texts[::-2]], length, group_bytes=2**15
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(8, 50)
    other_text = generate_text(9, 50)
    texts = [text, text, text, other_text + "!", other_text + "?", None]
    ids = [None, -5, -5, 7, 7, None]
    colliding_columns = dict.fromkeys(
        ("kept", "id", "row", "content", "a.b"), ["clash"] * len(texts)
    )
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, texts, ids, **colliding_columns)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "id",
        "row",
        "content",
        "a.b",
        "removed",
        "kept",
    ]
    kept_sizes = sorted(
        ((row.doc_id, len(row.kept)) for row in result_df.collect()), key=str
    )
    unchanged_sizes = [(-5, len(text))] * 2 + [(7, len(other_text) + 1)]
    assert kept_sizes == sorted(
        [*unchanged_sizes, (7, 1), (None, 0), (None, 0)], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
