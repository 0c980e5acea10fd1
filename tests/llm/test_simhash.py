import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, create_map
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_every_nth_word,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, settings
from tillroll.llm import simhash
from tillroll.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillroll.operators.skew import HOT_KEY_ROWS_SETTING


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted((components[a], components[b]))
        if min_label != max_label:
            components = {
                node: min_label if label == max_label else label
                for node, label in components.items()
            }
    return components


def near(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_groups_match_brute_force_comparison(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 40_000), "TWO   words"]
    texts += [
        replace_every_nth_word(generate_text(base, 120), 120, 4 * seed)
        for base in range(4)
        for seed in range(25)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a in doc_ids
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = reference_connected_components(doc_ids, edges)
    rows = find_near_duplicate_groups(
        create_documents_df(spark, texts, fingerprint=["clash"] * len(texts))
    ).collect()
    unsigned_rows = sorted(
        (doc_id, value % 2**64, group) for doc_id, value, group in rows
    )
    assert unsigned_rows == [(n, fingerprints[n], components[n]) for n in doc_ids]
    assert 20 < len(set(components.values())) < len(set(fingerprints))


@pytest.mark.parametrize("most_bits", range(8))
def test_every_near_duplicate_pair_has_a_probe_passing_all_checks(most_bits):
    ring = SegmentRing(most_bits)
    rng = random.Random(most_bits)
    for _ in range(500):
        bit_span = rng.choice((12, 30, 64))
        shift, bits = rng.randrange(64), rng.sample(range(bit_span), most_bits)
        diff_mask = sum(1 << (bit + shift) % 64 for bit in bits)
        assert any(
            not diff_mask & mask
            and all(
                (diff_mask & int(m[start])).bit_count() <= limit
                for m, limit in ring.checks()
            )
            for start, mask in ring.probes()
        )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    fingerprints = {
        centre ^ sum(1 << 3 * bit for bit in rng.sample(range(21), 6))
        for _ in range(150)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash._build_edges(
        fingerprints_df, SegmentRing(3), bucket_rows=8
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near(fingerprints, 3))


@pytest.mark.parametrize(
    ("most_bits", "hot_rows"), [(0, 999), (1, 999), (3, 20), (7, 999)]
)
def test_components_are_preserved_with_and_without_hot_keys(spark, most_bits, hot_rows):
    rng = random.Random(most_bits)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for centre in centres * 4 + centres[-1:] * 80:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 5)))
        )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_rows)}):
        edges = simhash._build_edges(
            fingerprints_df, SegmentRing(most_bits), simhash.BUCKET_ROWS
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near(fingerprints, most_bits))


def test_finds_shared_buckets_with_one_shuffle_and_no_join(spark, monkeypatch):
    original_materialize = simhash.materialize
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    simhash._build_edges(
        spark.range(50).toDF("fingerprint"), SegmentRing(3), simhash.BUCKET_ROWS
    )
    operators = re.findall(r"Exchange|Join|Generate \w+", "".join(plans))
    assert operators == ["Generate explode", "Exchange", "Generate posexplode"]


def test_assigns_groups_to_null_and_duplicate_rows(spark):
    text = generate_text(0, 80)
    other_text = generate_text(1, 80)
    rows = [
        (7, text),
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (9, None),
        (8, ""),
    ]
    ids, texts = zip(*rows)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts, ids)
    ).select("doc_id", "component_id")
    assert_same_rows(groups_df.collect(), zip(ids, [3, 3, 3, 3, None, 8, 8]))


def test_groups_transitive_near_duplicates_without_collecting_edges(spark, monkeypatch):
    # Each text is cast to its fingerprint, at Hamming distance 3 from the previous one.
    docs_df = create_documents_df(spark, [str(8**step - 1) for step in range(8)])
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: col(text).cast("long"))
    original_collect = type(docs_df).collect
    row_counts = []

    def collect_spy(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    groups_df = find_near_duplicate_groups(docs_df)
    assert max(row_counts) <= 1
    assert [row.component_id for row in groups_df.collect()] == [0] * 8


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (7, first),
        (3, first),
        (3, first),
        (3, second),
        (None, third),
        (None, third),
    ]
    rows += [(None, None), (9, ""), (8, " ")]
    ids, texts = zip(*rows)
    docs_df = create_documents_df(spark, texts, ids, _id=["clash"] * len(rows))
    docs_df = docs_df.withColumn("tags", create_map())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((r[:2] for r in deduplicated_df.collect()), key=str) == sorted(
        [(3, first), (3, second), (None, third), (8, " ")], key=str
    )


def test_texts_are_shuffled_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_near_duplicates(create_documents_df(spark, ["a", "b"]))
        )
    assert plan.count("Exchange hashpartitioning(_id") == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
