import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tillroll.llm.lexical_search import BM25Config, TilingConfig, search_top_documents

TINY_TILING = TilingConfig(
    tile_items=3, tile_documents=7, tile_terms=5, band_postings=500, block_terms=60
)


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, items, k, scoring=BM25Config()):
    """Return each item's top `k` documents by scoring all pairs with BM25 in Python integers."""
    doc_term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(doc_term_counts)
    num_tokens = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def bm25_score(query_terms, counts):
        length_norm = (
            100 - scoring.b + scoring.b * counts.total() * num_docs // num_tokens
        )
        return sum(
            math.floor(
                scoring.weight_scale
                * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + scoring.k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    results = []
    for item_id, text in items:
        query_terms = set(terms(text))
        scores = [
            (doc_id, bm25_score(query_terms, counts))
            for doc_id, counts in doc_term_counts
        ]
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        results += [
            (item_id, rank, *pair) for rank, pair in enumerate(scores[:k], 1) if pair[1]
        ]
    return Counter(results)


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("tiling", [TilingConfig(), TINY_TILING])
def test_ranks_match_brute_force_regardless_of_tiling(spark, tiling):
    texts = [
        generate_text(n, 5 + n % 90, ("en", "de", "el")[n % 3]) for n in range(150)
    ] + EDGE_CASE_TEXTS
    queries = [
        generate_text(1_000 + n, 12, ("en", "de")[n % 2]).upper() for n in range(12)
    ] + EDGE_CASE_TEXTS
    result_df = search_top_documents(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, queries),
        6,
        tiling=tiling,
    )
    assert rows(result_df) == brute_force_search(
        enumerate(texts), enumerate(queries), 6
    )
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_ties_break_by_lowest_id_within_and_across_tiles(spark):
    ids = [(n * 37) % 401 for n in range(400)]
    texts = ["the same few words" if n % 4 else generate_text(n, 9) for n in range(400)]
    docs = create_documents_df(spark, texts, ids)
    items = create_benchmark_df(spark, ["same words"])
    result_df = search_top_documents(docs, items, 3, tiling=TINY_TILING)
    assert rows(result_df) == brute_force_search(
        zip(ids, texts), [(0, "same words")], 3
    )


def test_scores_are_exact_beyond_double_precision(spark):
    scoring = BM25Config(k1=12, b=75, weight_scale=10**9 + 7)
    texts = [generate_text(n, 400) for n in range(20)]
    actual = rows(
        search_top_documents(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, texts[:3]),
            5,
            scoring,
        )
    )
    assert actual == brute_force_search(
        enumerate(texts), enumerate(texts[:3]), 5, scoring
    )
    assert max(score for *_, score in actual) > 2**56


def test_handles_long_texts_null_ids_duplicates_and_column_name_collisions(spark):
    long_text = generate_text(1, 250_000) + " needle"
    texts = [long_text, "needle hay", "needle hay", "needle hay", "hay"]
    ids = [1, None, 2, 2, 3]
    docs = create_documents_df(
        spark, texts, ids, item_id=["clash"] * 5, score=["clash"] * 5
    )
    queries = [
        ("a/0", "needle"),
        ("a/0", "hay"),
        ("a/0", "hay"),
        (None, long_text),
        ("b", None),
    ]
    items = spark.createDataFrame(
        [(*item, 0) for item in queries], ["item_id", "text", "doc_id"]
    )
    expected = brute_force_search(
        zip(ids, texts), [("a/0", "needle hay"), (None, long_text)], 4
    )
    assert rows(search_top_documents(docs, items, 4)) == expected


def test_handles_tiles_sharing_no_terms_with_some_items(spark):
    texts = [f"only{n // 7} only{n // 7} own{n}" for n in range(42)]
    queries = [f"only{n} own{41 - n}" for n in range(6)]
    result_df = search_top_documents(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, queries),
        9,
        tiling=TINY_TILING,
    )
    assert rows(result_df) == brute_force_search(
        list(enumerate(texts)), list(enumerate(queries)), 9
    )


def test_grid_splits_items_further_only_to_fill_idle_task_slots():
    assert TilingConfig().grid(postings=2**21, item_terms=2**19, tasks=8) == (2, 8)
    assert TilingConfig().grid(postings=2**21, item_terms=2**10, tasks=8) == (2, 1)
    assert TilingConfig().grid(postings=2**40, item_terms=2**22, tasks=8_000) == (
        2**20,
        4,
    )


def test_empty_tables(spark):
    assert (
        search_top_documents(
            create_documents_df(spark, []), create_benchmark_df(spark, ["word"]), 5
        ).collect()
        == []
    )
    assert (
        search_top_documents(
            create_documents_df(spark, ["word"]), create_benchmark_df(spark, []), 5
        ).collect()
        == []
    )
    assert (
        search_top_documents(
            create_documents_df(spark, [None]), create_benchmark_df(spark, ["word"]), 5
        ).collect()
        == []
    )
