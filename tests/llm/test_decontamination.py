import math
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_every_nth_word,
    generate_text,
)
from tillroll.llm import decontamination, latent
from tillroll.llm.decontamination import Search, lcs_length, drop_leaks, find_leaks
from tillroll.llm.latent import right_singular_vectors


def item(number):
    return generate_text(10_000 + number, 15 + number % 45)


def embed_in_document(number, passage):
    return (
        f"{generate_text(number, number % 97)} {passage} {generate_text(-number, 60)}"
    )


def create_benchmark_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def collect_leak_pairs(leaks_df):
    return sorted(((row.doc_id, row.item_id) for row in leaks_df.collect()), key=str)


def test_finds_copies_and_paraphrases_when_items_far_exceed_dimensions(spark):
    transforms = [
        str,
        str.upper,
        lambda text: text.replace(" ", ",\n"),
        lambda text: replace_every_nth_word(text, 3),
    ]
    texts = [embed_in_document(n, transforms[n % 4](item(n))) for n in range(200)]
    texts += [
        embed_in_document(n, " ".join(sorted(item(n).split()))) for n in range(200, 250)
    ]
    texts += [generate_text(n, 300) for n in range(250, 500)]
    items = create_benchmark_df(spark, [item(n) for n in range(600)])
    leaks_df = find_leaks(
        create_documents_df(spark, texts), items, Search(sample_passages=1_000)
    )
    assert collect_leak_pairs(leaks_df) == sorted(((n, n) for n in range(200)), key=str)


def test_index_has_high_recall_against_exhaustive_search(spark):
    docs = create_documents_df(
        spark,
        [
            embed_in_document(n, replace_every_nth_word(item(n), 2 + n % 4, n))
            for n in range(80)
        ],
    )
    items = create_benchmark_df(spark, [item(n) for n in range(150)])
    indexed_pairs = set(
        collect_leak_pairs(
            find_leaks(docs, items, Search(rank=64, sample_passages=100))
        )
    )
    exhaustive_pairs = set(
        collect_leak_pairs(
            find_leaks(docs, items, Search(rank=8, cosine_share=-math.inf))
        )
    )
    assert len(exhaustive_pairs) >= 60 and indexed_pairs <= exhaustive_pairs
    assert len(indexed_pairs) >= 0.95 * len(exhaustive_pairs)


@pytest.mark.parametrize("gram_columns", [0, 100])
def test_latent_space_is_fitted_on_all_corpus_passages(
    spark, monkeypatch, gram_columns
):
    monkeypatch.setattr(latent, "_MOST_GRAM_COLUMNS", gram_columns, raising=False)
    words = [f"word{number}" for number in range(12)]
    item_text = " ".join(words)
    term_mask = np.random.default_rng(0).random((30_000, 12)) < np.geomspace(
        0.6, 0.01, 12
    )
    term_mask = np.vstack([np.ones(12, bool), term_mask])
    texts = [" ".join(["filler", *compress(words, row)]) for row in term_mask]
    fitted_spaces = []
    monkeypatch.setattr(
        decontamination, "_Finder", lambda space, *_: fitted_spaces.append(space)
    )
    find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [item_text]),
        Search(rank=3),
    )

    idf = 1 + np.log((1 + len(term_mask)) / (1 + term_mask.sum(axis=0)))
    tfidf = (
        term_mask
        * idf
        / np.maximum(np.linalg.norm(term_mask * idf, axis=1, keepdims=True), 1e-9)
    )
    matrix = np.vstack([tfidf[0], tfidf * math.sqrt(0.25 / len(tfidf))])
    expected = np.linalg.norm(
        np.linalg.svd(matrix, full_matrices=False)[2][:3] * idf, axis=0
    )
    norms = np.linalg.norm(fitted_spaces[0].term_vectors, axis=1)
    assert np.sort(norms) == pytest.approx(np.sort(expected), rel=1e-4)


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = generate_text(1, 20)
    paraphrase = " ".join(
        w if i % 2 or not i else f"new{i}" for i, w in enumerate(question.split())
    )
    items = spark.createDataFrame(
        [(5, question, "Forty-two!")], ["item_id", "text", "answer"]
    )
    docs = create_documents_df(
        spark,
        [
            embed_in_document(3, f"{paraphrase} It is forty two."),
            embed_in_document(3, paraphrase),
            "forty two",
        ],
    )
    [leak] = find_leaks(docs, items).collect()
    assert (leak.doc_id, leak.item_id, leak.lcs_share, leak.answer_found) == (
        0,
        5,
        0.55,
        True,
    )


def test_handles_short_items_cjk_text_and_string_ids(spark):
    item_texts = {
        "task/0": "What is the capital city of Peru?",
        "task/1": "世界上最长的河流是哪一条？",
        "task/2": "日本でいちばん高い山は何ですか。",
        "task/3": "Yes",
    }
    texts = [
        *item_texts.values(),
        *(embed_in_document(50, text) for text in item_texts.values()),
    ]
    texts += [
        f"请问{item_texts['task/1']}答案是尼罗河",
        embed_in_document(50, "What is the old capital city of Peru"),
    ]
    items = spark.createDataFrame(list(item_texts.items()), ["item_id", "text"])
    expected = [(doc_id, f"task/{doc_id % 4}") for doc_id in range(7)] + [(8, "task/1")]
    assert (
        collect_leak_pairs(find_leaks(create_documents_df(spark, texts), items))
        == expected
    )


def test_reports_earliest_match_on_tie(spark):
    text = f"{generate_text(1, 100)} {item(5)} {generate_text(2, 300)} {item(5)}"
    [leak] = find_leaks(
        create_documents_df(spark, [text]), create_benchmark_df(spark, [item(5)])
    ).collect()
    assert 80 <= leak.word_offset <= 100


def test_large_benchmark_takes_three_scans_and_has_high_recall(spark):
    item_texts = [item(number) for number in range(9_500)]
    texts = [
        embed_in_document(n, replace_every_nth_word(item_texts[90 * n], 3 + n % 4, n))
        for n in range(100)
    ]
    assert sum(map(len, item_texts)) > 2_000_000

    def is_fuzzy_match(item_words, doc_words):
        blocks = SequenceMatcher(
            None, item_words, doc_words, autojunk=False
        ).get_matching_blocks()
        return sum(block.size for block in blocks) >= 0.6 * len(item_words)

    expected = set()
    tokenized_items = [text.split() for text in item_texts]
    for doc_id, doc_words in enumerate(text.split() for text in texts):
        in_document = set(doc_words).__contains__
        expected |= {
            (doc_id, item_id)
            for item_id, item_words in enumerate(tokenized_items)
            if sum(map(in_document, item_words)) >= 0.6 * len(item_words)
            and is_fuzzy_match(item_words, doc_words)
        }

    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda text: rows_read.add(1) or text, "string"
    ).asNondeterministic()
    docs = create_documents_df(spark, texts).withColumn("text", count_reads_udf("text"))
    actual = set(
        collect_leak_pairs(find_leaks(docs, create_benchmark_df(spark, item_texts)))
    )
    assert (
        len(expected) == 100
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )
    assert rows_read.value == 3 * len(texts)


def test_handles_edge_case_rows_with_index_streamed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PASSAGES_AT_A_TIME", 16)
    long_text = f"{generate_text(1, 200_000)} {item(7)}"
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        item(8),
        item(8),
        f"{item(9)} {item(30)}",
        generate_text(2, 50),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, 21, None, 21]
    docs = create_documents_df(spark, texts, ids, item_id=["clash"] * len(texts))
    unmatched_texts = [None, "", "?", "words two", None, "same other same"]
    items = create_benchmark_df(spark, [*unmatched_texts, *map(item, range(6, 40))])
    search = Search(broadcast_bytes=0)
    leaks_df = find_leaks(docs, items.union(items), search)
    assert collect_leak_pairs(leaks_df) == sorted(
        [(20, 7), (21, 8), (21, 8), (None, 9), (None, 30)], key=str
    )
    clean_df = drop_leaks(docs, items, search)
    assert clean_df.columns == docs.columns
    assert {row.text for row in clean_df.collect()} == {*EDGE_CASE_TEXTS, texts[-1]}


def test_empty_tables(spark):
    docs = create_documents_df(spark, [item(1)])
    empty_df = create_documents_df(spark, [])
    assert find_leaks(empty_df, create_benchmark_df(spark, [item(1)])).collect() == []
    assert find_leaks(docs, create_benchmark_df(spark, [])).collect() == []
    assert drop_leaks(docs, create_benchmark_df(spark, [None])).count() == 1


def test_distributed_svd_finds_leading_subspace(spark):
    rng = np.random.default_rng(0)
    noise = 0.01 * rng.normal(size=(200, 60))
    matrix = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 60)) + noise
    rows = [(list(range(60)), row) for row in matrix.tolist()]
    matrix_df = spark.createDataFrame(rows, "columns array<int>, values array<float>")
    overlap = np.linalg.svd(matrix)[2][:5] @ right_singular_vectors(matrix_df, 60, 5)
    assert np.abs(overlap) == pytest.approx(np.eye(5), abs=1e-3)


@pytest.mark.parametrize("gram_columns", [0, 400])
def test_distributed_svd_is_exact_on_sparse_unordered_rows(
    spark, monkeypatch, gram_columns
):
    monkeypatch.setattr(latent, "_MOST_GRAM_COLUMNS", gram_columns)
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((2_000, 400)) < np.append(np.geomspace(0.2, 0.01, 399), 0)
    matrix = (
        nonzero_mask
        * rng.normal(size=nonzero_mask.shape)
        * (np.arange(2_000) % 50 > 0)[:, None]
    )
    rows = [
        (np.flatnonzero(row).tolist()[::-1], row[row != 0].tolist()[::-1])
        for row in matrix
    ]
    matrix_df = spark.createDataFrame(rows, "columns array<int>, values array<float>")
    norms = np.linalg.norm(matrix @ right_singular_vectors(matrix_df, 400, 390), axis=0)
    assert norms == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:390], rel=1e-3
    )


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
@settings(deadline=None)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    dp = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        dp[i + 1, j + 1] = max(dp[i, j] + (a[i] == b[j]), dp[i, j + 1], dp[i + 1, j])
    assert lcs_length(a, b) == dp[-1, -1]
