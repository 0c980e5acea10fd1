"""Test the operators with production settings on the generated corpus."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_by_id
from tests.llm.test_repeats import reference_remove_repeats
from tillroll.llm import queries


@pytest.fixture(scope="module")
def docs(generated):
    rows = pq.read_table(generated / "documents.parquet").to_pylist()
    return {doc["doc_id"]: doc for doc in rows}


def get_expected_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_accuracy_on_held_out_documents(spark, generated, docs):
    rows_by_id = collect_by_id(queries.document_languages(spark, generated))
    assert {i: row.held_out for i, row in rows_by_id.items()} == {
        i: get_expected_fold(i, 3) == 1 for i in docs
    }
    correct = [
        row.lang_pred == docs[i]["lang"]
        for i, row in rows_by_id.items()
        if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality_accuracy_on_held_out_documents(spark, generated, docs):
    rows_by_id = collect_by_id(queries.document_quality(spark, generated))
    assert {i: row.held_out for i, row in rows_by_id.items()} == {
        i: get_expected_fold(i, 4) == 2 for i in docs
    }
    labels = pq.read_table(generated / "labels.parquet").to_pylist()
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    correct = [
        rows_by_id[label["doc_id"]].predicted == label["quality"] for label in held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_duplicates_share_fingerprint_and_component(spark, generated, docs):
    rows_by_id = collect_by_id(queries.document_near_copies(spark, generated))
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows_by_id.values()
    )
    assert all(row.component_id <= doc_id for doc_id, row in rows_by_id.items())
    distinct_results = {
        (doc["text"], *rows_by_id[doc_id][1:]) for doc_id, doc in docs.items()
    }
    assert (
        len(distinct_results) == len({doc["text"] for doc in docs.values()}) < len(docs)
    )


def test_held_out_texts_average_under_three_bits_per_byte(spark, generated):
    rows = [
        row
        for row in queries.document_likelihoods(spark, generated).collect()
        if row.held_out
    ]
    assert all(
        get_expected_fold(row.doc_id, 7) == 2 and row.n_known <= row.n_tokens
        for row in rows
    )
    assert sum(row.bits_per_byte for row in rows) / len(rows) < 3


def test_flags_exactly_the_documents_containing_benchmark_items(spark, generated, docs):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = list(
        map(
            normalize,
            pq.read_table(generated / "benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc_id: normalize(doc["text"]) for doc_id, doc in docs.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {
        row[0]: row[1] for row in queries.document_leaks(spark, generated).collect()
    } == expected
    assert any(expected.values())


def test_redacts_only_injected_credentials(spark, generated, docs):
    secret_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|(?<=token = ")\w{40}|(?<=password=)\S+', re.I
    )
    for doc_id, row in collect_by_id(
        queries.document_secrets(spark, generated)
    ).items():
        assert row.redacted == secret_pattern.sub("[SECRET]", docs[doc_id]["text"])


def test_tokens_decode_to_original_text(spark, generated, docs):
    rows_by_id = collect_by_id(queries.document_tokens(spark, generated))
    for doc_id, doc in docs.items():
        assert (
            rows_by_id[doc_id].decoded_sha256
            == hashlib.sha256(doc["text"].encode()).hexdigest()
        )


def test_embedding_neighbours_match_reference_sql(spark, generated):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(generated / "embeddings.parquet")
        )
        expected = connection.sql(queries.EMBEDDING_NEIGHBOURS_SQL).fetchall()
    actual = queries.embedding_neighbours(spark, generated).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_shards_have_equal_row_counts(spark, generated, docs):
    rows_by_id = collect_by_id(queries.document_shards(spark, generated))
    for doc_id, doc in docs.items():
        content = doc["text"].encode()
        assert rows_by_id[doc_id][1:4] == (
            len(content) + 16,
            zlib.crc32(content),
            "rows",
        )
    assert Counter(row.shard for row in rows_by_id.values()) == dict.fromkeys(
        range(40), len(docs) // 40
    )


def test_benchmark_matches_agree_with_reference_sql(spark, generated):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(generated / f"{name}.parquet"))
        expected = connection.sql(queries.BENCHMARK_MATCHES_SQL).fetchall()
    actual = queries.benchmark_matches(spark, generated).collect()
    assert expected and sorted(map(tuple, actual)) == sorted(expected)


def test_whitened_embeddings_match_direct_eigendecomposition(spark, generated):
    table = pq.read_table(generated / "embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / len(x) ** 3
    )
    expected = (scaled_deviations / len(x) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-33:-1
    ]

    result = (
        queries.whitened_embeddings(spark, generated)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-10
    assert (
        np.abs(actual["explained"] - eigenvalues[:-33:-1] / eigenvalues.sum()).max()
        < 1e-14
    )
    assert (actual["deviation"] == (scaled_deviations**2).sum(axis=1)[:, None]).all()
    assert (actual["n"] == len(x)).all() and (actual["identity_error"] < 1e-12).all()


def test_repeats_match_sliding_window_reference(spark, generated, docs):
    ids = sorted(docs)
    rows_by_id = collect_by_id(queries.document_repeats(spark, generated))
    for doc_id, (spans, kept_bytes) in zip(
        ids, reference_remove_repeats([docs[i]["text"] for i in ids], 100)
    ):
        size = len(docs[doc_id]["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert rows_by_id[doc_id][1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )
