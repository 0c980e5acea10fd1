import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tillroll.llm.likelihood import score_texts

DEPTH = 3


def tokenize(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def get_coded_bits(text):
    """Yield (tree, context, value) for each coded bit, with the most recent context byte first."""
    encoded = b"\n" * DEPTH + b" ".join(tokenize(text))
    for offset in range(DEPTH, len(encoded)):
        bits = f"{encoded[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], encoded[offset - DEPTH : offset][::-1], int(
                bits[bit_index]
            )


class ReferenceContextTreeWeighting:
    """Original CTW formulation, in which each prediction is a ratio of weighted probabilities."""

    def __init__(self, texts):
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for tree, context, bit in (
            coded_bit for text in texts for coded_bit in get_coded_bits(text)
        ):
            for depth in range(DEPTH + 1):
                self.counts[tree, context[:depth]][bit] += 1
                if depth:
                    self.children[tree, context[: depth - 1]].add(context[:depth])
        self.log_weighted = cache(self.log_weighted)

    def log_weighted(self, tree, node, context=None, bit=None):
        on_path = context is not None and context.startswith(node)
        zeros, ones = (
            n + (on_path and bit == b) for b, n in enumerate(self.counts[tree, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) == DEPTH:
            return log_kt
        path_children = {context[: len(node) + 1]} if on_path else set()
        log_children = sum(
            self.log_weighted(tree, child)
            for child in self.children[tree, node] - path_children
        )
        log_children += sum(
            self.log_weighted(tree, child, context, bit) for child in path_children
        )
        return (
            max(log_kt, log_children)
            + math.log1p(math.exp(-abs(log_kt - log_children)))
            - math.log(2)
        )

    def log10(self, text):
        log_probs = (
            self.log_weighted(tree, b"", context, bit) - self.log_weighted(tree, b"")
            for tree, context, bit in get_coded_bits(text)
        )
        return sum(log_probs) / math.log(10)


@pytest.mark.parametrize("broadcast_keys", [2**19, 12])
def test_scores_match_reference_implementation(spark, broadcast_keys):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(8)),
        generate_text(0, 40, "de"),
    ]
    training_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    reference_model = ReferenceContextTreeWeighting(training_texts)
    total_tokens = counts.total()

    docs = create_documents_df(spark, texts, score=["clash"] * len(texts))
    keep_columns = ("doc_id", "score")
    is_training = when(col("doc_id") % 3 > 0, True)
    rows_by_id = collect_by_id(
        score_texts(docs, is_training, keep_columns, DEPTH, broadcast_keys)
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        row, tokens = rows_by_id[doc_id], tokenize(text)
        expected_base_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert row.score == pytest.approx(reference_model.log10(text))


def test_scores_rows_independently_without_truncating_long_text(spark):
    long_text = "ab cd " * 300_000
    docs = create_documents_df(
        spark, [long_text, "ab cd", "zq", "zq"], ids=[1, 1, None, None]
    )
    rows = sorted(
        score_texts(docs, col("doc_id") == 1).collect(), key=lambda row: row.n_tokens
    )
    assert [row[:2] for row in rows] == [(None, 2), (None, 2), (1, 3), (1, 600_001)]
    assert rows[3].bits_per_byte < 0.01 < 5 < rows[0].bits_per_byte


@pytest.mark.usefixtures("hot_from_three_rows")
def test_salts_frequent_word_too_long_to_broadcast(spark):
    scored_df = score_texts(create_documents_df(spark, ["-" * 72] * 500), lit(True))
    assert "_salt" in get_executed_plan(scored_df) and {
        row.n_known for row in scored_df.collect()
    } == {2}


def test_scores_eight_bits_per_byte_without_training_rows(spark):
    [row] = score_texts(
        create_documents_df(spark, ["some words"]), lit(False)
    ).collect()
    assert row[1:5] == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table_returns_no_scores(spark):
    assert score_texts(create_documents_df(spark, []), lit(True)).collect() == []
