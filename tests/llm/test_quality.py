import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tillroll.llm import quality
from tillroll.llm.quality import HashedNgramFeatures, FtrlConfig, train_classifier


def text_and_label(number):
    """Return clean text with label 1, or one of three synthetic junk variants with label 0."""
    text = generate_text(number, 60)
    junk_variants = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        " ".join(word for word in text.split()[:6] for _ in range(10)),
    ]
    return (junk_variants[number % 3], 0) if number % 4 == 0 else (text, 1)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def score_texts(spark, classifier, texts):
    docs_df = create_documents_df(spark, texts, score=["clash"] * len(texts))
    rows_by_id = collect_by_id(docs_df.select("doc_id", classifier.score()))
    return [rows_by_id[doc_id][1] for doc_id in range(len(texts))]


def test_distributed_training_classifies_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 100)
    texts, labels = zip(*map(text_and_label, range(500)))
    labels_df = create_labels_df(spark, list(enumerate(labels[:400])))
    classifier = train_classifier(
        create_documents_df(spark, texts), labels_df, most_examples=300
    )
    assert (
        tuple(score >= 0.7 for score in score_texts(spark, classifier, texts[400:]))
        == labels[400:]
    )


def test_scores_match_scalar_ftrl_reference(spark):
    texts, labels = zip(*map(text_and_label, range(40)))
    docs_df = create_documents_df(spark, texts)
    ftrl = FtrlConfig()
    z = defaultdict(float)
    squared_grads = defaultdict(float)

    def extract_features(text):
        return list(zip(*HashedNgramFeatures().of(pa.array([text]))[1:]))

    def get_weight(index):
        if abs(z[index]) <= ftrl.l1:
            return 0
        denominator = (
            ftrl.beta + math.sqrt(squared_grads[index])
        ) / ftrl.alpha + ftrl.l2
        return -(z[index] - math.copysign(ftrl.l1, z[index])) / denominator

    def predict_proba(text):
        return 1 / (
            1
            + math.exp(
                -sum(get_weight(index) * x for index, x in extract_features(text))
            )
        )

    for doc_id, text in (
        docs_df.where("doc_id < 30").orderBy(xxhash64("doc_id")).collect() * 2
    ):
        error = predict_proba(text) - labels[doc_id]
        for index, x in extract_features(text):
            new_squared_grad = squared_grads[index] + (error * x) ** 2
            sigma = (
                math.sqrt(new_squared_grad) - math.sqrt(squared_grads[index])
            ) / ftrl.alpha
            z[index] += error * x - sigma * get_weight(index)
            squared_grads[index] = new_squared_grad

    classifier = train_classifier(
        docs_df, create_labels_df(spark, list(enumerate(labels[:30]))), epochs=2
    )
    assert score_texts(spark, classifier, texts) == pytest.approx(
        list(map(predict_proba, texts)), abs=1e-4
    )


@pytest.mark.parametrize("broadcast_ids", [0, 1_000])
def test_weights_average_all_shards_with_multiple_shards_per_task(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 10)
    monkeypatch.setattr(quality, "_MOST_BROADCAST_IDS", broadcast_ids)
    texts, labels = zip(*map(text_and_label, range(450)))
    docs_df = create_documents_df(spark, texts)
    features = HashedNgramFeatures(bits=12)
    ftrl = FtrlConfig()
    num_shards = 40
    hashed_ids = (
        docs_df.where("doc_id < 400").select(xxhash64("doc_id"), "doc_id").collect()
    )
    state = np.zeros((2, features.width))
    for _ in range(2):
        shard_states = np.stack([state] * num_shards)
        for id_hash, doc_id in sorted(hashed_ids):
            _, columns, values = features.of(pa.array([texts[doc_id]]))
            ftrl.update(
                shard_states[id_hash % num_shards], columns, values, labels[doc_id]
            )
        state = shard_states.mean(axis=0)

    with_duplicates_df = docs_df.union(
        create_documents_df(spark, ["~ a later text", "no id"], [1, None])
    )
    labels_df = create_labels_df(
        spark, [*enumerate(labels[:400]), (0, 1), (None, 1), (999, 0)]
    )
    classifier = train_classifier(
        with_duplicates_df, labels_df, epochs=2, features=features
    )
    assert classifier.weights == pytest.approx(ftrl.weights(*state), abs=1e-4)


def test_ftrl_update_matches_published_formulas():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 2))
    ftrl.update(state, np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert state == pytest.approx(np.array([[-0.5, -0.05], [0.25, 0.0025]]))
    assert ftrl.weights(*state) == pytest.approx([0.4 / 3, 0])


def test_features_are_independent_of_adjacent_rows():
    def get_middle_features(*texts):
        rows, columns, values = HashedNgramFeatures().of(pa.array(texts))
        return dict(zip(columns[rows == 1], values[rows == 1]))

    assert get_middle_features("a a", "a b a", "a") == get_middle_features(
        "", "a b a", ""
    )
    assert sum(
        value**2 for value in get_middle_features("", "a b a", "").values()
    ) == pytest.approx(2)


def test_trains_and_scores_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000), "again", "again"]
    ids = [*range(len(texts) - 3), None, 50, 50]
    labels_df = create_labels_df(
        spark, [(0, 1), (1, 0), (3, None), (4, 7), (None, 1), (50, 1), (50, 0), (99, 1)]
    )
    scores = score_texts(
        spark,
        train_classifier(create_documents_df(spark, texts, ids), labels_df),
        texts,
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[-1] == scores[-2] < 0.5


def test_empty_training_set_scores_one_half(spark):
    classifier = train_classifier(
        create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
    )
    assert score_texts(spark, classifier, ["text", None]) == [0.5, 0.5]
    assert score_texts(spark, classifier, []) == []
