"""Text quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013) on all labelled texts, which are
hash-partitioned into shards. Each epoch trains on every shard independently and then averages the
optimizer states (iterative parameter mixing). Scoring is one sparse dot product per text and
requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tillroll.llm.blocks import make_block_udf, iter_blocks, mix64, hash_tokens
from tillroll.llm.columns import sanitize_text
from tillroll.llm.gathering import sum_partition_arrays
from tillroll.sources.scratch import materialize_and_count

_EXAMPLES_PER_TASK = 4_000
_MOST_BROADCAST_IDS = 2_000_000
_SEPARATOR, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    _WORD if b >= 0x80 or chr(b).isalnum() else _SEPARATOR if b <= 0x20 else _SYMBOL
    for b in range(256)
)
_REPEATED_WORD_HASH = mix64(np.array([1], np.uint64))


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Hashes word n-grams up to length `longest` into 2**`bits` columns, plus a final bias column.

    Case is preserved and runs of symbols count as words, since both can signal low-quality text.
    Any word that occurs three times in a row also increments one shared repetition feature. Each
    value is the square root of the n-gram's relative frequency, so texts of any length have unit
    L2 norm.
    """

    bits: int = 18
    longest: int = 2

    @property
    def width(self) -> int:
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix as COO (rows, columns, values), sorted by row."""
        words, lengths = hash_tokens(texts, _BYTE_CLASSES)
        row_ids = np.repeat(np.arange(len(texts)), lengths)
        keys, ngrams = [self._keys(row_ids, words)], words
        for offset in range(1, self.longest):
            ngrams = mix64(ngrams[:-1] * np.uint64(3) + words[offset:])
            keys.append(
                self._keys(row_ids[offset:], ngrams)[
                    row_ids[:-offset] == row_ids[offset:]
                ]
            )
        is_repeated = (
            (words[2:] == words[1:-1])
            & (words[2:] == words[:-2])
            & (row_ids[2:] == row_ids[:-2])
        )
        keys.append(self._keys(row_ids[2:][is_repeated], _REPEATED_WORD_HASH))
        keys.append(np.arange(len(texts)) << self.bits + 1 | self.width - 1)

        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits + 1
        columns = keys & 2 ** (self.bits + 1) - 1
        totals = np.maximum(np.bincount(rows, counts) - 1, 1)
        return (
            rows,
            columns,
            np.where(columns == self.width - 1, 1, np.sqrt(counts / totals[rows])),
        )

    def _keys(self, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return rows << self.bits + 1 | (hashes >> np.uint64(64 - self.bits)).astype(
            np.int64
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters: the learning rate schedule and the L1 and L2 penalties.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 8.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the FTRL accumulators in closed form."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` in place for one example. Its rows are z and the squared gradient sums."""
        z = state[0, columns]
        grad_sq_sum = state[1, columns]
        weights = self.weights(z, grad_sq_sum)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha
        state[0, columns], state[1, columns] = (
            z + gradient - sigma * weights,
            new_grad_sq_sum,
        )


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A logistic regression model with one weight per column of `features`."""

    features: HashedNgramFeatures
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. A null or empty text is scored on the bias alone."""
        return make_block_udf(lambda: self._scores, "double")(sanitize_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.features.of(texts)
        return pa.array(_sigmoid(np.bincount(rows, self.weights[columns] * values)))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_examples: int | None = None,
    epochs: int = 4,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityClassifier:
    """Train on the full texts in `docs`, joined by `doc_id` to the `label` column of `labels`.

    All labelled documents are used unless `most_examples` is set, which trades accuracy for a
    smaller sample selected by id hash. Null ids and labels other than 0 or 1 are ignored. Duplicate
    ids are reduced to their lowest label and their first text in sort order. With no training
    examples, every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", col(label).cast("double").alias("label"))
    valid_labels = (
        valid_labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("y"))
    )
    matched_labels = docs.select("doc_id").distinct().join(valid_labels, "doc_id")
    if most_examples is not None:
        matched_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            most_examples
        )
    train_labels, count = materialize_and_count(matched_labels)

    num_shards = max(1, math.ceil(count / _EXAMPLES_PER_TASK))
    # Partitions that do not fit in memory are reread from shuffle files, so skip the disk cache.
    examples = _partition_examples(docs, train_labels, count, num_shards).persist(
        StorageLevel.MEMORY_ONLY
    )
    # Each task returns a full state array, so scale the task count with cores rather than shards.
    coalesced = examples.coalesce(docs.sparkSession.sparkContext.defaultParallelism)

    state = np.zeros((2, features.width), np.float32)
    for _ in range(epochs if count else 0):
        train_partition = partial(
            _train_epoch, start=state, features=features, ftrl=ftrl
        )
        state = (
            state
            + sum_partition_arrays(coalesced, train_partition, state.shape) / num_shards
        )
    examples.unpersist()
    return QualityClassifier(features, ftrl.weights(*state))


def _partition_examples(
    docs: DataFrame, labels: DataFrame, count: int, num_shards: int
) -> DataFrame:
    """Return `text` and label `y` for the `count` labelled ids, one partition per shard (`share`).

    Texts are matched to labels within each shard, so they are shuffled only once regardless of the
    number of labels.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    if count <= _MOST_BROADCAST_IDS:
        texts = texts.join(broadcast(labels), "doc_id", "left_semi")
    combined = texts.unionByName(labels, allowMissingColumns=True)
    combined = combined.withColumn("draw", xxhash64("doc_id"))
    combined = combined.withColumn("share", pmod("draw", lit(num_shards)).cast("int"))
    key_cols = "share", "draw", "doc_id"
    grouped = combined.repartitionById(num_shards, "share").groupBy(*key_cols)
    examples = grouped.agg(F.min("text").alias("text"), F.min("y").alias("y")).dropna()
    return examples.sortWithinPartitions(*key_cols).select("share", "text", "y")


def _train_epoch(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    features: HashedNgramFeatures,
    ftrl: FtrlConfig,
) -> np.ndarray:
    """Train each of a task's shards from the `start` state and return the summed state deltas."""
    total_delta = np.zeros(start.shape)
    for _, examples in groupby(_featurize_examples(batches, features), itemgetter(0)):
        state = start.astype(np.float64)
        for _, columns, values, label in examples:
            ftrl.update(state, columns, values, label)
        total_delta += state - start
    return total_delta


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], features: HashedNgramFeatures
) -> Iterator[tuple]:
    """Yield (shard id, feature indices, feature values, label) for each row."""
    for batch in batches:
        for block in iter_blocks(batch, batch["text"]):
            rows, columns, values = features.of(block["text"])
            row_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
            shard_ids = block["share"].to_pylist()
            labels = block["y"].to_pylist()
            for shard_id, start, end, label in zip(
                shard_ids, row_offsets, row_offsets[1:], labels
            ):
                yield shard_id, columns[start:end], values[start:end], label


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
