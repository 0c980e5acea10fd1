"""Score text likelihood under a byte-level n-gram model and a unigram word baseline.

Both models use the same tokenization: lowercase A-Z, split on ASCII whitespace and append an end
token. The byte model, `context_tree`, encodes the tokens joined by spaces, with a line feed as the
end token. One pass computes exact word and n-gram counts, and a second scores the texts. A bounded
number of frequent keys is broadcast and the rest are joined, so the model size is not limited.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.keys import named
from tillroll.llm.blocks import (
    to_bytes_array,
    make_block_udf,
    iter_blocks,
    preaggregate_counts,
)
from tillroll.llm.columns import sanitize_text
from tillroll.llm.context_tree import compute_ngram_probabilities
from tillroll.llm.gathering import filter_most_frequent
from tillroll.operators.skew import salted_join
from tillroll.sources.scratch import materialize

_END_TOKEN = b"\n"
_CHUNK_BYTES = 2**20
_MAX_BUFFERED_WORDS = 2**19
_MAX_BROADCAST_WORD_LENGTH = 64
_COUNTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "word": pa.binary(), "seen": pa.int64(), "trained": pa.int64()}
)
_SUMS_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "score": pa.float64(),
        "rare_words": pa.list_(pa.binary()),
        "rare_grams": pa.list_(pa.int64()),
    }
)
_SUMS_DDL = """n_tokens long, n_bytes long, n_known long, log_counts double, score double,
    rare_words array<binary>, rare_grams array<long>"""


def score_texts(
    docs: DataFrame,
    is_training: Column,
    keep: Sequence[str] = ("doc_id",),
    depth: int = 4,
    max_broadcast_keys: int = 2**19,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then return the `keep` columns and the
    likelihood scores of the full `text` for every row.

    `score` is the log10 probability of the text using contexts of up to `depth` bytes, and
    `bits_per_byte` is its code length per byte. `base_score` sums log10((c + 1) / (N + V + 1)) over
    the `n_tokens` tokens, where c is the token's training count, N (`train_tokens`) is the total
    training token count and V is the vocabulary size. `n_known` counts the tokens with c > 0.

    A null or empty text consists of the end token only. Rows are not deduplicated by id for
    training or scoring, and a null `is_training` is treated as false. With no training rows, each
    byte costs 8 bits. Result columns replace `keep` columns of the same name. `max_broadcast_keys`
    does not affect the results.
    """
    texts = docs.select(
        sanitize_text("text").alias("text"), (is_training & lit(True)).alias("trains")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams_and_words, depth=depth),
        "gram long, word binary, seen long, trained long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("seen", "trained")]
    counts = materialize(partial_counts.groupBy("gram", "word").agg(*sum_exprs))
    words = counts.where(col("word").isNotNull()).select("word", "trained")
    ngrams = counts.where(col("gram").isNotNull()).select("gram", "seen", "trained")
    token_total = zeroifnull(F.sum(when(col("word").isNotNull(), col("trained"))))
    totals = counts.agg(count("gram"), count("word"), token_total)
    ngram_count, vocab_size, train_tokens = totals.first()
    ngrams = materialize(compute_ngram_probabilities(ngrams, ngram_count, depth))

    short_words = words.where(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_words = filter_most_frequent(
        short_words, "trained", max_broadcast_keys
    ).toArrow()
    frequent_ngrams = filter_most_frequent(ngrams, "seen", max_broadcast_keys).toArrow()
    lookups = docs.sparkSession.sparkContext.broadcast(
        (
            dict(
                zip(
                    to_bytes_array(frequent_words["word"]),
                    frequent_words["trained"].to_pylist(),
                )
            ),
            frequent_ngrams["gram"].to_numpy(),
            frequent_ngrams["log10"].to_numpy(),
        )
    )
    partial_sums = make_block_udf(
        lambda: _Scorer(*lookups.value, depth).score, _SUMS_DDL
    )(sanitize_text("text"))
    scored = docs.select(
        struct(*map(named, keep)).alias("kept"), partial_sums.alias("sums")
    )
    scored = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "kept", "sums.*")
    )

    # Salt the joins: a key that is not broadcast can still be skewed, e.g. a long line of dashes.
    rare_words = scored.select("row", explode("rare_words").alias("word"))
    rare_words = salted_join(rare_words, words, "word")
    rare_words = rare_words.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("trained") + 1)).alias("rare_logs"),
    )
    rare_ngrams = scored.select("row", explode("rare_grams").alias("gram"))
    rare_ngrams = salted_join(rare_ngrams, ngrams, "gram")
    rare_ngrams = rare_ngrams.groupBy("row").agg(F.sum("log10").alias("rare_score"))
    scored = scored.join(rare_words, "row", "left").join(rare_ngrams, "row", "left")

    score = col("score") + zeroifnull("rare_score")
    log_counts = col("log_counts") + zeroifnull("rare_logs")
    log_total = log10(lit(train_tokens + vocab_size + 1))
    result_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known") + zeroifnull("rare_known"),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": log_counts - col("n_tokens") * log_total,
        "score": score,
        "bits_per_byte": -score / log10(lit(2)) / col("n_bytes"),
    }
    passthrough_cols = [
        col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in result_cols
    ]
    return scored.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in result_cols.items())
    )


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), _END_TOKEN]


def _extract_ngrams(tokens: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte, in chunks. The text is left-padded with end tokens."""
    encoded = b" ".join(tokens)
    windows = np.ndarray(
        len(encoded), ">u8", _END_TOKEN * depth + encoded + bytes(8), strides=(1,)
    )
    for start in range(0, len(encoded), _CHUNK_BYTES):
        yield (
            windows[start : start + _CHUNK_BYTES] >> np.uint64(8 * (7 - depth))
        ).view(np.int64)


def _count_ngrams_and_words(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    word_counts: Counter[bytes] = Counter()

    def build_batch(
        key_col: str, keys: Sequence, total_counts: np.ndarray, train_counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = dict.fromkeys(_COUNTS_SCHEMA.names, pa.nulls(len(keys)))
        return pa.record_batch(
            columns | {key_col: keys, "seen": total_counts, "trained": train_counts},
            _COUNTS_SCHEMA,
        )

    def flush_word_counts() -> pa.RecordBatch:
        keys = list(word_counts)
        counts = np.fromiter(word_counts.values(), np.int64)
        word_counts.clear()
        return build_batch("word", keys, counts, counts)

    def iter_flagged_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in iter_blocks(batch, batch["text"]):
            for text, is_training in zip(
                to_bytes_array(block["text"]), block["trains"].to_pylist()
            ):
                tokens = _tokens(text)
                if is_training:
                    word_counts.update(tokens)
                yield from (
                    ngrams << 1 | bool(is_training)
                    for ngrams in _extract_ngrams(tokens, depth)
                )

    for batch in batches:
        for keys, counts in preaggregate_counts(iter_flagged_ngrams(batch)):
            yield build_batch("gram", keys >> 1, counts, counts * (keys & 1))
        if len(word_counts) > _MAX_BUFFERED_WORDS:
            yield flush_word_counts()
    yield flush_word_counts()


class _Scorer:
    """Computes partial scores from broadcast words and n-grams, and lists the rest for joining."""

    def __init__(
        self,
        word_counts: dict[bytes, int],
        ngrams: np.ndarray,
        log_probs: np.ndarray,
        depth: int,
    ) -> None:
        self.word_counts = word_counts
        self.grams = pd.Index(ngrams)
        self.log10 = np.append(log_probs, 0.0)
        self.depth = depth

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._sums(_tokens(text)) for text in to_bytes_array(texts)], _SUMS_TYPE
        )

    def _sums(self, tokens: list[bytes]) -> tuple:
        counts = np.fromiter(
            map(self.word_counts.get, tokens, repeat(0)), np.float64, len(tokens)
        )
        rare_words = [tokens[i] for i in np.flatnonzero(counts == 0).tolist()]
        n_bytes, score, rare_ngrams = 0, 0.0, []
        for ngrams in _extract_ngrams(tokens, self.depth):
            indices = self.grams.get_indexer(ngrams)
            n_bytes = n_bytes + len(ngrams)
            score = score + self.log10[indices].sum()
            rare_ngrams += ngrams[indices < 0].tolist()
        n_known = len(tokens) - len(rare_words)
        log_counts = np.log10(counts + 1).sum()
        return len(tokens), n_bytes, n_known, log_counts, score, rare_words, rare_ngrams
