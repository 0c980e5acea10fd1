"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of a language or document by descending frequency. Each document is
assigned the language whose profile has the smallest out-of-place distance to its own. N-grams are
sequences of one to five UTF-8 bytes within a lowercased word padded with a space on each side.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tillroll.errors import JobError
from tillroll.llm.blocks import (
    merge_counts,
    to_bytes_array,
    make_block_udf,
    iter_blocks,
    normalize_texts,
    positions_within_groups,
    preaggregate_counts,
)
from tillroll.llm.columns import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_MAX_NGRAM_LENGTH = 5
_NGRAM_BITS = 8 * _MAX_NGRAM_LENGTH
_CHUNK_BYTES = 2**18
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` integer-encoded n-grams per language, ordered by descending frequency."""

    grams: Mapping[str, Sequence[int]]
    size: int

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the nearest `lang` and a `score` from 0 to 1 (identical profiles).

        The result is `und` with score 0 if the text is null or contains no letters, or if there are
        no trained profiles. Ties are broken by language name in ascending order.
        """
        rank_table = _RankTable(self.grams, self.size)
        return make_block_udf(lambda: rank_table.identify, "lang string, score double")(
            sanitize_text(text)
        )


def train_language_profiles(docs: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile for each `lang` from n-gram counts over the full `text` of its documents.

    Rows with a null language are skipped and duplicate rows are counted each time. Frequency ties
    are broken by n-gram byte order. Empty input produces no profiles.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked_df = counts_df.withColumn("rank", rank).where(col("rank") <= size)
    sorted_ngrams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = ranked_df.groupBy("lang").agg(sorted_ngrams).take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise JobError(
            f"lang has over {MAX_LANGUAGES:,} values, so it cannot name languages"
        )
    return LanguageProfiles(dict(profiles), size)


class _RankTable:
    """Inverted index from each n-gram to the languages that contain it and its rank in each."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int) -> None:
        self.size = size
        self.languages = sorted(profiles)
        ngram_lists = [profiles[language] for language in self.languages]
        lengths = np.fromiter(map(len, ngram_lists), np.int64)
        ngrams = np.fromiter(chain.from_iterable(ngram_lists), np.int64)
        order = np.argsort(ngrams, kind="stable")
        self.owners = np.repeat(np.arange(len(ngram_lists)), lengths)[order]
        self.ranks = positions_within_groups(lengths)[order]
        # No n-gram encodes to 0, so it acts as an empty sentinel row that keeps lookups in bounds.
        self.grams = np.union1d(ngrams, [0])
        self.bounds = np.append(np.searchsorted(ngrams[order], self.grams), len(ngrams))

    def identify(self, texts: pa.Array) -> pa.Array:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        languages, scores = zip(
            *(
                (
                    self._nearest(text)
                    if has_letter and self.languages
                    else (UNDETERMINED, 0.0)
                )
                for text, has_letter in zip(_normalize_texts(texts), letter_mask)
            )
        )
        fields = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    def _nearest(self, text: bytes) -> tuple[str, float]:
        chunk_counts = [
            np.unique(ngrams, return_counts=True) for ngrams in _extract_ngrams(text)
        ]
        ngrams, counts = (
            chunk_counts[0] if len(chunk_counts) == 1 else merge_counts(chunk_counts)
        )
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self.grams, profile, "right") - 1
        offsets = self.bounds[rows]
        match_counts = np.where(
            self.grams[rows] == profile, self.bounds[rows + 1] - offsets, 0
        )
        entry_idx = np.repeat(offsets, match_counts) + positions_within_groups(
            match_counts
        )
        rank_diffs = np.abs(
            self.ranks[entry_idx] - np.repeat(np.arange(len(profile)), match_counts)
        )
        # An n-gram missing from a language incurs the maximum penalty, `size`; a match incurs less.
        penalty_reductions = np.bincount(
            self.owners[entry_idx], self.size - rank_diffs, len(self.languages)
        )
        distances = self.size * len(profile) - penalty_reductions
        best_idx = int(distances.argmin())
        return self.languages[best_idx], 1 - distances[best_idx] / (
            self.size * len(profile)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    language_ids: dict[str, int] = {}

    def iter_keys() -> Iterator[np.ndarray]:
        for batch in batches:
            for block in iter_blocks(batch, batch["text"]):
                for language, text in zip(
                    block["lang"].to_pylist(), _normalize_texts(block["text"])
                ):
                    language_id = language_ids.setdefault(language, len(language_ids))
                    yield from (
                        ngrams | language_id << _NGRAM_BITS
                        for ngrams in _extract_ngrams(text)
                    )

    for keys, counts in preaggregate_counts(iter_keys()):
        languages = pa.array(list(language_ids), pa.string()).take(keys >> _NGRAM_BITS)
        ngrams = keys & (1 << _NGRAM_BITS) - 1
        yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    return (
        text.translate(_LETTERS_ONLY)
        for text in to_bytes_array(normalize_texts(texts, r"\pL\pM"))
    )


def _extract_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield all n-grams of the space-separated words in `text`, in chunks if the text is long."""
    data = np.frombuffer(b" " + text + b" " * _MAX_NGRAM_LENGTH, np.uint8)
    for start in range(0, len(text) + 1, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + _MAX_NGRAM_LENGTH - 1].astype(
            np.int64
        )
        count = len(chunk) - _MAX_NGRAM_LENGTH + 1
        is_letter = chunk != _SPACE
        ngrams, in_word = chunk[:count], is_letter[:count]
        ngrams_by_length = [ngrams[in_word]]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams = ngrams << 8 | chunk[offset : offset + count]
            if offset == 1:
                in_word = in_word | is_letter[1 : 1 + count]
            else:
                in_word = in_word & is_letter[offset - 1 : offset - 1 + count]
            ngrams_by_length.append(ngrams[in_word])
        yield np.concatenate(ngrams_by_length)
