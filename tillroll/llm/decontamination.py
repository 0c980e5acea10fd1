"""Detect benchmark contamination in a corpus, including paraphrases, by latent semantic retrieval.

1. Items and documents are split into passages and TF-IDF weighted over the benchmark vocabulary,
   with document frequencies from the whole corpus.
2. A distributed randomised SVD of all item and corpus passages defines a latent space. Every
   document passage is projected into it and compared with the items by cosine similarity.
3. A candidate is a leak if it contains most of the item passage's words in order, as measured by
   the longest common subsequence (LCS), or meets a lower threshold and contains the item's answer.

Words are case-insensitive runs of letters and digits, or single characters in scripts written
without spaces. One latent space is fitted regardless of benchmark size, and the corpus is scanned
three times and never shuffled. The SVD materializes its weighted terms only for large vocabularies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.blocks import (
    make_block_udf,
    iter_blocks,
    normalize_texts,
    positions_within_groups,
    hash_tokens,
)
from tillroll.llm.columns import sanitize_text
from tillroll.llm.gathering import build_hash_bitmap, get_bitmap_positions
from tillroll.llm.latent import right_singular_vectors, sparse_product
from tillroll.operators.frames import union_all
from tillroll.sources.scratch import materialize, materialize_and_count

# A window spans two adjacent document passages, so any item passage fits entirely in one window.
_DOCUMENT_PASSAGE_WORDS = 32
_ITEM_PASSAGE_WORDS = 24
_CLOSING_WORDS = 4
_WINDOW_BATCH_SIZE = 1_024
_PASSAGES_AT_A_TIME = 4_096
_CORPUS_WEIGHT = 0.25
_SAMPLE_RESOLUTION = 2**40

# If the benchmark has more distinct words than this, some of them share a matrix column.
_MAX_VOCAB_SIZE = 2**14

_WORD_BYTE_MASK = bytes(b >= 0x80 or chr(b).isalnum() for b in range(256))
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
_PASSAGE_SCHEMA = "words array<long>, answer binary, words_to_end long"
_EMBEDDING_SCHEMA = "direction array<float>, length float, log_chance double"
_EVIDENCE_SCHEMA = (
    "word_offset: long, cosine: double, lcs_share: double, answer_found: boolean"
)


@dataclass(frozen=True)
class Search:
    """Match thresholds and resource limits for leak detection.

    A window is a candidate if its cosine similarity is at least `cosine_share` of the value
    expected for a window containing a verbatim copy of the item passage. It is a leak if at least
    `lcs_share` of the passage's words appear in order within 1.5 times the passage length, or
    `lcs_share_with_answer` if the answer follows. Either way, at least `fewest_words` must match.

    Shorter items must match verbatim. If their words are so common in the corpus that the
    probability of a random match at a given position exceeds `most_chance`, the item must match the
    entire document.

    The latent space has `rank` dimensions and is fitted on the items and the whole corpus. Set
    `sample_passages` for an approximate fit on about that many corpus passages. The item index is
    broadcast if it fits in `broadcast_bytes`. Otherwise tasks stream it from shared storage through
    Arrow's filesystem API, with identical results.
    """

    cosine_share: float = 0.3
    lcs_share: float = 0.6
    lcs_share_with_answer: float = 0.5
    fewest_words: int = 8
    most_chance: float = 1e-6
    rank: int = 256
    sample_passages: int | None = None
    broadcast_bytes: int = 32 * 2**20


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return one row per document and leaked item, with evidence from the best-matching passage.

    `benchmark_df` has an `item_id` of any type, `text` and an optional `answer`, which defaults to
    the item's last few words. The output columns are `doc_id`, `item_id`, `word_offset` (the
    approximate start of the match), `cosine`, `lcs_share` and `answer_found`. Ties in `lcs_share`
    go to the earliest match in the document. Null and empty texts never match on either side, and
    long texts are not truncated. Duplicate documents are each reported, duplicate items are
    reported once, and null IDs are preserved. Other columns are ignored.
    """
    return docs_df.select(
        "doc_id", inline(_build_leaks_column(docs_df, benchmark_df, config))
    )


def drop_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Search = Search()
) -> DataFrame:
    """Drop rows whose own text contains a leak per `find_leaks`, leaving other rows unchanged."""
    return docs_df.where(
        F.size(_build_leaks_column(docs_df, benchmark_df, config)) == 0
    )


def lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using Hyyro's bit-parallel method (2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(pattern)) - 1
    for word in words:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(pattern) - unmatched.bit_count()


def _build_leaks_column(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Search
) -> Column:
    """Build an array column of the leaks found in each document."""
    has_answers = "answer" in map(str.lower, benchmark_df.columns)
    answer = sanitize_text("answer" if has_answers else lit(None)).alias("answer")
    items_df = benchmark_df.select(
        "item_id", sanitize_text("text").alias("text"), answer
    )
    id_type = items_df.dtypes[0][1]
    schema = f"item_id {id_type}, {_PASSAGE_SCHEMA}"
    result_type = f"array<struct<item_id: {id_type}, {_EVIDENCE_SCHEMA}>>"
    passages_df, count = materialize_and_count(
        items_df.distinct().mapInArrow(_extract_item_passages, schema)
    )
    if not count:
        return array().cast(result_type)

    space = _fit_latent_space(docs_df, passages_df, count, config)
    index_df = materialize(
        passages_df.mapInArrow(space.placed, f"{schema}, {_EMBEDDING_SCHEMA}")
    )
    read_index = _make_index_reader(index_df, count, config)
    finder = _Finder(
        space, read_index, config, to_arrow_type(DataType.fromDDL(result_type))
    )
    return make_block_udf(lambda: finder.leaks, result_type)(sanitize_text("text"))


def _fit_latent_space(
    docs_df: DataFrame, passages: DataFrame, count: int, config: Search
) -> _LatentSpace:
    space = _LatentSpace(
        build_hash_bitmap(passages.select(explode("words").alias("hash")))
    )
    texts_df = docs_df.select(sanitize_text("text").alias("text"), "doc_id")
    counts_df = texts_df.select("text").mapInArrow(
        space.count_passages, "term int, passages long"
    )
    frequencies = dict(counts_df.groupBy("term").sum("passages").collect())
    total = frequencies.pop(-1, 0)
    space.weigh_terms(frequencies, total)

    if config.sample_passages is not None and config.sample_passages < total:
        bucket = pmod(xxhash64("doc_id", "text"), lit(_SAMPLE_RESOLUTION))
        texts_df = texts_df.where(
            bucket < _SAMPLE_RESOLUTION * config.sample_passages // total
        )
        total = config.sample_passages

    # Scale the corpus to a fixed fraction of the items' total weight, regardless of its size.
    weight = math.sqrt(_CORPUS_WEIGHT * count / max(total, 1))
    combined_df = union_all([passages.select("words"), texts_df.select("text")])
    to_matrix = partial(space.matrix, corpus_weight=weight)
    space.project(
        right_singular_vectors(
            combined_df, space.width, config.rank, to_matrix=to_matrix
        )
    )
    return space


def _make_index_reader(
    index: DataFrame, count: int, config: Search
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a function that tasks call to iterate over the full index in batches."""
    [(answer_bytes,)] = index.agg(F.sum(octet_length("answer"))).collect()
    if (
        answer_bytes + count * (4 * config.rank + 8 * _ITEM_PASSAGE_WORDS)
        <= config.broadcast_bytes
    ):
        broadcast_index = index.sparkSession.sparkContext.broadcast(
            index.toArrow().combine_chunks()
        )
        return lambda: broadcast_index.value.to_batches(_PASSAGES_AT_A_TIME)

    file_uris = index.inputFiles()

    def stream_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(FileSystem.from_uri, file_uris):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(_PASSAGES_AT_A_TIME, use_threads=False)

    return stream_batches


def _extract_item_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for items in iter_blocks(batch, batch[1]):
            rows = []
            for item_idx, (words, answer) in enumerate(
                zip(*map(_hash_words_per_text, items.columns[1:]))
            ):
                answer = (answer if len(answer) else words[-_CLOSING_WORDS:]).tobytes()
                last_start = max(0, len(words) - _ITEM_PASSAGE_WORDS)
                for start in (
                    [*range(0, last_start, _ITEM_PASSAGE_WORDS // 2), last_start]
                    if len(words)
                    else []
                ):
                    rows.append(
                        (
                            item_idx,
                            words[start:][:_ITEM_PASSAGE_WORDS],
                            answer,
                            len(words) - start,
                        )
                    )
            if rows:
                item_indices, *columns = map(pa.array, zip(*rows))
                names = ["item_id", "words", "answer", "words_to_end"]
                yield pa.record_batch([items[0].take(item_indices), *columns], names)


class _LatentSpace:
    """Maps benchmark words to matrix columns and, once fitted, to IDF weights and term vectors."""

    def __init__(self, bitmap: np.ndarray) -> None:
        self._slots = np.flatnonzero(
            np.unpackbits(bitmap.view(np.uint8), bitorder="little")
        )
        self.width = min(len(self._slots), _MAX_VOCAB_SIZE)

    def count_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the passages that contain each term. Term -1 holds the total passage count."""
        counts = np.zeros(self.width + 1, np.int64)
        for sizes, terms in self._corpus_terms(batches):
            counts += np.bincount(terms + 1, minlength=len(counts))
            counts[0] += len(sizes)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"term": nonzero.astype(np.int32) - 1, "passages": counts[nonzero]}
        )

    def weigh_terms(self, frequencies: dict[int, int], total: int) -> None:
        counts = np.zeros(self.width)
        counts[list(frequencies)] = list(frequencies.values())
        self._idf = (1 + np.log((1 + total) / (1 + counts))).astype(np.float32)

    def matrix(
        self, batches: Iterator[pa.RecordBatch], corpus_weight: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield a sparse TF-IDF row per item passage (`words`) and per corpus passage (`text`)."""
        for batch in batches:
            items, texts = (
                batch.select([name]).drop_null() for name in ("words", "text")
            )
            if len(items):
                yield self._matrix_rows(*self.terms(*_listed(items)), weight=1)
            for block_terms in self._corpus_terms([texts]):
                yield self._matrix_rows(*block_terms, corpus_weight)

    def project(self, singular_vectors: np.ndarray) -> None:
        self.term_vectors = singular_vectors * self._idf[:, None]

    def placed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each item passage's embedding and its log probability of matching by chance."""
        for batch in batches:
            words, lengths = _listed(batch)
            vectors = sparse_product(self.term_vectors, *self.terms(words, lengths))
            norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            offsets = np.arange(len(batch) + 1) * vectors.shape[1]
            log_probs = (
                1 - self._idf[self._columns(words)] - math.log(_DOCUMENT_PASSAGE_WORDS)
            )
            embedding_columns = {
                "direction": pa.ListArray.from_arrays(
                    offsets, (vectors / norms[:, None]).ravel()
                ),
                "length": norms,
                "log_chance": np.bincount(
                    np.repeat(np.arange(len(batch)), lengths), log_probs
                ),
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | embedding_columns
            )

    def terms(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's distinct term count and a flat array of those terms."""
        terms = self._columns(words)
        keys = np.sort(
            (np.repeat(np.arange(len(lengths)), lengths) << 32 | terms)[terms >= 0]
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return np.bincount(keys >> 32, minlength=len(lengths)), keys.astype(np.int32)

    @cached_property
    def _vocabulary(self) -> pd.Index:
        return pd.Index(self._slots)

    def _columns(self, words: np.ndarray) -> np.ndarray:
        indices = self._vocabulary.get_indexer(get_bitmap_positions(words))
        return np.where(indices < 0, -1, indices & _MAX_VOCAB_SIZE - 1)

    def _corpus_terms(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for texts in iter_blocks(batch["text"], batch["text"]):
                words, lengths = _hash_words(texts)
                yield self.terms(words, _split_into_passages(lengths)[2])

    def _matrix_rows(
        self, sizes: np.ndarray, terms: np.ndarray, weight: float
    ) -> pa.RecordBatch:
        rows, values = np.repeat(np.arange(len(sizes)), sizes), self._idf[terms]
        values = (
            values * weight / np.sqrt(np.bincount(rows, values**2))[rows]
        ).astype(np.float32)
        offsets = np.append(0, np.cumsum(sizes))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, entries) for entries in (terms, values)
        ]
        return pa.record_batch(list_arrays, ["columns", "values"])


@dataclass(frozen=True)
class _Finder:
    """Searches a block of texts for all item passages."""

    space: _LatentSpace
    parts: Callable[[], Iterable[pa.RecordBatch]]
    search: Search
    result_type: pa.DataType

    def leaks(self, texts: pa.Array) -> pa.Array:
        words, lengths = _hash_words(texts)
        doc_starts = np.cumsum(lengths) - lengths
        best_matches: list[dict[object, tuple]] = [{} for _ in range(len(texts))]
        for index_batch, candidates in self._candidates(words, lengths):
            passages = index_batch.to_struct_array()
            for doc_idx, start, passage_idx, cosine in candidates:
                text = words[
                    doc_starts[doc_idx] : doc_starts[doc_idx] + lengths[doc_idx]
                ]
                if match := self._match(passages[passage_idx], text, start):
                    item_id, (offset, lcs_share, answer_found) = (
                        passages[passage_idx]["item_id"].as_py(),
                        match,
                    )
                    evidence = lcs_share, -offset, answer_found, cosine
                    best_matches[doc_idx][item_id] = max(
                        evidence, best_matches[doc_idx].get(item_id, evidence)
                    )
        leaks_per_doc = [
            [
                (item, -neg_offset, cosine, lcs_share, answer_found)
                for item, (lcs_share, neg_offset, answer_found, cosine) in doc_matches
            ]
            for doc_matches in map(dict.items, best_matches)
        ]
        return pa.array(leaks_per_doc, self.result_type)

    def _candidates(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield index batches with their candidate windows, each as a tuple of document index,
        start word offset, item passage index and cosine similarity.
        """
        doc_indices, starts, passage_lengths = _split_into_passages(lengths)
        sizes, terms = self.space.terms(words, passage_lengths)
        term_offsets = np.append(0, np.cumsum(sizes))
        for batch_start in range(0, len(sizes), _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE + 1, len(sizes))
            batch_terms = terms[term_offsets[batch_start] : term_offsets[batch_end]]
            windows = sparse_product(
                self.space.term_vectors, sizes[batch_start:batch_end], batch_terms
            )
            windows[:-1] += windows[1:] * (
                starts[batch_start + 1 : batch_end, None] > 0
            )
            norms = np.maximum(np.linalg.norm(windows, axis=1), 1e-9)
            for index_batch in self.parts():
                directions = (
                    index_batch["direction"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(index_batch), -1)
                )
                # A window containing a verbatim copy has cosine = item norm / window norm. Both
                # sides of the threshold comparison are multiplied by the window norm.
                projections = windows[:_WINDOW_BATCH_SIZE] @ directions.T
                hits = np.flatnonzero(
                    projections
                    >= self.search.cosine_share * index_batch["length"].to_numpy()
                )
                rows, passage_indices = np.divmod(hits, len(index_batch))
                cosines = np.minimum(
                    projections[rows, passage_indices] / norms[rows], 1
                )
                columns = (
                    doc_indices[batch_start + rows],
                    starts[batch_start + rows],
                    passage_indices,
                    cosines,
                )
                yield index_batch, zip(*(column.tolist() for column in columns))

    def _match(
        self, passage: pa.StructScalar, text: np.ndarray, start: int
    ) -> tuple | None:
        """Return (offset, LCS share, answer found) for a leak overlapping the window, or None."""
        config = self.search
        words = passage["words"].values.to_numpy().tolist()
        size = len(words)
        min_share = min(config.lcs_share, config.lcs_share_with_answer)
        region_start = max(0, start - size // 2)
        min_words = min(size, config.fewest_words)
        region = text[
            region_start : start + 2 * _DOCUMENT_PASSAGE_WORDS + size // 2
        ].tolist()
        if lcs_length(words, region) < max(min_words, min_share * size):
            return None
        is_short = size < config.fewest_words
        is_common = math.exp(passage["log_chance"].as_py()) > config.most_chance
        if is_short and is_common and len(text) > size:
            return None

        span, step = (size, 1) if is_short else (size + size // 2, max(1, size // 4))
        best_lcs, offset = max(
            (lcs_length(words, region[offset : offset + span]), region_start + offset)
            for offset in range(0, len(region), step)
        )
        answer = passage["answer"].as_py()
        words_to_end = passage["words_to_end"].as_py()
        lookahead = (
            span + words_to_end + _DOCUMENT_PASSAGE_WORDS + len(answer) // text.itemsize
        )
        answer_found = answer in text[offset : offset + lookahead].tobytes()
        required_lcs = max(
            min_words, (min_share if answer_found else config.lcs_share) * size
        )
        return (
            (offset, best_lcs / size, answer_found)
            if best_lcs >= required_lcs
            else None
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spaced = pc.replace_substring_regex(
        normalize_texts(texts, r"\pL\pM\pN"), _UNSPACED_SCRIPT_PATTERN, r" \1 "
    )
    hashes, lengths = hash_tokens(spaced, _WORD_BYTE_MASK)
    return hashes.view(np.int64), lengths


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words, lengths = _hash_words(texts)
    return np.split(words, np.cumsum(lengths)[:-1])


def _listed(passages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        passages["words"].flatten().to_numpy(),
        passages["words"].value_lengths().to_numpy(),
    )


def _split_into_passages(
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's document index, start offset and length, given document word counts."""
    counts = -(-lengths // _DOCUMENT_PASSAGE_WORDS)
    doc_indices = np.repeat(np.arange(len(lengths)), counts)
    starts = positions_within_groups(counts) * _DOCUMENT_PASSAGE_WORDS
    return (
        doc_indices,
        starts,
        np.minimum(lengths[doc_indices] - starts, _DOCUMENT_PASSAGE_WORDS),
    )
