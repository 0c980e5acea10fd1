import base64
import os
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tillroll.llm.bpe import (
    TOKENIZER_DIR_ENV_VAR,
    SPLIT_PATTERN,
    Tokenizer,
    merge_bytes,
)
from tillroll.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def published():
    lines = (
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    pairs = (line.partition(b" ") for line in lines)
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in pairs}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, published):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 200, lang) for lang in SYLLABLES),
        "<|endoftext|>",
        "one",
    ]
    texts += [generate_text(2, 250_000), generate_text(3, 10_000).replace(" ", "")]
    docs = create_documents_df(spark, texts, decoded=["clash"] * len(texts))
    ids = docs.select(
        "doc_id", tokenizer.encode().alias("ids"), tokenizer.round_trip(packed=True)
    )
    rows_by_id = collect_by_id(ids.withColumn("bytes", tokenizer.decode("ids")))
    for doc_id, text in enumerate(texts):
        _, ids, round_trip, decoded = rows_by_id[doc_id]
        assert ids == published(text or "")
        assert round_trip.ids == struct.pack(f"<{len(ids)}I", *ids)
        assert round_trip.decoded == decoded == (text or "").encode()


@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" '\ns")
        )
    )
)
@settings(deadline=None)
def test_encoding_matches_tiktoken_for_arbitrary_text(tokenizer, published, texts):
    actual = tokenizer._encoder()(pa.array(texts, pa.string()))
    assert actual.to_pylist() == list(map(published, texts))


def test_splitting_matches_tiktoken_for_all_assigned_characters(tokenizer, published):
    all_characters = map(chr, range(0x110000))
    characters = (
        c for c in all_characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    )
    text = "".join(f"a{character}'s" for character in characters)
    assert tokenizer._encoder()(pa.array([text])).values.to_pylist() == published(text)


def test_merges_leftmost_pair_first_on_rank_tie():
    assert merge_bytes(b"aaa", {b"a": 0, b"aa": 1}) == (1, 0)
    assert merge_bytes(b"abc", {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4}) == (
        0,
        3,
    )


def test_unknown_ids_decode_to_null(spark, tokenizer, published):
    id_lists = [None, [], [10**6], [-1], [None], published("fine")]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "number int, ids array<int>"
    ).coalesce(1)
    actual = df.select(tokenizer.decode("ids")).collect()
    assert [decoded for (decoded,) in actual] == [None, b"", None, None, None, b"fine"]


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer, published):
    encoded_df = spark.range(1).select(tokenizer.encode(lit(b"a\xffb").cast("string")))
    assert encoded_df.first()[0] == published("a�b")


def test_empty_table_returns_no_tokens(spark, tokenizer):
    assert create_documents_df(spark, []).select(tokenizer.round_trip()).collect() == []
