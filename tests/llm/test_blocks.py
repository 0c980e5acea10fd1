from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import blocks
from tillroll.llm.perfect_hash import PerfectHash

NON_SPACE_BYTE_MASK = bytes(byte != ord(" ") for byte in range(256))


@given(st.lists(st.text("ab é\x00", max_size=40), max_size=8))
@settings(deadline=None)
def test_token_hashes_are_consistent_and_collision_free(texts):
    hashes, lengths = blocks.hash_tokens(
        pa.array(["cut off", *texts]).slice(1), NON_SPACE_BYTE_MASK
    )
    tokens = [[token for token in text.split(" ") if token] for text in texts]
    assert lengths.tolist() == list(map(len, tokens))
    flat_tokens = sum(tokens, [])
    assert (
        len(set(zip(flat_tokens, hashes.tolist())))
        == len(set(flat_tokens))
        == len(set(hashes.tolist()))
    )


def test_blocks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a", None, "b" * 3 * blocks.BLOCK_BYTES, "c"])
    assert [len(block) for block in blocks.iter_blocks(texts, texts)] == [2, 1, 1]


def test_preaggregated_counts_are_exact_when_flushed_early(monkeypatch):
    monkeypatch.setattr(blocks, "_TALLY_KEYS", 16)
    chunks = [np.random.default_rng(seed).integers(0, 90, 25) for seed in range(40)]
    partial_counts = list(blocks.preaggregate_counts(chunks))
    keys, counts = blocks.merge_counts(partial_counts)
    assert len(partial_counts) > 1
    assert dict(zip(keys, counts)) == Counter(np.concatenate(chunks))


@given(
    st.sets(st.binary(max_size=20), min_size=1, max_size=200),
    st.lists(st.binary(max_size=3)),
)
@settings(deadline=None)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, probe_keys):
    keys = sorted(keys)
    table = PerfectHash(pa.array(keys, pa.binary()))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    indices = table.find(pa.array(keys + probe_keys, pa.binary()))
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]
