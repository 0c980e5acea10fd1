import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, create_map, lit, when

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, get_executed_plan
from tillroll.llm import shards as sharding
from tillroll.llm.shards import assign_shards, sample_communication_matrix, write_shards


def get_shard_slots(rows):
    return sorted((row.shard, row.slot) for row in rows)


def get_expected_shard_slots(num_rows, num_shards):
    sizes = (
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    )
    return [(shard, slot) for shard, size in enumerate(sizes) for slot in range(size)]


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark):
    ids_df = spark.range(20_003)
    sharded_df = assign_shards(ids_df, 7)
    rows = sharded_df.collect()
    assert get_shard_slots(rows) == get_expected_shard_slots(20_003, 7)
    assert sorted(row.id for row in rows) == list(range(20_003))
    assert np.abs(np.corrcoef(np.array(rows).T) - np.eye(3)).max() < 0.03
    assert set(assign_shards(ids_df.repartition(3), 7).collect()) == set(rows)
    assert len(set(assign_shards(ids_df, 7, seed=1).collect()) & set(rows)) < 10
    assert not re.search(
        "Python|Arrow|RDD|SinglePartition", get_executed_plan(sharded_df)
    )


def test_assignments_match_in_memory_reference_shuffle(spark):
    def spark_xxhash64(*values):
        """Reproduce Spark's xxhash64 for integers passed as (value, byte width) pairs."""
        state = 42
        for value, size in values:
            state = xxhash.xxh64_intdigest(
                value.to_bytes(size, "little", signed=True), state
            )
        return (state + 2**63) % 2**64 - 2**63

    def salted_hash(salt, *values):
        return spark_xxhash64((0, 8), (salt, 4), *((value, 8) for value in values))

    source_blocks, target_blocks = ([[] for _ in range(256)] for _ in range(2))
    for row_id in sorted(range(4_096), key=lambda row_id: spark_xxhash64((row_id, 8))):
        source_blocks[salted_hash(0, spark_xxhash64((row_id, 8))) % 256].append(row_id)
    matrix = sample_communication_matrix(
        np.array(list(map(len, source_blocks))), np.full(256, 16), seed=0
    )
    for source, row_ids in enumerate(source_blocks):
        permuted = iter(
            sorted(
                enumerate(row_ids), key=lambda entry: salted_hash(1, source, entry[0])
            )
        )
        for target, (position, row_id) in zip(
            np.repeat(range(256), matrix[source]), permuted, strict=True
        ):
            target_blocks[target].append((salted_hash(2, source, position), row_id))
    shuffled_ids = [row_id for block in target_blocks for _, row_id in sorted(block)]

    actual = assign_shards(spark.range(4_096), 4).orderBy("shard", "slot").collect()
    assert actual == [
        (row_id, *divmod(index, 1_024)) for index, row_id in enumerate(shuffled_ids)
    ]


def test_duplicate_rows_are_distributed_evenly(spark):
    duplicates_df = spark.range(6_000).select((col("id") % 3 == 0).alias("copy"))
    rows = assign_shards(duplicates_df, 4).collect()
    assert get_shard_slots(rows) == get_expected_shard_slots(6_000, 4)
    assert all(
        420 < count < 580 for count in Counter(r.shard for r in rows if r.copy).values()
    )


def test_heavily_duplicated_row_does_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MOST_BLOCKS", 12)
    value = when(col("id") % 3 > 0, col("id")).alias("value")
    skewed_df = spark.range(9_000).select(
        value, create_map(lit("a"), lit(1)).alias("tags")
    )
    block_sizes = sharding._assign_blocks(
        skewed_df, blocks=12, crowded_from=1_500, seed=0
    )[1]
    assert block_sizes.sum() == 9_000 and block_sizes.max() < 850

    rows = assign_shards(skewed_df, 4, block_rows=100).collect()
    assert get_shard_slots(rows) == get_expected_shard_slots(9_000, 4)
    assert Counter(row.value for row in rows) == Counter(
        row.value for row in skewed_df.collect()
    )
    duplicates_per_shard = Counter(row.shard for row in rows if row.value is None)
    assert all(650 < count < 850 for count in duplicates_per_shard.values())


def test_handles_edge_case_rows_and_more_shards_than_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000, "twice", "twice"]
    ids = [None, None, *range(len(texts) - 4), 1, 1]
    docs_df = create_documents_df(
        spark, texts, ids, SLOT=["clash"] * len(texts), row=["kept"] * len(texts)
    )
    write_shards(docs_df, str(tmp_path / "shards"), 40)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert get_shard_slots(rows) == get_expected_shard_slots(len(texts), 40)
    assert Counter(row[:3] for row in rows) == Counter(
        (*pair, "kept") for pair in zip(ids, texts)
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []


def test_counts_follow_hypergeometric_distribution():
    sizes = np.array([4, 6]), np.array([5, 5])
    observed = Counter(
        sample_communication_matrix(*sizes, seed)[0, 0] for seed in range(4_000)
    )
    for count in range(5):
        probability = math.comb(5, count) * math.comb(5, 4 - count) / math.comb(10, 4)
        assert observed[count] / 4_000 == pytest.approx(probability, abs=0.025)


def test_matrix_marginals_are_exact_for_a_trillion_rows():
    source_sizes = np.full(50, 2 * 10**10)
    target_sizes = np.full(40, 25 * 10**9)
    matrix = sample_communication_matrix(source_sizes, target_sizes, seed=0)
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
