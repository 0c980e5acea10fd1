"""Uniform shuffle into shards of exact sizes (Sanders, 1998; Gustedt, 2003), in pure Spark SQL.

Rows are hashed into source blocks, and every shard is split into target pieces of known size. The
number of rows each block sends to each piece is sampled first, from the multivariate hypergeometric
distribution that a uniformly random permutation would follow. Each block is then permuted and
distributed according to those counts, and each piece is permuted again. No task sorts a whole
shard, and no global row numbering is needed.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.columns import content_hash
from tillroll.sources.files import HadoopFileSystem, escape_glob
from tillroll.sources.scratch import materialize, new_scratch_path

MIN_BLOCKS = 256
MOST_BLOCKS = 2_048

_BLOCKS_PER_FILE = 256


def assign_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, block_rows: int = 1_000_000
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one, and all such assignments are equally likely. The result
    depends only on the rows and the seed, not on row order or partitioning. Null and duplicate rows
    are assigned like any others, and existing `shard` or `slot` columns are replaced. `rows` is
    evaluated several times and must be deterministic.

    Blocks and pieces hold about `block_rows` rows. The communication matrix is capped at
    `MOST_BLOCKS` per dimension; beyond that, blocks and pieces grow and Spark sorts them on disk. A
    row with enough duplicates to skew its block is spread across all blocks.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = rows.drop("shard", "slot")
    row_count = rows.count()
    num_blocks = min(MOST_BLOCKS, max(MIN_BLOCKS, math.ceil(row_count / block_rows)))
    pieces_per_shard = math.ceil(num_blocks / num_shards)

    packed, block_sizes = _assign_blocks(
        rows, num_blocks, 2 * max(block_rows, row_count // num_blocks), seed
    )
    shard_sizes = row_count // num_shards + (
        np.arange(num_shards) < row_count % num_shards
    )
    piece_bounds = (
        shard_sizes[:, None] * np.arange(pieces_per_shard + 1) // pieces_per_shard
    )
    matrix = sample_communication_matrix(
        block_sizes, np.diff(piece_bounds).ravel(), seed
    )

    # Number the rows first so that identical rows get independent random sort keys.
    numbered_df = packed.withColumn("number", _place("block", "content"))
    permuted_df = numbered_df.withColumn(
        "rank", _place("block", _seeded_hash(seed, 1, "block", "number"))
    )
    with_offsets_df = permuted_df.join(
        _build_rank_offsets(rows.sparkSession, matrix), "block"
    )
    piece = _binary_search_floor(col("starts"), col("rank"), matrix.shape[1])
    routed_df = with_offsets_df.select(
        "row",
        piece.alias("piece"),
        _seeded_hash(seed, 2, "block", "number").alias("lot"),
    )

    shard = expr(f"piece div {pieces_per_shard}")
    shard_size = row_count // num_shards + (shard < row_count % num_shards).cast("long")
    offset_numerator = shard_size * (col("piece") % pieces_per_shard)
    slot = call_function("div", offset_numerator, lit(pieces_per_shard)) + _place(
        "piece", "lot"
    )
    columns = (col("row")[name].alias(name) for name in rows.columns)
    return routed_df.select(
        *columns, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(rows: DataFrame, folder: str, num_shards: int, seed: int = 0) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard."""
    sharded_df = assign_shards(rows, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.parquet(folder, mode="errorifexists", partitionBy="shard")


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many rows each source sends to each target in a uniformly random permutation."""
    rng = np.random.default_rng(seed % 2**64)
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    remaining_capacity = target_sizes.astype(np.int64)
    for source, size in enumerate(source_sizes):
        matrix[source] = _sample_hypergeometric(rng, remaining_capacity, int(size))
        remaining_capacity -= matrix[source]
    return matrix


def _assign_blocks(
    rows: DataFrame, blocks: int, crowded_from: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each `row` as a struct with its `content` hash and `block`, plus the block sizes."""

    def collect_block_sizes(packed: DataFrame) -> np.ndarray:
        sizes = np.zeros(blocks, np.int64)
        for block, size in packed.groupBy("block").count().collect():
            sizes[block] = size
        return sizes

    packed = rows.select(struct("*").alias("row"), content_hash(rows).alias("content"))
    packed = packed.withColumn(
        "block", pmod(_seeded_hash(seed, 0, "content"), lit(blocks))
    )
    sizes = collect_block_sizes(packed)
    skewed_blocks = np.flatnonzero(sizes >= crowded_from).tolist()
    if not skewed_blocks:
        return packed, sizes
    is_skewed = col("block").isin(skewed_blocks)
    packed = packed.where(~is_skewed).unionByName(
        _spread_duplicates(packed.where(is_skewed), blocks)
    )
    return packed, collect_block_sizes(packed)


def _spread_duplicates(packed: DataFrame, blocks: int) -> DataFrame:
    """Move the n-th copy of each row forward by n blocks, shuffling counts instead of copies."""
    count, step = col("count"), col("step")
    steps = explode(sequence(lit(0), least(count, lit(blocks)) - 1))
    counts_df = packed.groupBy(*packed.columns).count().withColumn("step", steps)
    counts_df = counts_df.withColumn("block", (col("block") + step) % blocks)
    num_copies = call_function("div", count - step - 1, lit(blocks)) + 1
    # The counts are small, so without a partition count Spark would explode them all in one task.
    repartitioned_df = materialize(counts_df).repartition(blocks, "block")
    return repartitioned_df.withColumn(
        "copy", explode(sequence(lit(1), num_copies))
    ).select(packed.columns)


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, wanted: int
) -> np.ndarray:
    """Sample `wanted` items without replacement and return the count for each category.

    NumPy's own sampler is limited to a billion items. Here a binomial draw selects approximately
    the right number, and further draws add or remove the difference. Every step treats all items
    symmetrically, so the final sample is uniform.
    """
    sampled = np.zeros_like(population)
    while deficit := wanted - int(sampled.sum()):
        pool = population - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


def _build_rank_offsets(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Write and load a scratch table of the starting rank of each piece within each `block`."""
    folder = new_scratch_path(spark, "shard-counts")
    fs = HadoopFileSystem(spark, folder)
    starts = matrix.cumsum(axis=1) - matrix
    for first_block in range(0, len(starts), _BLOCKS_PER_FILE):
        chunk = enumerate(
            starts[first_block : first_block + _BLOCKS_PER_FILE].tolist(), first_block
        )
        lines = (
            json.dumps({"block": block, "starts": ranks}) for block, ranks in chunk
        )
        fs.write_new_text(folder, f"from-{first_block}.json", "\n".join(lines))
    return spark.read.schema("block long, starts array<long>").json(escape_glob(folder))


def _seeded_hash(seed: int, salt: int, *columns: str) -> Column:
    return xxhash64(lit(seed).cast("long"), lit(salt), *columns)


def _place(partition_col: str, order: Column | str) -> Column:
    return (
        row_number().over(Window.partitionBy(partition_col).orderBy(order)).cast("long")
        - 1
    )


def _binary_search_floor(sorted_array: Column, value: Column, size: int) -> Column:
    """Return the last index whose element is at most `value`, in an array of length `size`."""
    steps = array(
        *(lit(2**exponent) for exponent in reversed(range(size.bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)
