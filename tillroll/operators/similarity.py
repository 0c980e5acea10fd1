"""Fuzzy matching of strings at edit distance 1 without an all-pairs comparison.

A single edit leaves either the first or the last half of a string unchanged, so candidates are
matched on their halves. When many strings share a half, such as a common first name, they are
matched on their deletion variants instead, which costs one row per character but avoids skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    substr,
    substring,
    xxhash64,
)

from tillroll.functions.keys import any_null
from tillroll.operators.skew import apply_per_key
from tillroll.sources.scratch import materialize

# Maximum number of strings sharing a half that are compared pairwise.
_FEW_TEXTS = 64


def find_one_edit_pairs(df: DataFrame, block: str, text: str) -> DataFrame:
    """Return the pairs `text_a` < `text_b` that share a `block` value and have edit distance 1.

    `df` must be unique on block and text. Regular blocks are shuffled once by the blocking key,
    while hot blocks are partitioned by string half. Each candidate pair is then verified by its
    Levenshtein distance.
    """
    texts = df.where(~any_null([block, text])).select(block, text).toDF("block", "text")
    return (
        apply_per_key([texts], "block", _match_regular_blocks, _match_hot_blocks)
        .where(
            (col("text_a") < col("text_b")) & (levenshtein("text_a", "text_b", 1) == 1)
        )
        .toDF(block, "text_a", "text_b")
        .distinct()
    )


def _match_regular_blocks(texts: DataFrame) -> DataFrame:
    # Without an explicit count, Spark coalesces partitions based on their size before the explode.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _match_on_halves(_explode_halves(texts.repartition(num_partitions, "block")))


def _match_hot_blocks(texts: DataFrame) -> DataFrame:
    return apply_per_key(
        [_explode_halves(texts)], "half", _match_on_halves, _match_on_deletion_variants
    )


def _explode_halves(texts: DataFrame) -> DataFrame:
    """Return a row per string and `half`. Pairs of unequal length match at the shorter one's width."""
    length = F.length("text")
    widths = sequence(((length - 1) / 2).cast("int"), (length / 2).cast("int"))
    prefix_and_suffix = array(left("text", "width"), right("text", "width"))
    return (
        texts.withColumn("width", explode(widths))
        .select("block", "text", posexplode(prefix_and_suffix).alias("side", "end"))
        .select("block", "text", xxhash64("block", "side", "end").alias("half"))
    )


def _match_on_halves(halves: DataFrame) -> DataFrame:
    """Generate candidate pairs from strings that share a half."""
    groups_df = halves.groupBy("half", "block").agg(collect_list("text").alias("texts"))
    candidate_groups_df = materialize(groups_df.where(size("texts") > 1).drop("half"))
    is_small_group = size("texts") <= _FEW_TEXTS
    pairs_df = (
        candidate_groups_df.where(is_small_group)
        .withColumn("text_a", explode("texts"))
        .select("block", "text_a", explode("texts").alias("text_b"))
    )
    large_groups_df = candidate_groups_df.where(~is_small_group).select(
        "block", explode("texts").alias("text")
    )
    return pairs_df.union(_match_on_deletion_variants(large_groups_df))


def _match_on_deletion_variants(texts: DataFrame) -> DataFrame:
    """Generate candidate pairs that are equal after deleting at most one character from each.

    This covers all pairs at edit distance 1 (Mor and Fraenkel, 1982). The number of strings sharing
    a variant is bounded by its length and the alphabet size, regardless of the block size.
    """
    value, position = col("text"), col("gap")
    # The position past the last character deletes nothing, yielding the original string.
    variant = concat(substring(value, 1, position - 1), substr(value, position + 1))
    distinct_df = texts.select("block", "text").distinct()
    positions_df = distinct_df.withColumn(
        "gap", explode(sequence(lit(1), F.length(value) + 1))
    )
    variants_df = positions_df.select(
        xxhash64("block", variant).alias("form"), "block", "text"
    )
    left_df, right_df = (
        variants_df.withColumnRenamed("text", name) for name in ("text_a", "text_b")
    )
    # Force a sort-merge join: the planner's size estimate ignores the explode, so it might broadcast.
    return left_df.join(right_df.hint("merge"), ["form", "block"]).drop("form")
