"""Exact quantile scores without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillroll.operators.ordered import OrderedGroups


def quantile_scores(
    df: DataFrame, row_count: int, measures: Mapping[str, Column], levels: int
) -> dict[str, Column]:
    """Return an expression per non-null measure that scores each row from 1 to `levels`.

    A score is 1 + floor(levels * W / row_count), where W counts the rows with a strictly lower
    value, so ties get the same score. Distinct values are ranked in parallel, and only each score's
    lower bound is collected to the driver. Scoring a row then takes just a few comparisons.
    """
    measure_structs = [
        struct(lit(name).alias("measure"), v.alias("value"))
        for name, v in measures.items()
    ]
    ranked = OrderedGroups.of(
        df.select(inline(array(*measure_structs))),
        key="measure",
        order=["value"],
        collapse=lambda values_df: values_df.groupBy("measure", "value").agg(
            count("*").alias("rows")
        ),
    ).with_sum_before("lower", col("rows"))
    score = 1 + call_function("div", col("lower") * levels, lit(row_count))
    lower_bounds = (
        ranked.rows()
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value"))
        .collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for name, level, lower_bound in sorted(lower_bounds):
        scores[name] = when(measures[name] >= lower_bound, level).otherwise(
            scores[name]
        )
    return scores
