"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each pass every node moves to the one among itself and its neighbours that draws the lowest lot,
and edges that have become loops drop out. The graph shrinks by a constant factor per pass, so a
chain of any length takes a logarithmic number of ever cheaper passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tillroll.operators.frames import create_small_df
from tillroll.operators.skew import get_hot_key_threshold, find_hot_keys, salted_join
from tillroll.sources.scratch import materialize, materialize_and_count

# For a rest of so few edges, starting the jobs of further passes would cost more than the work.
MAX_LOCAL_EDGES = 10_000


def connected_components(
    edges: DataFrame, few_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """For each `node` of the edges from `a` to `b` that is linked to another, its `component`.

    Nodes are integers. A component is named after one of its nodes; which one is open.
    """
    links = edges.select("a", "b").where(col("a") != col("b"))
    graph, size = materialize_and_count(links.union(links.select("b", "a")))
    passes: list[tuple[DataFrame, int]] = []
    while not passes or size > few_edges:
        nearby = graph.union(graph.select("a", col("a").alias("b")))
        lowest = min_by("b", _node_priority("b", len(passes))).alias("component")
        moves = materialize(nearby.groupBy(col("a").alias("node")).agg(lowest))
        passes.append((moves, size))
        hot = _hot(graph, "a", size)
        moved = _relabel_nodes(_relabel_nodes(graph, "a", moves, hot), "b", moves, hot)
        graph, size = materialize_and_count(
            moved.where(col("a") != col("b")).distinct()
        )

    labels = _union_find_components(graph)
    for moves, size in reversed(passes):
        labels = _relabel_nodes(
            moves, "component", labels, _hot(moves, "component", size)
        )
    return labels


def _node_priority(node: str, pass_number: int) -> Column:
    """The first pass goes by id, which folds at once every star that has its lowest id as hub."""
    return xxhash64(node, lit(pass_number)) if pass_number else col(node)


def _hot(rows: DataFrame, column: str, most_rows: int) -> list[int]:
    return (
        find_hot_keys(rows, column)
        if most_rows >= get_hot_key_threshold(rows.sparkSession)
        else []
    )


def _relabel_nodes(
    rows: DataFrame, column: str, moves: DataFrame, hot: Sequence[int]
) -> DataFrame:
    """`rows` with each node in `column` replaced by where it has moved, if anywhere."""
    joined = salted_join(rows, moves.toDF(column, "_moved"), column, "left", hot)
    return joined.withColumn(column, coalesce("_moved", column)).select(*rows.columns)


def _union_find_components(graph: DataFrame) -> DataFrame:
    """The components of the few edges that are left, by union-find."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in graph.collect():
        parent[root(a)] = root(b)
    labels = [(node, root(node)) for node in parent]
    return create_small_df(graph.sparkSession, labels, "node bigint, component bigint")
