"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision has a tree whose nodes are contexts
of 0 to `depth` preceding bytes, with a Krichevsky-Trofimov (KT) estimator at every node. A node
weights its own estimate against its children's by their likelihood on the training data, which
yields a mixture over all tree structures.

The estimates are independent of data order, so the model can be computed from n-gram counts. An
n-gram is a byte and its `depth` preceding bytes, packed into one big-endian integer. Subtrees
rooted at depth three are weighted on the executors, and depth-two nodes as DataFrame rows. Only the
top two levels, which have at most 256 * 255 nodes, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright, xxhash64

from tillroll.sources.scratch import materialize

_SUBTREE_DEPTH = 3
_MIDDLE_DEPTH = 2
_TOP_DEPTH = 1
_GRAMS_PER_GROUP = 50_000
_MIN_GROUPS = 512
_NODE_SCHEMA = "bit long, ids long, zeros double, ones double, log_weighted double"


class _Nodes(NamedTuple):
    """Tree nodes for one bit position. An ID is the context followed by the byte's earlier bits."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


def compute_ngram_probabilities(
    ngrams_df: DataFrame, ngram_count: int, depth: int
) -> DataFrame:
    """Add a `log10` column: the log10 probability of each n-gram's last byte given its context.

    `ngrams_df` has `ngram_count` rows, each with a distinct `gram` and its training count in
    `trained`, which may be 0. A subtree holds at most 256 ** (depth - 2) n-grams, regardless of
    corpus size.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"the depth must be from {_SUBTREE_DEPTH} to 6 bytes")
    depths = range(depth, _SUBTREE_DEPTH - 1, -1)
    subtree_key = shiftright("gram", 8).bitwiseAND(256**_SUBTREE_DEPTH - 1)
    num_groups = max(_MIN_GROUPS, ngram_count // _GRAMS_PER_GROUP)
    grouped = ngrams_df.withColumn(
        "group", pmod(xxhash64(subtree_key), lit(num_groups))
    ).groupBy("group")

    def compute_subtree_roots(table: pa.Table) -> pa.Table:
        """Return the roots of a group's subtrees, keyed by parent ID."""
        root_tables = []
        for bit in range(8):
            roots = _weight_levels(_build_leaves(table, bit), bit, depths)[0]
            roots = roots._replace(
                ids=_truncate_to_depth(roots.ids, bit, _MIDDLE_DEPTH)
            )
            root_tables.append(
                pa.table({"bit": np.full(len(roots.ids), bit), **roots._asdict()})
            )
        roots = pa.concat_tables(root_tables)
        return roots.append_column("group", pa.repeat(table["group"][0], len(roots)))

    node_keys = ["bit", "ids"]
    sum_exprs = [F.sum(name).alias(name) for name in _Nodes._fields[1:]]
    roots_df = materialize(
        grouped.applyInArrow(compute_subtree_roots, f"{_NODE_SCHEMA}, group long")
    )
    middle_df = roots_df.groupBy(*node_keys).agg(*sum_exprs)
    middle_df = materialize(
        middle_df.mapInArrow(
            _weight_middle_level, f"{_NODE_SCHEMA}, own double, rest double"
        )
    )
    parent_id = expr(f"ids % shiftleft(1L, int({8 * _TOP_DEPTH} + bit))").alias("ids")
    top_mixtures = _compute_top_mixtures(
        middle_df.groupBy("bit", parent_id).agg(*sum_exprs).toArrow()
    )

    def add_probabilities(table: pa.Table, parents: pa.Table) -> pa.Table:
        log10, parents = np.zeros(len(table)), parents.sort_by("ids")
        for bit in range(8):
            leaves, mask = _build_leaves(table, bit), parents["bit"].to_numpy() == bit
            ids, own_term, child_weight = (
                parents[name].to_numpy()[mask] for name in ("ids", "own", "rest")
            )
            parent_idx = np.searchsorted(
                ids, _truncate_to_depth(leaves.ids, bit, _MIDDLE_DEPTH)
            )
            middle_prob = (
                own_term[parent_idx]
                + child_weight[parent_idx] * _weight_levels(leaves, bit, depths)[1]
            )
            own_term, child_weight = top_mixtures[bit][
                :, _truncate_to_depth(leaves.ids, bit, _TOP_DEPTH)
            ]
            prob_one = own_term + child_weight * middle_prob
            log10 += np.log10(
                np.where(
                    table["gram"].to_numpy() >> 7 - bit & 1, prob_one, 1 - prob_one
                )
            )
        return table.drop_columns("group").append_column("log10", pa.array(log10))

    parents_df = roots_df.select("group", *node_keys).join(
        middle_df.select(*node_keys, "own", "rest"), node_keys
    )
    cogrouped = grouped.cogroup(parents_df.groupBy("group"))
    return cogrouped.applyInArrow(
        add_probabilities, f"{ngrams_df.schema.toDDL()}, log10 double"
    )


def _weight_middle_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight the depth-two nodes. Each input row holds the sums over one node's children."""
    for batch in batches:
        for bit, children in _group_nodes_by_bit(batch):
            nodes, own_term, child_weight = _weight_levels(
                children, bit, [_MIDDLE_DEPTH]
            )
            columns = {
                "bit": np.full(len(own_term), bit),
                **nodes._asdict(),
                "own": own_term,
                "rest": child_weight,
            }
            yield pa.record_batch(columns)


def _group_nodes_by_bit(
    level: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, _Nodes]]:
    """Yield each bit position present in `level` with its nodes, sorted by ID."""
    level = level.sort_by("ids")
    for bit in np.unique(level["bit"].to_numpy()).tolist():
        mask = level["bit"].to_numpy() == bit
        yield bit, _Nodes(*(level[name].to_numpy()[mask] for name in _Nodes._fields))


def _build_leaves(table: pa.Table, bit: int) -> _Nodes:
    ngrams = table["gram"].to_numpy()
    counts = table["trained"].to_numpy().astype(np.float64)
    ones = counts * (ngrams >> 7 - bit & 1)
    return _Nodes(ngrams >> 8 - bit, counts - ones, ones, None)


def _truncate_to_depth(ids: np.ndarray, bit: int, depth: int) -> np.ndarray:
    return ids & (1 << 8 * depth + bit) - 1


def _weight_levels(
    nodes: _Nodes, bit: int, depths: Iterable[int]
) -> tuple[_Nodes, np.ndarray, np.ndarray]:
    """Weight `nodes` bottom-up through `depths`; return the last level and mixture coefficients.

    Along each input node's path, the probability of a 1 bit is `own_term + child_weight * p`, where
    `p` is the probability from deeper levels. The `own` and `rest` columns hold these coefficients.
    """
    ancestor_idx = np.arange(len(nodes.ids))
    own_term = np.zeros(len(ancestor_idx))
    child_weight = np.ones(len(ancestor_idx))
    for depth in depths:
        ids, parent_idx = np.unique(
            _truncate_to_depth(nodes.ids, bit, depth), return_inverse=True
        )
        zeros = np.bincount(parent_idx, nodes.zeros)
        ones = np.bincount(parent_idx, nodes.ones)
        log_weighted = log_kt = _log_kt_estimate(zeros, ones)
        weight = np.ones(len(ids))
        if nodes.log_weighted is not None:
            log_total = np.logaddexp(
                log_kt, np.bincount(parent_idx, nodes.log_weighted)
            )
            weight = np.exp(log_kt - log_total)
            log_weighted = log_total - math.log(2)
        ancestor_idx = parent_idx[ancestor_idx]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        remaining_weight = 1 - weight[ancestor_idx]
        own_term = (weight * estimate)[ancestor_idx] + remaining_weight * own_term
        child_weight = remaining_weight * child_weight
        nodes = _Nodes(ids, zeros, ones, log_weighted)
    return nodes, own_term, child_weight


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    values, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gamma = np.fromiter(map(math.lgamma, values.tolist()), np.float64)
    lgamma_zeros, lgamma_ones, lgamma_total = log_gamma[inverse].reshape(3, -1)
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)


def _compute_top_mixtures(level: pa.Table) -> list[np.ndarray]:
    """Return the top two levels' mixture coefficients for each bit position, indexed by node ID."""
    mixtures = [np.zeros((2, 1 << 8 * _TOP_DEPTH + bit)) for bit in range(8)]
    for bit, nodes in _group_nodes_by_bit(level):
        mixtures[bit][:, nodes.ids] = _weight_levels(
            nodes, bit, range(_TOP_DEPTH, -1, -1)
        )[1:]
    return mixtures
