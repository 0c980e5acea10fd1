"""Absorption probabilities for a Markov chain built from observed transitions.

Propagating one transition at a time takes as many iterations as the longest path has steps, which
can be millions for a crawler. This module solves the linear system instead, in four stages:

1. Remove self-loops and renormalize the remaining transitions.
2. Compress chains of single-successor states by pointer jumping, which doubles the distance covered
   in each iteration.
3. Eliminate an independent set of low-degree states per iteration, which shrinks a bidirectional
   path by a third each time.
4. Solve for the remaining states with restarted GMRES (Saad and Schultz, 1986). The block Jacobi
   preconditioner solves each block exactly in a single task. States are assigned to blocks by visit
   count, since the states of a cycle that is rarely exited all have many visits.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillroll.errors import JobError
from tillroll.operators.frames import create_small_df, union_all
from tillroll.operators.skew import find_hot_keys, salted_join
from tillroll.sources.scratch import materialize, materialize_and_count

# The dense matrix for a block of this many states takes 32 MB.
BLOCK_STATES = 2_000
_TOLERANCE = 1e-13
_MAX_RESIDUAL = 1e-10
_RESIDUAL_REDUCTION_PER_RESTART = 1e-6
_RESTART_LENGTH = 40
_MIN_ELIMINATED_STATES = 8


def compute_absorption_probabilities(
    counts_df: DataFrame, target_state: str, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Return each `state` with its `visits` and its `probability` of reaching `target_state`.

    `counts_df` has one row per `state` and `next_state` with the transition `count`. A null next
    state marks the end of a path. Every next state must also occur as a state, and every path must
    terminate. The probability is exactly 0 for states from which the target is unreachable.
    """
    counts_df = materialize(counts_df)
    state = col("state")
    next_state = col("next_state")
    states_df = materialize(
        counts_df.groupBy("state").agg(
            F.sum("count").alias("visits"),
            F.sum(when(~next_state.eqNullSafe(state), col("count"))).alias("exits"),
            count_if(next_state != state).alias("ways"),
        )
    )
    transitions_df = salted_join(
        counts_df.where((next_state != state) & (state != target_state)),
        states_df,
        "state",
    )
    transitions_df = materialize(
        transitions_df.withColumn("chance", col("count") / col("exits"))
    )

    shortcuts_df = _compress_chains(
        transitions_df.where(col("ways") == 1).select("state", "next_state", "chance")
    )
    branching_df = materialize(
        _apply_shortcuts(transitions_df.where(col("ways") > 1), shortcuts_df).drop(
            "jumped"
        )
    )
    target_df = create_small_df(
        counts_df.sparkSession,
        [(target_state, 1.0)],
        "state string, probability double",
    )
    reduced_df, eliminated_dfs = _eliminate_states(branching_df, block_size)
    solved_df = (
        _LinearSystem(reduced_df, target_state, block_size)
        .solved()
        .unionByName(target_df)
    )
    for eliminated_df in reversed(eliminated_dfs):
        successors_df = salted_join(
            eliminated_df, solved_df.toDF("next_state", "probability"), "next_state"
        )
        weighted_sum = F.sum(col("chance") * col("probability")).alias("probability")
        solved_df = materialize(
            solved_df.unionByName(successors_df.groupBy("state").agg(weighted_sum))
        )

    identity_df = states_df.select(
        "state", "visits", state.alias("next_state"), lit(1.0).alias("chance")
    )
    lookup_df = solved_df.withColumnRenamed("state", "next_state")
    joined_df = salted_join(
        materialize(_apply_shortcuts(identity_df, shortcuts_df)),
        lookup_df,
        "next_state",
        "left",
    )
    probability = greatest(col("chance") * col("probability"), lit(0.0))
    return joined_df.select(
        "state", "visits", least(probability, lit(1.0)).alias("probability")
    )


def _compress_chains(edges_df: DataFrame) -> DataFrame:
    """Map each single-successor state to the end of its chain and the probability of reaching it.

    A state on a closed cycle still points into the cycle, where no state has a solved probability.
    """
    shortcuts_df, num_edges = materialize_and_count(edges_df)
    for _ in range(num_edges.bit_length()):
        observation = Observation()
        doubled_df = _apply_shortcuts(shortcuts_df, shortcuts_df).observe(
            observation, count_if("jumped").alias("rows")
        )
        shortcuts_df = materialize(doubled_df.drop("jumped"))
        if not observation.get["rows"]:
            break
    return shortcuts_df


def _apply_shortcuts(transitions_df: DataFrame, shortcuts_df: DataFrame) -> DataFrame:
    lookup_df = shortcuts_df.select(
        col("state").alias("next_state"),
        struct("next_state", "chance").alias("jump"),
    )
    updated_columns = {
        "next_state": coalesce("jump.next_state", "next_state"),
        "chance": col("chance") * coalesce("jump.chance", lit(1.0)),
        "jumped": col("jump").isNotNull(),
    }
    return (
        salted_join(transitions_df, lookup_df, "next_state", "left")
        .withColumns(updated_columns)
        .drop("jump")
    )


def _eliminate_states(
    transitions_df: DataFrame, block_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the remaining transitions and, per iteration, those of the eliminated states.

    A state is a candidate if connecting its predecessors to its successors does not increase the
    edge count. Elimination is exact, so the stopping point only affects the solver's workload.
    """
    state = col("state")
    next_state = col("next_state")
    eliminated_dfs = []
    while True:
        edges_df = transitions_df.where(state != next_state).select(
            "state", "next_state"
        )
        endpoints_df = union_all(
            [
                edges_df,
                edges_df.select(next_state.alias("state"), state.alias("origin")),
            ]
        )
        degrees_df = endpoints_df.groupBy("state").agg(
            count("origin"), count("next_state")
        )
        degrees_df, num_states = materialize_and_count(
            degrees_df.toDF("state", "ins", "outs").where("outs > 0")
        )
        if (
            num_states <= block_size
            or len(eliminated_dfs) > 2 * num_states.bit_length()
        ):
            return transitions_df, eliminated_dfs

        candidates_df = degrees_df.where("ins * outs <= ins + outs").select("state")
        conflicts_df = materialize(
            salted_join(edges_df, candidates_df, "state", "left_semi")
        )
        conflicts_df = salted_join(
            conflicts_df, candidates_df.toDF("next_state"), "next_state", "left_semi"
        )
        excluded_state = when(xxhash64(state) > xxhash64(next_state), state).otherwise(
            next_state
        )
        selected_df, num_states = materialize_and_count(
            candidates_df.subtract(conflicts_df.select(excluded_state).distinct())
        )
        if num_states < _MIN_ELIMINATED_STATES:
            return transitions_df, eliminated_dfs

        outgoing_df = materialize(
            salted_join(transitions_df, selected_df, "state", "left_semi")
        )
        self_loops_df = (
            outgoing_df.where(state == next_state)
            .groupBy("state")
            .agg(F.sum("chance").alias("loop"))
        )
        exits_df = salted_join(
            outgoing_df.where(state != next_state), self_loops_df, "state", "left"
        )
        exit_probability = (col("chance") / (1 - zeroifnull("loop"))).alias("chance")
        eliminated_dfs.append(
            materialize(exits_df.select("state", "next_state", exit_probability))
        )
        remaining_df = materialize(
            salted_join(transitions_df, selected_df, "state", "left_anti")
        )
        grouped_edges = _apply_shortcuts(remaining_df, eliminated_dfs[-1]).groupBy(
            "state", "next_state", "visits"
        )
        transitions_df = materialize(grouped_edges.agg(F.sum("chance").alias("chance")))


class _LinearSystem:
    """The system (I - P) x = b for transitions P among branching states and b into the target."""

    def __init__(
        self, transitions_df: DataFrame, target_state: str, block_size: int
    ) -> None:
        direct_probability = zeroifnull(
            F.sum(when(col("next_state") == target_state, col("chance")))
        )
        states_df, num_states = materialize_and_count(
            transitions_df.groupBy("state").agg(
                F.max("visits").alias("visits"), direct_probability.alias("direct")
            )
        )
        num_blocks = max(1, math.ceil(num_states / block_size))
        partitioned_df = states_df.repartitionByRange(
            num_blocks, desc("visits"), "state"
        )
        self._states = materialize(
            partitioned_df.select(
                "state", "direct", spark_partition_id().alias("block")
            )
        )
        self._steps = transitions_df.select("state", "next_state", "chance")
        self._hot = find_hot_keys(transitions_df, "next_state")
        state_blocks_df = self._states.select("state", "block")
        block_edges_df = salted_join(self._steps, state_blocks_df, "state")
        next_blocks_df = state_blocks_df.withColumnRenamed("state", "next_state")
        self._within_blocks = materialize(
            salted_join(
                block_edges_df, next_blocks_df, next_blocks_df.columns, "left_semi"
            )
        )

    def solved(self) -> DataFrame:
        """Solve for the `probability` of each `state`, iterating until only rounding error remains."""
        df = self._states.withColumns(
            {"probability": lit(0.0), "residual": col("direct")}
        )
        residual_norm = _norm(df, col("residual"))
        previous_norm = math.inf
        while (
            _TOLERANCE
            < residual_norm
            < previous_norm * (0.5 if residual_norm < _MAX_RESIDUAL else 0.999)
        ):
            df = self._applied(self._improved(df, residual_norm), "probability")
            df = materialize(df.withColumn("residual", col("direct") - col("applied")))
            residual_norm, previous_norm = _norm(df, col("residual")), residual_norm
        if residual_norm > _MAX_RESIDUAL:
            raise JobError(
                f"the probabilities do not settle; a residual of {residual_norm:.1e} is left"
            )
        return df.select("state", "probability")

    def _improved(self, df: DataFrame, residual_norm: float) -> DataFrame:
        """Run one GMRES cycle. Each row holds its state's components of `basis` and `directions`."""
        df = df.withColumn("basis", array(col("residual") / residual_norm))
        df = df.withColumn("directions", F.slice("basis", 1, 0))
        hessenberg = np.zeros((1, 0))
        while True:
            df = materialize(self._applied(self._with_direction(df), "direction"))
            basis_size = len(hessenberg)
            dot_products = (
                F.sum(col("applied") * col("basis")[i]) for i in range(basis_size)
            )
            projections = list(df.agg(*dot_products).first())
            orthogonal = col("applied") - _linear_combination("basis", projections)
            orthogonal_norm = _norm(df, orthogonal)
            hessenberg = np.pad(hessenberg, (0, 1))
            hessenberg[:, -1] = *projections, orthogonal_norm
            rhs = np.append(residual_norm, np.zeros(basis_size))
            weights = np.linalg.lstsq(hessenberg, rhs)[0]
            estimated_residual = np.linalg.norm(hessenberg @ weights - rhs)

            df = df.withColumn(
                "directions", array_append("directions", col("direction"))
            )
            has_converged = estimated_residual <= max(
                _RESIDUAL_REDUCTION_PER_RESTART * residual_norm, _TOLERANCE / 2
            )
            if has_converged or not orthogonal_norm or basis_size == _RESTART_LENGTH:
                updated_probability = col("probability") + _linear_combination(
                    "directions", weights.tolist()
                )
                return df.select(
                    "state", "direct", "block", updated_probability.alias("probability")
                )
            df = df.withColumn(
                "basis", array_append("basis", orthogonal / orthogonal_norm)
            )

    def _with_direction(self, df: DataFrame) -> DataFrame:
        """Precondition the last basis vector by solving each block independently."""
        df = df.withColumn("direction", element_at("basis", -1))
        cogrouped = df.groupBy("block").cogroup(self._within_blocks.groupBy("block"))

        def solve_block(
            states_pdf: pd.DataFrame, transitions_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            state_index = pd.Index(states_pdf["state"])
            rhs = states_pdf["direction"].to_numpy()
            matrix = np.zeros((len(state_index), len(state_index)))
            indices = state_index.get_indexer(
                transitions_pdf["state"]
            ), state_index.get_indexer(transitions_pdf["next_state"])
            np.add.at(matrix, indices, transitions_pdf["chance"].to_numpy(float))
            # Exclude states that cannot reach a nonzero entry of `rhs`, so they stay exactly 0.
            can_reach = frontier = rhs != 0
            while frontier.any():
                frontier = matrix[:, frontier].any(axis=1) & ~can_reach
                can_reach = can_reach | frontier
            system_matrix = (
                np.eye(can_reach.sum()) - matrix[np.ix_(can_reach, can_reach)]
            )
            direction = np.zeros(len(state_index))
            direction[can_reach] = np.linalg.solve(system_matrix, rhs[can_reach])
            return states_pdf.assign(direction=direction)

        return materialize(cogrouped.applyInPandas(solve_block, df.schema))

    def _applied(self, df: DataFrame, vector_column: str) -> DataFrame:
        """Add the matrix-vector product of (I - P) and `vector_column` as the `applied` column."""
        values_df = df.select(
            col("state").alias("next_state"), col(vector_column).alias("value")
        )
        successors_df = salted_join(self._steps, values_df, "next_state", hot=self._hot)
        weighted_sums_df = successors_df.groupBy("state").agg(
            F.sum(col("chance") * col("value")).alias("mean")
        )
        product = col(vector_column) - zeroifnull("mean")
        return (
            df.join(weighted_sums_df, "state", "left")
            .withColumn("applied", product)
            .drop("mean")
        )


def _linear_combination(vectors_column: str, weights: list[float]) -> Column:
    terms = zip_with(vectors_column, lit(weights), lambda x, weight: x * weight)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _norm(df: DataFrame, vector: Column) -> float:
    return math.sqrt(df.agg(zeroifnull(F.sum(F.pow(vector, 2)))).first()[0])
