"""Find shortest paths in many layered graphs, breaking ties by the lexicographically smallest label sequence.

Dynamic programming computes each node's cost to the goal, which identifies the optimal arcs. Nodes are then
ranked by prefix doubling on their smallest sequence of 1, 2, 4, ... labels along optimal arcs, with each round
combining two ranks from the previous one (Karp, Miller and Rosenberg, 1972). The final ranks determine each
node's successor, and pointer jumping reconstructs the path.

A long graph is split into blocks of layers. Each block becomes one layer of a coarser graph, whose arcs hold
the cost and rank of the best path through the block, so each task holds only a limited number of blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from wattledger.llm.arrays import (
    to_binary_array,
    from_binary_array,
    bounded_slices,
    lengths_to_offsets,
)
from wattledger.llm.execution import store
from wattledger.operators.joins import attach

NO_ARC_COST = 2**60
_NO_LABEL = 2**31
_LAYERS_PER_BATCH = 2**14


class _RankedLayers:
    """Costs and ranks for a batch of concatenated blocks, each terminated by a sentinel layer.

    Arrays are indexed by layer, goal and state. Ranks are comparable within a layer, including across goals.
    """

    def __init__(self, arcs: np.ndarray, lengths: np.ndarray, goals: np.ndarray):
        num_states = arcs.shape[-1]
        sentinel = np.stack(
            [
                np.where(np.eye(num_states), 0, NO_ARC_COST),
                np.zeros((num_states, num_states), np.int64),
            ]
        )
        costs, labels = np.insert(
            arcs, lengths_to_offsets(lengths)[1:], sentinel, axis=0
        )[:, :, None].swapaxes(0, 1)
        self.borders = lengths_to_offsets(lengths + 1)
        self.firsts, last_layers = self.borders[:-1], self.borders[1:] - 1
        self.behind = np.arange(self.borders[-1]) - np.repeat(self.firsts, lengths + 1)
        self.ahead = np.repeat(lengths, lengths + 1) - self.behind

        self.to_go = np.empty((self.borders[-1], goals.shape[1], num_states), np.int64)
        self.to_go[last_layers] = np.where(
            goals[..., None] == np.arange(num_states), 0, NO_ARC_COST
        )
        for offset in range(1, lengths.max() + 1):
            layers = last_layers[lengths >= offset] - offset
            self.to_go[layers] = np.minimum(
                (costs[layers] + self.to_go[layers + 1, :, None]).min(-1), NO_ARC_COST
            )

        next_layers = np.arange(self.borders[-1]) + (self.ahead > 0)
        labels = np.where(
            costs + self.to_go[next_layers, :, None] == self.to_go[..., None],
            labels,
            _NO_LABEL,
        )
        self.ranks = self._ranks_by_doubling(labels)
        self.successors = (
            labels * self.ranks[0].size + self.ranks[next_layers, :, None]
        ).argmin(-1)

    def _ranks_by_doubling(self, labels: np.ndarray) -> np.ndarray:
        """Rank nodes by prefix doubling. Paths can tie on the smallest labels, so each pointer is a set of end states."""
        ranks = _rank_within_layers(labels.min(-1))
        pointers = labels == labels.min(-1, keepdims=True)
        for span in self._spans():
            layers = np.flatnonzero(self.ahead > span)
            suffix_ranks = np.where(
                pointers[layers], ranks[layers + span, :, None], _NO_LABEL
            )
            min_ranks = suffix_ranks.min(-1)
            pointers[layers] = (suffix_ranks == min_ranks[..., None]) @ pointers[
                layers + span
            ]
            ranks[layers] = _rank_within_layers(
                ranks[layers] * ranks[0].size + min_ranks
            )
        return ranks

    def states(self, is_entry: np.ndarray) -> np.ndarray:
        """Return the state before each layer on the path from each block's best entry state to its first goal."""
        costs = np.where(is_entry, self.to_go[self.firsts, 0], NO_ARC_COST)
        states = np.zeros(self.borders[-1], np.int32)
        jumps = self.successors[:, 0].copy()
        states[self.firsts] = np.lexsort((self.ranks[self.firsts, 0], costs))[:, 0]
        for span in self._spans():
            reached = np.flatnonzero(self.behind // span == 1)
            states[reached] = jumps[reached - span, states[reached - span]]
            layers = np.flatnonzero(self.ahead >= 2 * span)
            jumps[layers] = np.take_along_axis(jumps[layers + span], jumps[layers], 1)
        return states

    def _spans(self) -> Iterator[int]:
        return (2**power for power in range(int(self.ahead.max()).bit_length()))


def _rank_within_layers(keys: np.ndarray) -> np.ndarray:
    """Rank each node by counting the nodes in its layer that have a smaller key."""
    return (keys[..., None, None] > keys[:, None, None]).sum((-2, -1))


@dataclass(frozen=True)
class LayeredGraphs:
    """A family of graphs built from a fixed set of layer types, with paths from any of `starts` to `goal`.

    `arcs[layer_type, 0, p, q]` is the cost from state p to state q, or `NO_ARC_COST` if there is no arc, and
    `arcs[layer_type, 1, p, q]` is that arc's label. Ties on both cost and labels go to the lower-numbered states.
    """

    arcs: np.ndarray
    starts: Sequence[int]
    goal: int

    def _ranked_slices(
        self, layers: pa.Array, goals: np.ndarray
    ) -> Iterator[tuple[slice, _RankedLayers]]:
        """Rank layers in bounded chunks. Each layer is a layer type ID or the serialized arcs of a block summary."""
        lengths = pc.list_value_length(layers).to_numpy()
        for chunk in bounded_slices(lengths, _LAYERS_PER_BATCH):
            flat = layers[chunk].flatten()
            if pa.types.is_integer(flat.type):
                arcs = self.arcs[flat.to_numpy()]
            else:
                arcs = from_binary_array(flat, np.int64)[0].reshape(
                    -1, *self.arcs.shape[1:]
                )
            yield chunk, _RankedLayers(arcs, lengths[chunk], goals[chunk])

    def states(self, entry: Column, goal: Column) -> Column:
        """Return the shortest path through a row's `layers`, from `entry` or, if that is null, from any start state."""
        all_states = np.arange(self.arcs.shape[-1])

        @arrow_udf("array<int>")
        def find_paths(
            layers: pa.Array, entries: pa.Array, goals: pa.Array
        ) -> pa.Array:
            entry_states = entries.fill_null(-1).to_numpy()[:, None]
            is_entry = np.where(
                entry_states < 0,
                np.isin(all_states, self.starts),
                entry_states == all_states,
            )
            return pa.concat_arrays(
                pa.ListArray.from_arrays(ranked.borders, ranked.states(is_entry[chunk]))
                for chunk, ranked in self._ranked_slices(
                    layers, goals.to_numpy()[:, None]
                )
            )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each downstream reference.
        return find_paths.asNondeterministic()("layers", entry, goal)

    def summary(self) -> Column:
        """Collapse a row's `layers` into a single equivalent layer."""

        @arrow_udf("binary")
        def summarize_layers(layers: pa.Array) -> pa.Array:
            goals = np.tile(np.arange(self.arcs.shape[-1]), (len(layers), 1))
            arcs = [
                np.stack(
                    [ranked.to_go[ranked.firsts], ranked.ranks[ranked.firsts]], axis=1
                ).mT.ravel()
                for _, ranked in self._ranked_slices(layers, goals)
            ]
            return to_binary_array(
                np.concatenate(arcs), np.arange(len(layers) + 1) * self.arcs[0].size
            )

        return summarize_layers("layers")


def solve_shortest_paths(graphs: DataFrame, graph_spec: LayeredGraphs) -> DataFrame:
    """Add the shortest path's `states` (before each layer and after the last) to rows listing a whole graph's `layers`."""
    return graphs.withColumn(
        "states", graph_spec.states(lit(None).cast("int"), lit(graph_spec.goal))
    )


def solve_shortest_paths_in_blocks(
    blocks: DataFrame, graph_spec: LayeredGraphs, graph_col: str, layers_per_block: int
) -> DataFrame:
    """Like `solve_shortest_paths`, for materialized rows that each hold one `block`, numbered consecutively from 0 per graph."""
    summaries = blocks.select(
        graph_col, col("block").alias("place"), graph_spec.summary().alias("arcs")
    )
    coarse = summaries.groupBy(
        graph_col, expr(f"place div {layers_per_block} AS block")
    ).agg(expr("sort_array(collect_list(struct(place, arcs))).arcs AS layers"))
    coarse = store(coarse, "coarse_layers")
    is_single_block = coarse.filter("block > 0").isEmpty()
    solved = (
        solve_shortest_paths(coarse, graph_spec)
        if is_single_block
        else solve_shortest_paths_in_blocks(
            coarse, graph_spec, graph_col, layers_per_block
        )
    )
    steps = solved.selectExpr(
        graph_col, "block", "states", "explode(sequence(0, size(layers) - 1)) AS step"
    )
    boundary_states = steps.selectExpr(
        graph_col,
        f"block * {layers_per_block} + step AS block",
        "states[step] AS entry",
        "states[step + 1] AS exit",
    )
    with_boundaries = attach(
        blocks, store(boundary_states, "block_borders"), [graph_col, "block"]
    )
    return with_boundaries.withColumn(
        "states", graph_spec.states(col("entry"), col("exit"))
    ).drop("entry", "exit")
