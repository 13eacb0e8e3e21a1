"""Propagate TrustRank-style trust and distrust scores over a host graph (Gyöngyi et al., 2004)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions import named
from wattledger.llm.execution import store
from wattledger.operators.joins import attach, stack, with_group_values

DAMPING = 0.5
HOPS_PER_CHECKPOINT = 5


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return the `trust` and `distrust` scores of each `host` reachable from a seed.

    `edges` go from `source` to `target`; duplicates, self-loops and null endpoints are ignored. `seeds` holds
    the initial `trust` and `distrust` per host. Both scores model a random walk that follows an outgoing link
    with probability `damping`. Trust is personalised PageRank: how often walks from the trusted seeds visit
    a host. Distrust propagates from the blocked seeds over the reversed edges, and measures how often a walk
    from the host visits those seeds (Andersen et al., 2007). A host's distrust therefore depends on the fraction
    of its own links that lead to blocked seeds, regardless of who else links to them or who links to the host.

    Scores stay in the units of the seeds instead of being normalised to sum to 1, so thresholds are independent
    of graph size. After n hops the residual probability mass is at most `damping ** (n + 1)`, and iteration
    continues until that is within `tolerance`. Each hop costs one join and one aggregation.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance lie between 0 and 1")
    distinct_edges = store(
        edges.filter("source != target").select("source", "target").distinct(),
        "host_edges",
    )
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (is_trust, host, heir)"
    weighted_edges = with_group_values(
        distinct_edges, ["source"], share=f"{damping}D / count(*)"
    )
    node_keys = ["is_trust", "host"]
    transitions = store(
        weighted_edges.selectExpr(bidirectional_expr, "share"), "host_flows"
    )
    seed_scores = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (is_trust, score)",
    )
    scores = seed_scores = store(
        seed_scores.filter("score > 0 AND host IS NOT NULL"), "host_seeds"
    )

    for hop in range(1, math.ceil(math.log(tolerance, damping))):
        contributions = attach(transitions, scores, node_keys, "inner").selectExpr(
            "is_trust", "heir AS host", "score * share AS score"
        )
        scores = (
            stack([seed_scores, contributions])
            .groupBy(*node_keys)
            .agg(F.sum("score").alias("score"))
        )
        if hop % HOPS_PER_CHECKPOINT == 0:
            scores = store(scores, "host_scores")
    totals = named(
        trust="sum(if(is_trust, score, 0))", distrust="sum(if(is_trust, 0, score))"
    )
    return store(scores.groupBy("host").agg(*totals), "host_scores")
