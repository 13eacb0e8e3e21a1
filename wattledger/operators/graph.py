"""Connected components of edge lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattledger.functions import named
from wattledger.operators.joins import attach, stack, with_group_values
from wattledger.operators.ordered import number_rows
from wattledger.scratch import materialize

# A scope with at most this many distinct edges is small enough to be collected and solved in a single row.
LINKS_PER_ROW = 256

_MERGE_GROUPS_SQL = """aggregate(links, cast(array() AS array<array<string>>), (groups, link) -> array_append(
    filter(groups, other -> NOT arrays_overlap(other, link)),
    sort_array(array_union(link, flatten(filter(groups, other -> arrays_overlap(other, link)))))))"""


def connected_components(
    edges: DataFrame, first: str, second: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Label each `node` that is connected to another with its `component`, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which need a number of
    iterations logarithmic in the longest path. Each step is an aggregation and a join, so high-degree
    nodes are not a bottleneck, and each iteration is materialized to shared storage. Components that have
    converged to a star are excluded from later iterations, so a few long paths do not cause all other
    edges to be reprocessed.
    """
    node_keys = [*scope, "node"]

    def orient_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
        endpoints = (
            f"greatest({src}, {dst}) AS node",
            f"least({src}, {dst}) AS target",
        )
        return links.filter(f"{src} != {dst}").selectExpr(*scope, *endpoints).distinct()

    def add_reverse_edges(links: DataFrame) -> DataFrame:
        return links.selectExpr(
            *scope, "stack(2, node, target, target, node) AS (node, target)"
        )

    def find_unconverged_targets(links: DataFrame) -> DataFrame:
        """Return every `target` that is not the centre of a converged star."""
        degrees = (
            add_reverse_edges(links)
            .groupBy(*node_keys)
            .agg(*named(down="count_if(target < node)", links="count(*)"))
        )
        inner_edges = attach(
            links,
            degrees.filter("down > 0 AND links > 1").select(*node_keys),
            node_keys,
            "left_semi",
        )
        return materialize(
            inner_edges.selectExpr(
                *scope, "explode(array(node, target)) AS target"
            ).distinct(),
            "unsettled",
        )

    links, stars = materialize(orient_edges(edges, first, second), "links"), []
    while not (unconverged := find_unconverged_targets(links)).isEmpty():
        stars.append(attach(links, unconverged, [*scope, "target"], "left_anti"))
        links = materialize(
            attach(links, unconverged, [*scope, "target"], "left_semi"), "links"
        )
        neighbours = with_group_values(
            add_reverse_edges(links),
            node_keys,
            smallest="least(min(target), min(node))",
        )
        large_star = orient_edges(
            neighbours.filter("target > node"), "target", "smallest"
        )
        with_min_target = with_group_values(
            large_star, node_keys, smallest="min(target)"
        )
        small_star = with_min_target.selectExpr(
            *scope, "smallest", "explode(array(node, target)) AS member"
        )
        links = materialize(orient_edges(small_star, "member", "smallest"), "links")
    links = stack([*stars, links])
    return links.selectExpr(
        *scope, "explode(array(node, target)) AS node", "target AS component"
    ).distinct()


def number_linked_groups(
    links: DataFrame,
    scope: Sequence[str],
    member: str,
    partner: str,
    name: str,
    links_per_row: int = LINKS_PER_ROW,
) -> DataFrame:
    """Number the groups of members connected by shared partners, starting from 1 within each scope.

    Groups are ordered by their smallest member. The graph is bipartite: a member and a partner are distinct
    nodes even if their ids are equal. Returns the scope columns, `member` and the group number in `name`.

    Most scopes have only a few edges and are solved in a single shuffle. Those with more than
    `links_per_row` fall back to `connected_components`, with the same result. `links` is read more
    than once, so it should be materialized.
    """
    # The prefixes prevent member and partner ids from colliding and sort members first within a group.
    edges = (
        links.selectExpr(
            *scope, f"'a' || {member} AS member", f"'b' || {partner} AS partner"
        )
        .dropna()
        .distinct()
    )
    large_scopes = edges.groupBy(*scope).count().filter(col("count") > links_per_row)
    has_large_scopes = not large_scopes.isEmpty()

    numbered = (
        (attach(edges, large_scopes, scope, "left_anti") if has_large_scopes else edges)
        .groupBy(*scope)
        .agg(expr("collect_list(array(member, partner)) AS links"))
        .selectExpr(
            *scope, f"posexplode(sort_array({_MERGE_GROUPS_SQL})) AS (place, nodes)"
        )
        .selectExpr(*scope, "explode(nodes) AS node", f"bigint(place + 1) AS {name}")
    )
    if has_large_scopes:
        nodes = connected_components(
            attach(edges, large_scopes, scope, "left_semi"), "member", "partner", scope
        )
        group_numbers = number_rows(
            nodes.filter("node = component").drop("node"), scope, ["component"], name
        )
        numbered = stack(
            [
                numbered,
                attach(nodes, group_numbers, [*scope, "component"]).drop("component"),
            ]
        )
    return numbered.filter("node LIKE 'a%'").selectExpr(
        *scope, f"substring(node, 2) AS {member}", name
    )
