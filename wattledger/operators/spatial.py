"""Point-in-polygon lookups, dissolves and overlays of polygon layers, implemented as joins on a square tile grid.

A layer is a DataFrame with an id column and a `geometry` column (see `functions.geometry`). Ring edges
are partitioned by tile, so no task needs a whole layer and only nearby geometries are compared.
The results are areas and memberships, not new geometries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    expr,
    flatten,
    get,
    lead,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from wattledger.functions import named
from wattledger.functions.aggregates import set_signature
from wattledger.functions.geometry import (
    array_sum,
    bounding_box,
    is_complete,
    polygon_area,
    rectangle,
    ring_edges,
    geometry_validation_error,
)
from wattledger.operators.joins import attach, over_all_cores, stack, with_group_values
from wattledger.scratch import materialize

# Tiles with more vertices than this are split into SUBTILES_PER_SIDE parts per axis, up to MAX_SUBDIVISIONS times.
CORNERS_PER_TILE = 256
SUBTILES_PER_SIDE = 4
MAX_SUBDIVISIONS = 16
# Floating-point rounding leaves slivers of about this area along shared boundaries.
SLIVER_AREA = 1e-12

_TILE_KEYS = ["side", "tile_x", "tile_y"]
_LEFT = "(tile_x * side)"
_RIGHT = "((tile_x + 1) * side)"
_BOTTOM = "(tile_y * side)"
_TOP = "((tile_y + 1) * side)"
_IS_PROJECTED_EDGE_SQL = f"edge.x0 = {_LEFT} AND edge.x1 = {_LEFT}"

# Breakpoints between which a slab's edges keep their left-to-right order, as fractions of the slab's height.
_EDGE_ORDER_CHANGES_SQL = """IF(edges.top = sort_array(edges.top), array(0D, 1D), sort_array(array_union(array(0D, 1D),
    flatten(transform(edges, a -> transform(
        filter(edges, b -> a.bottom < b.bottom AND a.top > b.top),
        b -> (b.bottom - a.bottom) / (b.bottom - a.bottom + a.top - b.top)))))))"""

# Scan from left to right. Each crossing enters or exits a ring; emit each interval with the rings that contain it.
_SCANLINE_INTERVALS_SQL = """aggregate(
    crossings,
    named_struct('x', 0D, 'open', slice(crossings.ring, 1, 0),
                 'found', slice(array(named_struct('rings', crossings.ring, 'width', 0D)), 1, 0)),
    (at, next) -> named_struct(
        'x', next.x,
        'open', IF(array_contains(at.open, next.ring),
                   array_remove(at.open, next.ring), sort_array(array_append(at.open, next.ring))),
        'found', IF(size(at.open) > 0 AND next.x > at.x,
                    array_append(at.found, named_struct('rings', at.open, 'width', next.x - at.x)), at.found)),
    at -> at.found)"""

# A feature covers the area inside the exterior ring of any of its polygons and outside that polygon's holes.
_COVERING_FEATURES_SQL = """array_distinct(filter(rings, ring -> ring.ring_no = 0 AND NOT exists(rings, hole ->
    hole.ring_no > 0 AND hole.feature = ring.feature AND hole.polygon_no = ring.polygon_no)).feature)"""


def filter_valid_geometries(layer: DataFrame) -> DataFrame:
    """Keep features whose geometry is complete and whose polygons all have non-zero area."""
    return layer.filter(geometry_validation_error("geometry").isNull())


def explode_polygons(layer: DataFrame, shared: Sequence[str] = ()) -> DataFrame:
    """Return one row per polygon of each valid feature, with its `polygon_no`, `holes` and `area`.

    Amounts in the `shared` columns are allocated to a feature's polygons in proportion to area.
    """
    with_areas = filter_valid_geometries(layer).withColumn(
        "_areas", transform("geometry", polygon_area)
    )
    polygons = with_areas.select("*", posexplode("geometry").alias("_place", "polygon"))
    area = get("_areas", "_place")
    return polygons.withColumns(
        {
            "polygon_no": col("_place") + 1,
            "holes": F.size("polygon") - 1,
            "area": area,
            **{
                column: col(column) * area / array_sum(col("_areas"))
                for column in shared
            },
        }
    ).drop("geometry", "_areas", "_place")


def _explode_tile_range(low: str, high: str, tile: float) -> str:
    return f"explode(sequence(floor({low} / {tile}D), floor({high} / {tile}D)))"


def _x_at(y: str) -> str:
    return f"(edge.x0 + (edge.x1 - edge.x0) * (({y} - edge.y0) / (edge.y1 - edge.y0)))"


def _assign_rings_to_tiles(layer: DataFrame, feature: str, tile: float) -> DataFrame:
    """Return one row per `ring` and tile in its bounding box, with the `edges` a leftward ray from the tile may cross."""
    rings = (
        layer.selectExpr(
            f"{feature} AS feature", "posexplode(geometry) AS (polygon_no, polygon)"
        )
        .selectExpr("feature", "polygon_no", "posexplode(polygon) AS (ring_no, points)")
        .select(
            struct("feature", "polygon_no", "ring_no").alias("ring"),
            ring_edges("points").alias("edges"),
            *bounding_box(col("points")),
        )
    )
    # Orient every edge upward so that adjacent polygons compute identical crossings on a shared boundary.
    in_tile_row = f"tile_y BETWEEN floor(least(e.y0, e.y1) / {tile}D) AND floor(greatest(e.y0, e.y1) / {tile}D)"
    upward_edges = f"""transform(filter(edges, e -> e.y0 != e.y1 AND {in_tile_row}),
        e -> IF(e.y0 < e.y1, e, named_struct('x0', e.x1, 'y0', e.y1, 'x1', e.x0, 'y1', e.y0)))"""
    return (
        rings.selectExpr(
            "*", f"{_explode_tile_range('min_y', 'max_y', tile)} AS tile_y"
        )
        .selectExpr("ring", "tile_y", "min_x", "max_x", f"{upward_edges} AS edges")
        .selectExpr("*", f"{_explode_tile_range('min_x', 'max_x', tile)} AS tile_x")
        .selectExpr(
            "ring",
            "tile_x",
            "tile_y",
            f"filter(edges, edge -> floor(least(edge.x0, edge.x1) / {tile}D) <= tile_x) AS edges",
        )
    )


def locate_points(
    points: DataFrame, x: str, y: str, layer: DataFrame, feature: str, tile: float = 1.0
) -> DataFrame:
    """Add the id of the feature containing each point: the smallest id if several do, or null if none does."""
    coords = points.select(x, y).dropna().distinct()
    coords = coords.selectExpr(
        "*", f"floor({x} / {tile}D) AS tile_x", f"floor({y} / {tile}D) AS tile_y"
    )
    crossed_edges = (
        f"filter(edges, edge -> edge.y0 <= {y} AND {y} < edge.y1 AND {_x_at(y)} <= {x})"
    )
    containing_features = (
        coords.join(
            _assign_rings_to_tiles(
                layer.filter(is_complete("geometry")), feature, tile
            ),
            ["tile_x", "tile_y"],
        )
        .filter(f"size({crossed_edges}) % 2 = 1")
        .groupBy(x, y, "ring.feature", "ring.polygon_no")
        .agg(F.max("ring.ring_no").alias("_innermost"))
        .filter("_innermost = 0")
        .groupBy(x, y)
        .agg(F.min("feature").alias(feature))
    )
    return attach(points, containing_features, [x, y])


def _clip_edges(edges: DataFrame) -> DataFrame:
    """Keep edges that intersect their tile, and project those to its left onto its left boundary.

    An edge to the left only indicates that the tile's left boundary enters or exits the ring at the
    y-coordinates of its endpoints. Along a chain of such edges, these cancel in pairs. Each remaining endpoint
    becomes a vertical edge on the left boundary, from that y-coordinate to the top of the tile.
    """
    low = f"greatest(edge.y0, {_BOTTOM})"
    high = f"least(edge.y1, {_TOP})"
    endpoint_xs = f"{_x_at(low)}, {_x_at(high)}"
    projections = ", ".join(
        f"named_struct('x0', {_LEFT}, 'y0', {y}, 'x1', {_LEFT}, 'y1', {_TOP})"
        for y in (low, high)
    )
    candidates = edges.filter(f"{low} < {high}").filter(
        f"least({endpoint_xs}) < {_RIGHT}"
    )
    clipped = candidates.selectExpr(
        *_TILE_KEYS,
        "ring",
        f"explode(IF(greatest({endpoint_xs}) <= {_LEFT}, array({projections}), array(edge))) AS edge",
    )
    return (
        clipped.filter("edge.y0 < edge.y1")
        .groupBy(*_TILE_KEYS, "ring", "edge")
        .count()
        .filter("count % 2 = 1")
        .drop("count")
    )


def _assign_edges_to_tiles(layer: DataFrame, feature: str, tile: float) -> DataFrame:
    """Return one row per `ring`, `edge` and tile it affects, subdividing tiles that contain too many vertices."""
    edges = _assign_rings_to_tiles(layer, feature, tile).selectExpr(
        f"{tile}D AS side", "*", "explode(edges) AS edge"
    )
    is_inside = f"x BETWEEN {_LEFT} AND {_RIGHT} AND y > {_BOTTOM} AND y < {_TOP} AND NOT ({_IS_PROJECTED_EDGE_SQL})"
    leaf_edges = []
    for depth in range(MAX_SUBDIVISIONS + 1):
        edges = materialize(_clip_edges(edges), "tile_edges")
        vertices = edges.selectExpr(
            "*", "stack(2, edge.x0, edge.y0, edge.x1, edge.y1) AS (x, y)"
        ).filter(is_inside)
        vertex_counts = vertices.groupBy(*_TILE_KEYS).agg(
            count_distinct("x", "y").alias("corners")
        )
        dense_tiles = vertex_counts.filter(col("corners") > CORNERS_PER_TILE)
        if depth == MAX_SUBDIVISIONS or dense_tiles.isEmpty():
            break
        dense_tiles = materialize(dense_tiles, "crowded_tiles")
        leaf_edges.append(attach(edges, dense_tiles, _TILE_KEYS, "left_anti"))
        dense_edges = over_all_cores(
            attach(edges, dense_tiles, _TILE_KEYS, "left_semi"), *_TILE_KEYS, "edge"
        )
        edges = dense_edges.selectExpr(
            "*", f"explode(sequence(0, {SUBTILES_PER_SIDE**2 - 1})) AS part"
        ).selectExpr(
            f"side / {SUBTILES_PER_SIDE} AS side",
            f"tile_x * {SUBTILES_PER_SIDE} + part % {SUBTILES_PER_SIDE} AS tile_x",
            f"tile_y * {SUBTILES_PER_SIDE} + part DIV {SUBTILES_PER_SIDE} AS tile_y",
            *("ring", "edge"),
        )
    return stack([*leaf_edges, edges])


def slab_edges(layer: DataFrame, feature: str, tile: float = 1.0) -> DataFrame:
    """Split tiles into horizontal slabs (`low` to `high`) wherever an edge ends or exits, and return each slab's edges.

    Slabs are numbered within their tile, so each edge is joined only to the range of slabs it spans.
    """
    # Pair up a ring's projected edges: every second one marks the end of the previous one.
    ring_window = Window.partitionBy(*_TILE_KEYS, "ring", "is_shadow").orderBy(
        "edge.y0"
    )
    projection_end = when(col("is_shadow"), lead("edge.y0").over(ring_window))
    edges = (
        over_all_cores(
            _assign_edges_to_tiles(filter_valid_geometries(layer), feature, tile),
            *_TILE_KEYS,
        )
        .withColumn("is_shadow", expr(_IS_PROJECTED_EDGE_SQL))
        .withColumns({"place": row_number().over(ring_window), "end": projection_end})
        .filter("NOT is_shadow OR place % 2 = 1")
        .select(
            *_TILE_KEYS,
            "ring",
            col("edge").withField("y1", coalesce("end", "edge.y1")).alias("edge"),
        )
    )
    side_crossings = [
        f"""IF({side} > least(edge.x0, edge.x1) AND {side} < greatest(edge.x0, edge.x1),
            edge.y0 + (edge.y1 - edge.y0) * try_divide({side} - edge.x0, edge.x1 - edge.x0), edge.y0)"""
        for side in (_LEFT, _RIGHT)
    ]
    tile_window = Window.partitionBy(*_TILE_KEYS).orderBy("low")
    breaks = (
        edges.selectExpr(
            "*",
            f"explode(array_distinct(array(edge.y0, edge.y1, {', '.join(side_crossings)}))) AS y",
        )
        .withColumn("low", expr(f"least(greatest(y, {_BOTTOM}), edge.y1, {_TOP})"))
        .withColumn("slab", dense_rank().over(tile_window))
    )
    slabs = (
        breaks.select(*_TILE_KEYS, "slab", "low")
        .distinct()
        .withColumn("high", lead("low").over(tile_window))
    )
    ranges = (
        breaks.groupBy(*_TILE_KEYS, "ring", "edge")
        .agg(*named(first="min(slab)", stop="max(slab)"))
        .filter("first < stop")
    )
    edge_slabs = ranges.selectExpr(
        *_TILE_KEYS, "ring", "edge", "explode(sequence(first, stop - 1)) AS slab"
    )
    return over_all_cores(edge_slabs, *_TILE_KEYS, "slab").join(
        slabs, [*_TILE_KEYS, "slab"]
    )


def split_overlaps(layer: DataFrame, feature: str, tile: float = 1.0) -> DataFrame:
    """Split a layer into one piece per set of covering features, with their sorted ids (`members`) and its `area`.

    The slabs from `slab_edges` are split further at edge intersections. Adjacent edges then bound
    a trapezoid, so the areas are exact. `tile` is the side length of the largest tiles.
    """
    bottom_x, top_x = (
        f"least(greatest({_x_at(y)}, {_LEFT}), {_RIGHT})" for y in ("low", "high")
    )
    slabs = (
        slab_edges(layer, feature, tile)
        .groupBy(*_TILE_KEYS, "slab", "low", "high")
        .agg(
            expr(
                f"sort_array(collect_list(struct({bottom_x} AS bottom, {top_x} AS top, ring))) AS edges"
            )
        )
    )
    midpoint = "(changes[step] + changes[step + 1]) / 2"
    crossings = f"""array_append(
        sort_array(transform(edges, e -> struct(e.bottom + (e.top - e.bottom) * {midpoint} AS x, e.ring AS ring))),
        struct({_RIGHT} AS x, edges[0].ring AS ring))"""
    trapezoids = (
        slabs.selectExpr("*", f"{_EDGE_ORDER_CHANGES_SQL} AS changes")
        .selectExpr("*", "explode(sequence(0, size(changes) - 2)) AS step")
        .selectExpr(
            "(high - low) * (changes[step + 1] - changes[step]) AS height",
            f"{crossings} AS crossings",
        )
        .selectExpr("height", f"inline({_SCANLINE_INTERVALS_SQL})")
    )
    area_by_rings = trapezoids.groupBy("rings").agg(expr("sum(height * width) AS area"))
    pieces = area_by_rings.groupBy(expr(f"{_COVERING_FEATURES_SQL} AS members")).agg(
        F.sum("area").alias("area")
    )
    return pieces.filter(f"IF(area > {SLIVER_AREA}, size(members) > 0, false)")


def split_features_into_pieces(
    layer: DataFrame, feature: str, tile: float = 1.0
) -> DataFrame:
    """Return each `piece` from `split_overlaps` that a feature covers, with its `area` and the feature's bounding box."""
    bboxes = layer.select(feature, *bounding_box(flatten(flatten("geometry"))))
    pieces = split_overlaps(layer, feature, tile)
    feature_pieces = pieces.selectExpr(
        f"explode(members) AS {feature}", "xxhash64(members) AS piece", "area"
    )
    return feature_pieces.join(bboxes, feature)


def dissolve_regions(
    memberships: DataFrame, keys: Sequence[str], pieces: DataFrame, feature: str
) -> DataFrame:
    """Return the `area` and bounding box of the union of each key's features, counting overlaps once.

    The layer is split once by `split_features_into_pieces`, regardless of the number of regions. Each region
    then only sums the distinct pieces that its features cover.
    """
    extent = named(
        min_x="min(min_x)", min_y="min(min_y)", max_x="max(max_x)", max_y="max(max_y)"
    )
    region_pieces = memberships.select(*keys, feature).join(pieces, feature)
    distinct_pieces = region_pieces.groupBy(*keys, "piece").agg(
        F.max("area").alias("area"), *extent
    )
    return distinct_pieces.groupBy(*keys).agg(F.sum("area").alias("area"), *extent)


def build_covering_grid(layer: DataFrame, size: float = 1.0) -> DataFrame:
    """Return the square grid cells that a layer's polygons may intersect, keyed by `cell` (`struct<x, y>`)."""
    polygons = filter_valid_geometries(layer).selectExpr("explode(geometry) AS polygon")
    cells = (
        polygons.select(*bounding_box(get("polygon", 0)))
        .selectExpr("*", f"{_explode_tile_range('min_x', 'max_x', size)} AS x")
        .selectExpr("x", f"{_explode_tile_range('min_y', 'max_y', size)} AS y")
        .distinct()
    )
    x, y = col("x"), col("y")
    square = rectangle(x * size, y * size, (x + 1) * size, (y + 1) * size)
    return cells.select(struct("x", "y").alias("cell"), square.alias("geometry"))


def split_shared_cells(
    cells: DataFrame, scope: Sequence[str], feature: str, cell: str, area: str
) -> DataFrame:
    """Split features defined as sets of cells into one piece per set of covering features.

    Returns one row per scope, piece and covering feature, with `piece_id` (the piece's smallest cell),
    its `features` and `cells` counts, and its total `area`. Input rows must be distinct.
    """
    coverage = cells.groupBy(*scope, cell).agg(
        *named(
            _signature=set_signature(feature), features="count(*)", _area=f"max({area})"
        )
    )
    pieces = coverage.groupBy(*scope, "_signature", "features").agg(
        F.min(cell).alias(cell),
        count("*").alias("cells"),
        expr(f"coalesce(sum(_area), 0) AS {area}"),
    )
    members = cells.select(*scope, cell, feature).join(
        pieces.drop("_signature"), [*scope, cell]
    )
    return members.withColumnRenamed(cell, "piece_id")


def assign_cell_pieces(
    cells: DataFrame, scope: Sequence[str], feature: str, cell: str
) -> DataFrame:
    """Map each cell in each scope to the `piece_id` that `split_shared_cells` uses for its piece."""
    coverage = cells.groupBy(*scope, cell).agg(
        set_signature(feature).alias("_signature")
    )
    return with_group_values(
        coverage, [*scope, "_signature"], piece_id=F.min(cell)
    ).drop("_signature")
