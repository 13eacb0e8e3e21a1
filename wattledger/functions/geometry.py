"""Planar geometry functions.

A geometry is an array of polygons. A polygon is an array of rings: the exterior ring followed by
any holes. A ring is an array of `struct<x, y>` points in either winding order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.numbers import finite

MIN_AREA = 1e-9


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def ring_edges(ring: ColumnOrName) -> Column:
    """Return a ring's edges as `struct<x0, y0, x1, y1>`, closing the ring if it is open."""
    ring = as_column(ring)
    next_points = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return zip_with(
        ring,
        next_points,
        lambda a, b: struct(
            a.x.alias("x0"), a.y.alias("y0"), b.x.alias("x1"), b.y.alias("y1")
        ),
    )


def ring_area(ring: ColumnOrName) -> Column:
    shoelace_terms = transform(
        ring_edges(ring), lambda edge: (edge.x1 - edge.x0) * (edge.y0 + edge.y1)
    )
    return F.abs(array_sum(shoelace_terms)) / 2


def polygon_area(polygon: ColumnOrName) -> Column:
    """Return the area of a polygon's exterior ring minus the area of its holes."""
    return array_sum(
        transform(
            polygon,
            lambda ring, index: ring_area(ring) * when(index == 0, 1).otherwise(-1),
        )
    )


def is_complete(geometry: ColumnOrName) -> Column:
    """Check that a geometry has no null polygons, rings or points and that all coordinates are finite."""
    points = flatten(flatten(geometry))
    return coalesce(
        forall(points, lambda point: finite(point.x + point.y).isNotNull()), lit(False)
    )


def geometry_validation_error(geometry: ColumnOrName) -> Column:
    """Return an error code if a geometry is invalid for area calculations, otherwise null."""
    geometry = as_column(geometry)
    return (
        when(geometry.isNull(), "no_geometry")
        .when(size(geometry) == 0, "empty_geometry")
        .when(~is_complete(geometry), "missing_point")
        .when(
            exists(geometry, lambda polygon: polygon_area(polygon) < MIN_AREA),
            "polygon_without_area",
        )
    )


def bounding_box(points: Column) -> list[Column]:
    """Return `min_x`, `min_y`, `max_x` and `max_y` of an array of points."""
    return [
        agg_func(points[axis]).alias(f"{prefix}_{axis}")
        for prefix, agg_func in (("min", array_min), ("max", array_max))
        for axis in "xy"
    ]


def rectangle(left: Column, bottom: Column, right: Column, top: Column) -> Column:
    """Return the geometry of an axis-aligned rectangle."""
    corners = (
        (left, bottom),
        (right, bottom),
        (right, top),
        (left, top),
        (left, bottom),
    )
    ring = array(
        *(
            struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
            for x, y in corners
        )
    )
    return array(array(ring))
