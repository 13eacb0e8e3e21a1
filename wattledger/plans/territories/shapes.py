"""Service territory geometries: county polygons, unions, overlaps and grid overlays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattledger.functions import named
from wattledger.functions.aggregates import sum_or_zero, sum_columns
from wattledger.functions.geometry import geometry_validation_error
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.joins import attach, cross_join_periods, with_group_values
from wattledger.operators.overlay import Layer, overlay_layers
from wattledger.operators.spatial import (
    assign_cell_pieces,
    dissolve_regions,
    explode_polygons,
    split_features_into_pieces,
    build_covering_grid,
    split_shared_cells,
)
from wattledger.plans.demand.hourly import RESPONDENT_YEAR
from wattledger.plans.demand.states import summarize_respondent_demand
from wattledger.plans.territories.counties import (
    ENTITY_YEAR_KEY,
    compile_territories,
    respondent_counties,
)


def _build_rejected_shape_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    errors = source.read(spark, "county_shapes").select(
        "county_fips", geometry_validation_error("geometry").alias("reason")
    )
    return {"rejected_county_shapes": errors.dropna()}


@job(
    "county_fips string, polygon_no int, holes int, area double, population double",
    key=["county_fips", "polygon_no"],
    also_stores=_build_rejected_shape_report,
)
def explode_county_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each valid county geometry into polygons, allocating its population by area."""
    return explode_polygons(source.read(spark, "county_shapes"), shared=["population"])


@step
def county_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Split the county layer into non-overlapping pieces."""
    return split_features_into_pieces(
        source.read(spark, "county_shapes"), "county_fips"
    )


@job(
    """entity_type string, entity_id bigint, report_year int, counties bigint, population bigint, area double,
    min_x double, min_y double, max_x double, max_y double""",
    key=ENTITY_YEAR_KEY,
)
def dissolve_territories(spark: SparkSession, source: Source) -> DataFrame:
    """Dissolve counties into one region per territory and year, with its area and bounding box in degrees."""
    territories, pieces = saved_together(
        spark, source, compile_territories, county_pieces
    )
    totals = territories.groupBy(*ENTITY_YEAR_KEY).agg(
        *named(counties="count(*)", population=sum_or_zero("population"))
    )
    regions = dissolve_regions(territories, ENTITY_YEAR_KEY, pieces, "county_fips")
    return totals.join(regions, ENTITY_YEAR_KEY, "left").fillna({"area": 0.0})


@job(
    """report_year int, piece_id string, respondent_id bigint, respondents bigint, counties bigint, area_km2 double,
    demand_mwh double""",
    key=["report_year", "piece_id", "respondent_id"],
)
def split_territory_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Split overlapping planning areas into one piece per set of respondents, allocating their demand by area."""
    counties = saved(spark, source, respondent_counties)
    pieces = split_shared_cells(
        counties, ["report_year"], "respondent_id", "county_fips", "area_km2"
    )
    density = summarize_respondent_demand(spark, source).select(
        *RESPONDENT_YEAR, "mwh_per_km2"
    )
    allocated = attach(pieces, density, RESPONDENT_YEAR).withColumn(
        "demand_mwh", expr("mwh_per_km2 * area_km2")
    )
    return allocated.withColumnsRenamed(
        {"features": "respondents", "cells": "counties"}
    )


def overlay_counties(
    counties: DataFrame, layer: DataFrame, feature_col: str, how: str = "intersection"
) -> DataFrame:
    """Overlay the counties on another polygon layer, allocating their population by area."""
    county_layer = counties.selectExpr(
        "county_fips", "population", "1D AS area_share", "geometry"
    )
    layers = [
        Layer(county_layer, shared=["population", "area_share"]),
        Layer(layer.select(feature_col, "geometry")),
    ]
    return overlay_layers(layers, how)


@job(
    "county_fips string, cell_x int, cell_y int, area_share double, population double",
    key=["county_fips", "cell_x", "cell_y"],
)
def overlay_counties_on_grid(
    spark: SparkSession, source: Source, *, cell_size: float = 1.0
) -> DataFrame:
    """Allocate each county's population to the cells of a regular grid, weighted by area."""
    counties = source.read(spark, "county_shapes")
    pieces = overlay_counties(
        counties, build_covering_grid(counties, cell_size), "cell"
    )
    return pieces.selectExpr("*", "cell.x AS cell_x", "cell.y AS cell_y")


def _build_planning_area_layer(
    spark: SparkSession, source: Source, counties: DataFrame
) -> DataFrame:
    """Build a layer of planning area pieces with one part per county and year, allocating demand by area.

    Unserved counties are kept with a null `piece_id`, so the layer has full coverage in every year.
    """
    piece_key = ["report_year", "piece_id"]
    assignments = assign_cell_pieces(
        saved(spark, source, respondent_counties),
        ["report_year"],
        "respondent_id",
        "county_fips",
    )
    demand = (
        saved(spark, source, split_territory_overlaps)
        .groupBy(*piece_key)
        .agg(*sum_columns("demand_mwh"))
    )
    county_areas = (
        explode_county_polygons(spark, source)
        .groupBy("county_fips")
        .agg(*sum_columns("area"))
    )
    parts = attach(
        cross_join_periods(county_areas, demand, "report_year"),
        assignments,
        ["report_year", "county_fips"],
    )
    parts_with_demand = attach(
        with_group_values(parts, piece_key, piece_area="sum(area)"), demand, piece_key
    )
    return parts_with_demand.join(counties, "county_fips").selectExpr(
        *piece_key,
        "county_fips AS part_of",
        "demand_mwh * area / piece_area AS demand_mwh",
        "geometry"
    )


@job(
    """report_year int, county_fips string, cell_x int, cell_y int, piece_id string, area double, population double,
    demand_mwh double""",
    key=["report_year", "county_fips", "cell_x", "cell_y"],
)
def overlay_demand_layers(
    spark: SparkSession, source: Source, *, cell_size: float = 1.0
) -> DataFrame:
    """Overlay counties, each year's planning areas and a grid, allocating population and demand by area.

    Even where county geometries overlap, each county is matched only to the planning area that serves it.
    """
    counties = source.read(spark, "county_shapes").select(
        "county_fips", "population", "geometry"
    )
    layers = [
        Layer(counties, shared=["population"]),
        Layer(
            _build_planning_area_layer(spark, source, counties), shared=["demand_mwh"]
        ),
        Layer(build_covering_grid(counties, cell_size)),
    ]
    fragments = overlay_layers(layers).filter("part_of = county_fips")
    return fragments.selectExpr("*", "cell.x AS cell_x", "cell.y AS cell_y")
