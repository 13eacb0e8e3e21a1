"""Infer units: groups of boilers and generators whose fuel use and output must be analyzed together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnotnull, lit, when

from wattledger.functions import named
from wattledger.functions.aggregates import share_where, sum_or_zero
from wattledger.jobs import Source, job, saved, saved_together
from wattledger.operators.dedupe import priority_order, find_conflicting_duplicates
from wattledger.operators.graph import number_linked_groups
from wattledger.operators.joins import attach, semi_join, stack, tiled_join
from wattledger.operators.ordered import number_rows
from wattledger.plans import GENERATOR, GENERATOR_YEAR, PLANT_YEAR
from wattledger.plans.operations.monthly import annual_output, boiler_sheet
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import read_link_sheet
from wattledger.scratch import materialize

ROWS_PER_TILE = 1000
LINK_KEY = [*PLANT_YEAR, "boiler_id", "generator_id"]
LINK_SOURCES = ["reported", "same_id", "unit_code"]

COMBINED_CYCLE_PARTS = ("CT", "CA")
STAND_ALONE_PRIME_MOVERS = ("CC", "CS", "GT", "IC")
STEAM_FUELS = ("coal", "oil", "gas", "waste")
GROUPING_METHODS = ("combined_cycle", "single", "nuclear", "steam_fuel")


def _infer_same_id_links(
    reported_links: DataFrame, generators: DataFrame, boilers: DataFrame
) -> DataFrame:
    """Link a generator and a boiler with the same ID if neither has a reported link that year."""
    id_roles = stack(
        [
            generators.selectExpr(
                *PLANT_YEAR, "generator_id AS id", "'generator' AS role"
            ),
            boilers.selectExpr(*PLANT_YEAR, "boiler_id AS id", "'boiler' AS role"),
            reported_links.selectExpr(
                *PLANT_YEAR,
                "explode(array(generator_id, boiler_id)) AS id",
                "'linked' AS role"
            ),
        ]
    )
    is_pair = "bool_or(role = 'generator') AND bool_or(role = 'boiler') AND bool_and(role != 'linked')"
    matched_ids = (
        id_roles.groupBy(*PLANT_YEAR, "id")
        .agg(*named(is_pair=is_pair))
        .filter("is_pair")
    )
    return matched_ids.selectExpr(*PLANT_YEAR, "id AS boiler_id", "id AS generator_id")


def _infer_unit_code_links(links: DataFrame, generators: DataFrame) -> DataFrame:
    """Link each generator to the boilers of all generators with the same unit code in that plant-year."""
    unit_codes = generators.select(*GENERATOR_YEAR, "unit_code").dropna()
    boilers = (
        links.join(unit_codes, GENERATOR_YEAR)
        .select(*PLANT_YEAR, "unit_code", "boiler_id")
        .distinct()
    )
    return tiled_join(
        unit_codes, boilers, [*PLANT_YEAR, "unit_code"], ROWS_PER_TILE
    ).select(*LINK_KEY)


def _build_unit_code_conflict_report(
    spark: SparkSession, source: Source, units: DataFrame
) -> dict[str, DataFrame]:
    generators = get_generator_units(units).join(
        load_generators(spark, source), GENERATOR_YEAR
    )
    return {
        "units_with_several_codes": find_conflicting_duplicates(
            generators, ["plant_id", "unit_id"], ["unit_code"]
        )
    }


@job(
    "plant_id bigint, report_year int, boiler_id string, generator_id string, link_source string, unit_id bigint",
    key=LINK_KEY,
    also_stores=_build_unit_code_conflict_report,
)
def infer_units(spark: SparkSession, source: Source) -> DataFrame:
    """Infer missing boiler-generator links and assign a unit ID to each connected component.

    Components span all years, so unit IDs are stable over time. Plant-years in which an unlinked
    generator produced power are excluded, because the corresponding fuel cannot be attributed.
    Generator-years with no output filing are also excluded.
    """
    generators, output = saved_together(spark, source, load_generators, annual_output)
    reported_links = read_link_sheet(spark, source, "boiler").select(*LINK_KEY).dropna()
    generator_years = stack(df.select(*GENERATOR_YEAR) for df in (generators, output))
    same_id_links = _infer_same_id_links(
        reported_links, generator_years, boiler_sheet(spark, source)
    )
    direct_links = stack(
        [
            reported_links.selectExpr("*", "0 AS origin"),
            same_id_links.selectExpr("*", "1 AS origin"),
        ]
    )
    direct_links = materialize(
        semi_join(direct_links, output, ["report_year"]), "direct_links"
    )

    all_links = stack(
        [
            direct_links,
            _infer_unit_code_links(direct_links, generators).selectExpr(
                "*", "2 AS origin"
            ),
        ]
    )
    links = all_links.groupBy(*LINK_KEY).agg(
        get(lit(LINK_SOURCES), F.min("origin")).alias("link_source")
    )
    links = materialize(links, "unit_links")
    units = number_linked_groups(
        links, ["plant_id"], "generator_id", "boiler_id", "unit_id"
    )

    excluded_plant_years = (
        output.filter("net_mwh > 0")
        .join(links, GENERATOR_YEAR, "left_anti")
        .select(*PLANT_YEAR)
        .distinct()
    )
    valid_links = attach(
        links.join(output, GENERATOR_YEAR, "left_semi"),
        excluded_plant_years,
        PLANT_YEAR,
        "left_anti",
    )
    return attach(valid_links, units, GENERATOR)


def get_generator_units(units: DataFrame) -> DataFrame:
    """Deduplicate the output of `infer_units` to one row per generator-year."""
    return units.select(*GENERATOR_YEAR, "unit_id").distinct()


@job(
    "plant_id bigint, generator_id string, report_year int, unit_id bigint, method string",
    key=GENERATOR_YEAR,
)
def assign_unit_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign unit IDs to generators without a boiler link, preserving the IDs from `infer_units`.

    A generator linked in any year keeps that unit ID in all other years. The remaining generators are
    grouped by technology, and the groups get sequential IDs after the plant's highest inferred ID.
    """
    units = saved(spark, source, infer_units)
    linked = units.groupBy(*GENERATOR).agg(
        *named(unit_id="max(unit_id)", linked_years="collect_set(report_year)")
    )
    generator_window = Window.partitionBy(*GENERATOR)
    has_one_fuel = F.min("fuel_type").over(generator_window) == F.max("fuel_type").over(
        generator_window
    )
    generators = attach(
        load_generators(spark, source).withColumn("has_one_fuel", has_one_fuel),
        linked,
        GENERATOR,
    )

    prime_mover = col("prime_mover")
    fuel = col("fuel_type")
    method = (
        when(expr("array_contains(linked_years, report_year)"), "linked")
        .when(expr("array_max(linked_years) > report_year"), "backfill")
        .when(isnotnull("unit_id"), "forward_fill")
        .when(prime_mover.isin(*COMBINED_CYCLE_PARTS), "combined_cycle")
        .when(prime_mover.isin(*STAND_ALONE_PRIME_MOVERS), "single")
        .when((prime_mover == "ST") & (fuel == "nuclear"), "nuclear")
        .when(
            (prime_mover == "ST") & fuel.isin(*STEAM_FUELS) & col("has_one_fuel"),
            "steam_fuel",
        )
    )
    group_keys = {
        "method_place": priority_order("method", GROUPING_METHODS),
        "fuel_place": when(
            col("method") == "steam_fuel", priority_order(fuel, STEAM_FUELS)
        ),
        "own_id": expr("IF(method IN ('single', 'nuclear'), generator_id, NULL)"),
    }
    classified = generators.withColumn("method", method).select(
        *GENERATOR_YEAR, "unit_id", "method", *named(**group_keys)
    )
    classified = materialize(classified, "unit_methods")

    new_groups = (
        classified.filter(col("method").isin(*GROUPING_METHODS))
        .select("plant_id", *group_keys)
        .distinct()
    )
    max_unit_ids = units.groupBy("plant_id").agg(F.max("unit_id").alias("highest"))
    numbered = attach(
        number_rows(new_groups, ["plant_id"], list(group_keys), "group_no"),
        max_unit_ids,
        ["plant_id"],
    )
    assigned = attach(classified, numbered, ["plant_id", *group_keys])
    return assigned.withColumn(
        "unit_id", expr("coalesce(unit_id, coalesce(highest, 0) + group_no)")
    )


@job(
    """report_year int, fuel_type string, generators bigint, capacity_mw double, net_mwh double,
    covered_count_share double, covered_capacity_share double, covered_output_share double,
    idle_capacity_share double""",
    key=["report_year", "fuel_type"],
)
def unit_coverage_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the existing fleet's inferred unit coverage and idle capacity share by year and fuel type."""
    units = get_generator_units(infer_units(spark, source))
    fleet = (
        load_generators(spark, source)
        .filter("status = 'existing'")
        .join(annual_output(spark, source), GENERATOR_YEAR, "left")
        .join(units, GENERATOR_YEAR, "left")
        .fillna({"fuel_type": "unknown"})
    )
    is_covered = isnotnull("unit_id")
    return fleet.groupBy("report_year", "fuel_type").agg(
        *named(
            generators="count(*)",
            capacity_mw=sum_or_zero("capacity_mw"),
            net_mwh=sum_or_zero("net_mwh"),
            covered_count_share=share_where(is_covered, lit(1)),
            covered_capacity_share=share_where(is_covered, "capacity_mw"),
            covered_output_share=share_where(is_covered, "net_mwh"),
            idle_capacity_share=share_where(col("net_mwh") <= 0, "capacity_mw"),
        )
    )
