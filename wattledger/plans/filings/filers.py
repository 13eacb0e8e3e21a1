"""Filer dimension and crosswalks from filers and their plants to registry utilities and plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, when

from wattledger.functions import named
from wattledger.functions.aggregates import only_value, sum_columns, has_multiple_values
from wattledger.functions.text import trimmed
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.dedupe import top_per_key, union_distinct
from wattledger.operators.filling import coalesce_with_source
from wattledger.operators.joins import attach, find_unmapped, stack, upsert
from wattledger.operators.ordered import number_rows
from wattledger.plans import FILED_PLANT, PLANT_YEAR
from wattledger.plans.filings.eras import (
    LEGACY_KEY,
    convert_legacy_archives,
    filing_facts,
)
from wattledger.plans.filings.small_plants import load_small_plants
from wattledger.plans.filings.steam import load_steam_plants
from wattledger.plans.registry.generators import load_generators
from wattledger.schema import TableSpec
from wattledger.scratch import materialize
from wattledger.sources.warehouse import Warehouse

LEGACY_FILERS = TableSpec(
    "legacy_filers",
    "filer_id bigint, filer_name string, utility_id bigint",
    key=["filer_id"],
)
# Plants below this capacity are not worth mapping manually.
REVIEW_CAPACITY_MW = 5
HOURS_PER_YEAR = 8760


@job(
    "filer_id bigint, filer_name string, name_source string, utility_id bigint",
    key=["filer_id"],
)
def build_filer_dimension(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Return one row per filer with its latest name, or a placeholder if it never reported one.

    Names from XML filings are upserted into a base table built from each filer's latest legacy
    report. If `warehouse` is given, write the base table to it first, then the result.
    """
    respondents = convert_legacy_archives(spark, source).filter(
        "schedule = 'respondent'"
    )
    legacy_filers = top_per_key(
        respondents, ["filer_id"], desc("report_year"), desc("row_id")
    ).select(
        "filer_id",
        *named(filer_name=trimmed("row_text"), utility_id="mapped_utility_id"),
    )
    if warehouse is not None:
        warehouse = Warehouse.of(spark, warehouse)
        legacy_filers = warehouse.replace(LEGACY_FILERS, legacy_filers)

    latest_name = """max_by(value, struct(report_year, value))
        FILTER (WHERE concept = 'filer_name' AND value IS NOT NULL)"""
    updates = (
        filing_facts(spark, source)
        .groupBy("filer_id")
        .agg(*named(filer_name=latest_name, new_name=latest_name))
    )
    filer_ids = union_distinct(
        [source.read(spark, "schedule_rows").dropna(subset=LEGACY_KEY)], ["filer_id"]
    )
    filers = upsert(
        upsert(filer_ids, legacy_filers, ["filer_id"]), updates, ["filer_id"]
    )
    name_sources = {
        "xml": "new_name",
        "legacy": "filer_name",
        "placeholder": expr("'Missing Respondent ' || filer_id"),
    }
    filers = coalesce_with_source(
        filers, "filer_name", "name_source", name_sources
    ).drop("new_name")
    return (
        filers
        if warehouse is None
        else warehouse.replace(build_filer_dimension.table, filers)
    )


@step
def plant_name_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registry `plant_id` for each filed plant name that maps to exactly one plant."""
    plant_names = (
        load_steam_plants(spark, source)
        .groupBy(*FILED_PLANT)
        .agg(only_value("mapped_plant_id").alias("plant_id"))
    )
    return plant_names.filter("plant_id IS NOT NULL")


@job(
    """filer_id bigint, plant_name string, plant_id bigint, map_status string, last_year int, capacity_mw double,
    needs_review boolean, review_rank bigint""",
    key=FILED_PLANT,
)
def build_plant_crosswalk(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Map filed plant names to registry plants, and rank those that need manual review by capacity.

    If `warehouse` is given, write the crosswalk to it and export the ranking as CSV.
    """
    plant_id = only_value("mapped_plant_id")
    status = (
        when(has_multiple_values("mapped_plant_id"), "ambiguous")
        .when(plant_id.isNull(), "unmapped")
        .otherwise("mapped")
    )
    plant_names = (
        load_steam_plants(spark, source)
        .groupBy(*FILED_PLANT)
        .agg(
            *named(
                plant_id=plant_id,
                map_status=status,
                last_year="max(report_year)",
                capacity_mw="max(struct(report_year, capacity_mw)).capacity_mw",
            )
        )
    )
    needs_review = expr(
        f"plant_id IS NULL AND coalesce(capacity_mw >= {REVIEW_CAPACITY_MW}, false)"
    )
    plant_names = materialize(
        plant_names.withColumn("needs_review", needs_review), "plant_names"
    )
    ranked = number_rows(
        plant_names.filter("needs_review"),
        [],
        [desc("capacity_mw"), *FILED_PLANT],
        "review_rank",
    )
    crosswalk = stack([ranked, plant_names.filter("NOT needs_review")])
    if warehouse is None:
        return crosswalk
    warehouse = Warehouse.of(spark, warehouse)
    stored = warehouse.replace(build_plant_crosswalk.table, crosswalk)
    warehouse.export_csv(
        "plants_to_map", stored.filter("needs_review").orderBy("review_rank")
    )
    return stored


@job(
    "plant_id bigint, last_year int, capacity_mw double, needs_review boolean",
    key=["plant_id"],
)
def unmapped_registry_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registry plants that no filed record maps to, with their latest capacity."""
    generators, filed_plants = saved_together(
        spark, source, load_generators, load_steam_plants
    )
    unmapped = find_unmapped(
        generators, filed_plants.selectExpr("mapped_plant_id AS plant_id"), ["plant_id"]
    )
    latest = top_per_key(
        generators.groupBy(*PLANT_YEAR).agg(*sum_columns("capacity_mw")),
        ["plant_id"],
        desc("report_year"),
    )
    needs_review = f"coalesce(round(capacity_mw, 6) >= {REVIEW_CAPACITY_MW}, false)"
    return unmapped.join(latest, "plant_id").select(
        "*", *named(last_year="report_year", needs_review=needs_review)
    )


@job(
    """record_id string, plant_class string, filer_id bigint, filer_name string, utility_id bigint, report_year int,
    plant_name string, capacity_mw double, net_mwh double, capacity_factor double, fuel_cost_per_mwh double,
    opex_nonfuel double, nonfuel_cost_per_mwh double""",
    key=["record_id"],
)
def filing_plant_view(spark: SparkSession, source: Source) -> DataFrame:
    """Union large and small filed plants, and add filer attributes, capacity factor and costs per MWh."""
    # Plants and filers both read the XML facts, so materialize the facts first to parse the filings only once.
    saved(spark, source, filing_facts)
    steam, small, filers = saved_together(
        spark, source, load_steam_plants, load_small_plants, build_filer_dimension
    )
    plants = stack(
        [
            steam.selectExpr("*", "'steam' AS plant_class"),
            small.selectExpr("*", "'small' AS plant_class"),
        ]
    )
    return with_plant_ratios(attach(plants, filers, ["filer_id"]))


def with_plant_ratios(plants: DataFrame) -> DataFrame:
    """Add capacity factor (assuming a non-leap year), non-fuel opex, and fuel and non-fuel costs per MWh."""
    nonfuel_opex = "opex_total - coalesce(opex_fuel, 0)"
    return plants.select(
        "*",
        *named(
            capacity_factor=f"try_divide(net_mwh, {HOURS_PER_YEAR} * capacity_mw)",
            fuel_cost_per_mwh="try_divide(opex_fuel, net_mwh)",
            opex_nonfuel=nonfuel_opex,
            nonfuel_cost_per_mwh=f"IF(net_mwh > 0, try_divide({nonfuel_opex}, net_mwh), NULL)",
        ),
    )
