"""Backfill the stored hourly table with archived readings from earlier years."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, desc, expr, to_date

from wattledger.jobs import Source, job, saved
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import stack
from wattledger.plans import EMISSION_YEARS
from wattledger.plans.emissions.hourly import (
    CONSOLIDATED_EMISSIONS,
    INVALID_KEY_REASON_EXPR,
    archive_chunks,
    get_archive_files,
    archived_readings,
    consolidate_years,
    ensure_loaded,
    convert_to_utc,
    enrich_readings,
)
from wattledger.plans.emissions.partitions import (
    HOURLY_EMISSIONS,
    collect_partitions,
    read_partitions,
    validate_selection,
    group_states_by_year,
    get_partition_versions,
    update_catalog,
)
from wattledger.schema import TableSpec
from wattledger.scratch import materialize
from wattledger.sources.archives import get_archive_errors
from wattledger.sources.warehouse import Warehouse, filter_partitions


def _filter_new_readings(
    warehouse: Warehouse, readings: DataFrame, years: Collection[int]
) -> DataFrame:
    """Drop readings whose key already exists in the table, checking all states and across year boundaries."""
    candidate_partitions = [
        (year, state)
        for year, state in get_partition_versions(warehouse)
        if {year - 1, year, year + 1} & set(years)
    ]
    year_filters = [
        F.year(date_add(to_date("utc_time"), day_offset)).isin(list(years))
        for day_offset in (-1, 1)
    ]
    existing_readings = read_partitions(warehouse, candidate_partitions).filter(
        year_filters[0] | year_filters[1]
    )
    return readings.join(existing_readings, list(HOURLY_EMISSIONS.key), "left_anti")


@job(
    """monitor_plant_id bigint, stack_id string, utc_time timestamp_ntz, plant_id bigint, report_year int,
    state string, op_time double, gross_load_mw double, heat_mmbtu double, co2_tons double""",
    key=HOURLY_EMISSIONS.key,
)
def backfill_hourly_emissions(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    folder: str | None = None,
    encodings: Mapping[str, str] | None = None,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Backfill the stored hourly table from zip archives and return the updated table.

    Archives come from `source_files` or `folder` and are parsed as in `read_emission_archives`.
    Readings are deduplicated by key, keeping the last one delivered, and existing rows are never updated.
    Only partitions with new rows are overwritten, one year at a time, so the job is idempotent and
    resumes where it stopped. Unreadable archives and rejected readings are written to quarantine
    tables with a reason. If the hourly table does not exist, it is first loaded from the raw readings.
    The warehouse's catalog and consolidated table are refreshed if they exist.
    """
    warehouse, read_options = Warehouse.of(spark, warehouse), {
        "folder": folder,
        "encodings": encodings,
    }
    unknown_years = set(years or ()) - set(EMISSION_YEARS)
    if unknown_years:
        unknown_years -= set(
            get_archive_files(spark, source, folder)
            .agg(collect_set("report_year"))
            .first()[0]
        )
    validate_selection(spark, source, warehouse, unknown_years, states)
    if not warehouse.has(HOURLY_EMISSIONS.name):
        ensure_loaded(spark, source, warehouse)

    year_filter = {"report_year": source.years_among(years)}
    raw_readings = archived_readings(spark, source, **read_options).withColumn(
        "day", col("op_date")
    )
    enriched = enrich_readings(
        spark,
        source,
        raw_readings.withColumn("reason", expr(INVALID_KEY_REASON_EXPR)),
        year_filter["report_year"],
    )
    enriched = materialize(enriched, "archived_readings")
    rejected = enriched.filter("reason IS NOT NULL").select(
        *raw_readings.drop("day").columns, "report_year", "reason"
    )
    quarantine_table = TableSpec(
        "quarantined_archive_readings",
        rejected.schema.toNullable().toDDL(),
        (),
        ["report_year"],
    )
    warehouse.replace(quarantine_table, rejected, partitions=year_filter)
    warehouse.replace(
        "quarantined_archives",
        get_archive_errors(saved(spark, source, archive_chunks, **read_options)),
    )

    accepted = convert_to_utc(enriched.filter("reason IS NULL"))
    states_by_year = group_states_by_year(
        collect_partitions(filter_partitions(accepted, {"state": states}))
    )
    for year, year_states in states_by_year.items():
        unloaded_states = [
            state
            for state in year_states
            if not warehouse.covers(
                HOURLY_EMISSIONS.name, _build_partition_filter(year, [state])
            )
        ]
        ensure_loaded(spark, source, warehouse, [year], unloaded_states)
    deduplicated = top_per_key(
        accepted,
        HOURLY_EMISSIONS.key,
        *map(desc, ("file_id", "member_place", "line_no")),
    )
    new_readings = materialize(
        _filter_new_readings(
            warehouse,
            filter_partitions(deduplicated, {"state": states}),
            states_by_year,
        ),
        "gained",
    )
    for year, year_states in group_states_by_year(
        collect_partitions(new_readings)
    ).items():
        combined = stack(
            [
                warehouse.read(
                    HOURLY_EMISSIONS.name, _build_partition_filter(year, year_states)
                ),
                new_readings,
            ]
        )
        output = combined.select(*HOURLY_EMISSIONS.schema.names)
        warehouse.replace(
            HOURLY_EMISSIONS,
            output,
            partitions=_build_partition_filter(year, year_states),
            check_key=False,
        )
    update_catalog(warehouse)
    if states_by_year and warehouse.has(CONSOLIDATED_EMISSIONS.name):
        consolidate_years(warehouse, list(states_by_year))
    return warehouse.read(HOURLY_EMISSIONS.name)


def _build_partition_filter(
    year: int, states: Collection[str]
) -> dict[str, Collection]:
    return {"report_year": [year], "state": states}
