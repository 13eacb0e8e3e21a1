"""Load hourly readings into a table partitioned by year and state, and query it with partition pruning."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from wattledger.functions.dates import add_hours, dashed_date
from wattledger.functions.numbers import finite, number, whole_number
from wattledger.functions.text import clean_id, code, code_or_unknown
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import (
    attach,
    broadcast_if_small,
    crosswalk_ids,
    semi_join,
    with_group_values,
)
from wattledger.plans import STACK
from wattledger.plans.emissions.partitions import (
    HOURLY_EMISSIONS,
    PLANT_PARTITIONS,
    READING_MEASURES,
    PARTITION_COLUMNS,
    refresh_catalog,
    read_plant_readings,
    validate_selection,
    update_catalog,
)
from wattledger.plans.registry.entities import harvest_plants
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import read_link_sheet
from wattledger.plans.registry.timezones import assign_plant_timezones
from wattledger.schema import TableSpec
from wattledger.scratch import materialize
from wattledger.sources.archives import (
    explode_archive_lines,
    archive_members,
    get_archive_errors,
    unzip_archives,
)
from wattledger.sources.delimited import parse_lines
from wattledger.sources.loose_files import list_files
from wattledger.sources.warehouse import Partitions, Warehouse, filter_partitions

# Maximum plausible load for a stack; larger values were reported in kW.
MAX_LOAD_MW = 2000
# Each state's plants are hashed into one additional bucket per this many plants in the registry.
PLANTS_PER_SPLIT = 100_000
ROW_IDS_PER_REJECTED_BUCKET = 2**22
INVALID_KEY_REASON_EXPR = """CASE WHEN monitor_plant_id IS NULL THEN 'no_plant' WHEN stack_id IS NULL THEN 'no_stack'
    WHEN day IS NULL THEN 'bad_date' WHEN NOT coalesce(op_hour BETWEEN 0 AND 23, false) THEN 'bad_hour' END"""

CONSOLIDATED_EMISSIONS = TableSpec(
    "consolidated_hourly_emissions",
    HOURLY_EMISSIONS.columns,
    partition_by=["report_year"],
)


def parse_readings(raw_readings: DataFrame) -> DataFrame:
    """Clean the stack id and measures, and add the local `day` and a rejection `reason` for invalid keys."""
    parsed = raw_readings.withColumns(
        {
            "stack_id": clean_id("stack_id"),
            "day": dashed_date("op_date"),
            **{measure: finite(measure) for measure in READING_MEASURES},
        }
    )
    return parsed.withColumn("reason", expr(INVALID_KEY_REASON_EXPR))


def enrich_readings(
    spark: SparkSession,
    source: Source,
    parsed: DataFrame,
    years: Collection[int] | None,
) -> DataFrame:
    """Filter parsed readings to `years` and add the registry plant id and UTC offset, or a rejection `reason`.

    `plant_lot` is a hash bucket of plants in the same state or, if their county is unknown, the same time zone.
    """
    readings = parsed.withColumns(
        {"report_year": F.year("day"), "state": code_or_unknown("state")}
    )
    readings = filter_partitions(readings, {"report_year": years})
    crosswalk = broadcast_if_small(
        read_link_sheet(spark, source, "crosswalk")
        .select(*STACK, "plant_id")
        .distinct()
    )
    mapped = crosswalk_ids(readings, crosswalk, STACK, "plant_id", "monitor_plant_id")
    timezones = saved(spark, source, assign_plant_timezones)
    salt_expr = f"pmod(xxhash64(plant_id), {timezones.count() // PLANTS_PER_SPLIT + 1})"
    bucket_expr = (
        f"xxhash64(coalesce(left(county_fips, 2), timezone), {salt_expr}) AS plant_lot"
    )
    offsets = broadcast_if_small(
        timezones.selectExpr("plant_id", "utc_offset", bucket_expr)
    )
    reason_expr = """CASE WHEN reason IS NOT NULL THEN reason
        WHEN is_ambiguous THEN 'ambiguous_plant' WHEN utc_offset IS NULL THEN 'no_offset' END"""
    return attach(mapped, offsets, ["plant_id"]).withColumn("reason", expr(reason_expr))


def convert_to_utc(readings: DataFrame) -> DataFrame:
    """Add `utc_time` and normalize the load to MW for accepted readings. Rejected rows keep their values."""
    utc_time = add_hours(col("day").cast("timestamp_ntz"), expr("op_hour - utc_offset"))
    load_expr = f"IF(reason IS NULL AND gross_load_mw > {MAX_LOAD_MW}, gross_load_mw / 1000, gross_load_mw)"
    return readings.withColumns(
        {"utc_time": when(isnull("reason"), utc_time), "gross_load_mw": expr(load_expr)}
    )


def _prepare_raw_readings(
    spark: SparkSession, source: Source, years: Collection[int] | None
) -> DataFrame:
    rows = source.read(spark, "stack_hours")
    if years is not None:
        # A filter on the raw string is pushed down to the scan, so other years are neither read nor parsed.
        rows = rows.filter(
            reduce(
                or_,
                (col("op_date").endswith(f"-{year:04d}") for year in years),
                lit(False),
            )
        )
    return convert_to_utc(enrich_readings(spark, source, parse_readings(rows), years))


def _deduplicate_readings(readings: DataFrame, in_lots: bool) -> DataFrame:
    """Keep the latest revision of each accepted reading and one copy of each rejected row.

    A revision can change a reading's state, so state filters must be applied after deduplication. The resulting
    key is unique, so the write can skip the shuffle for a uniqueness check. With `in_lots`, the deduplication
    shuffle also co-locates readings by month and plant bucket, so each task writes to only a few partitions.
    """
    # Put the high-cardinality timestamp first, because a sort compares its leading column fastest.
    key = ["utc_time", *STACK, expr("IF(reason IS NULL, NULL, row_id)")]
    if not in_lots:
        return top_per_key(readings, key, desc("row_id"))
    range_id = expr(
        f"IF(reason IS NULL, unix_date(trunc(day, 'month')), row_id DIV {ROW_IDS_PER_REJECTED_BUCKET})"
    )
    bucketed = readings.withColumn("lot", xxhash64("plant_lot", range_id)).repartition(
        "lot"
    )
    return top_per_key(bucketed, [*key, "lot"], desc("row_id"))


@step
def hourly_emissions(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    in_lots: bool = False,
) -> DataFrame:
    """Return the latest revision of each accepted reading, without writing to the warehouse.

    With `in_lots`, the result is repartitioned and sorted for writing.
    """
    accepted = _prepare_raw_readings(spark, source, years).filter("reason IS NULL")
    latest = _deduplicate_readings(accepted, in_lots).select(
        *HOURLY_EMISSIONS.schema.names
    )
    return (
        latest.sortWithinPartitions(*PARTITION_COLUMNS, *HOURLY_EMISSIONS.key)
        if in_lots
        else latest
    )


def ensure_loaded(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
) -> Partitions:
    """Load the requested partitions of the hourly table if any are missing, and return the partition filter."""
    partitions = {"report_year": source.years_among(years), "state": states}
    if not warehouse.covers(HOURLY_EMISSIONS.name, partitions):
        is_cached = source.holds(
            hourly_emissions, {} if years is None else {"years": years}
        )
        readings = hourly_emissions(spark, source, years=years, in_lots=not is_cached)
        warehouse.replace(
            HOURLY_EMISSIONS,
            readings,
            partitions=partitions,
            rebalance=is_cached,
            check_key=False,
        )
        update_catalog(warehouse)
    return partitions


def chosen_readings(
    spark: SparkSession,
    source: Source | str,
    warehouse: Warehouse | str | None,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    plants: Collection[int] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the requested columns of the hourly readings, filtered by year, state and plant. `None` selects all.

    With a `warehouse`, only matching partitions are read, and they are loaded first if needed. A list of plants
    alone is enough for partition pruning. Without a warehouse, the readings are computed from the raw table.
    Unknown years, states or columns raise `ValueError`.
    """
    source = Source.of(source)
    warehouse = warehouse and Warehouse.of(spark, warehouse)
    validate_selection(spark, source, warehouse, years, states, columns)
    if warehouse is None:
        rows = filter_partitions(
            hourly_emissions(spark, source, years=years),
            {"state": states, "plant_id": plants},
        )
    else:
        partitions = ensure_loaded(spark, source, warehouse, years, states)
        by_plant = plants is not None
        rows = (
            read_plant_readings(warehouse, plants, partitions)
            if by_plant
            else warehouse.read(HOURLY_EMISSIONS.name, partitions)
        )
    return rows.select(*(columns or HOURLY_EMISSIONS.schema.names))


def _write_with_quarantine(
    spark: SparkSession, source: Source, warehouse: Warehouse, partitions: Partitions
) -> None:
    """Scan the raw readings once, and write accepted and rejected rows in a single pass."""
    year_filter = {"report_year": partitions["report_year"]}
    raw_columns = source.read(spark, "stack_hours").columns
    rows = _prepare_raw_readings(spark, source, partitions["report_year"])
    schema = rows.select(*raw_columns, "report_year", "reason").schema.toNullable()
    quarantine = TableSpec(
        "quarantined_readings", schema.toDDL(), partition_by=PARTITION_COLUMNS
    )
    is_rejected = col("reason").isNotNull()
    quarantine_only = set(schema.names) - set(HOURLY_EMISSIONS.schema.names)
    masked = rows.withColumns(
        {name: when(is_rejected, col(name)) for name in quarantine_only - {"row_id"}}
    )
    rows = _deduplicate_readings(masked, in_lots=True).withColumn(
        "row_id", when(is_rejected, col("row_id"))
    )
    warehouse.replace_split(
        rows,
        {
            HOURLY_EMISSIONS: (~is_rejected, partitions),
            quarantine: (is_rejected, year_filter),
        },
    )


def consolidate_years(warehouse: Warehouse, years: Collection[int] | None) -> None:
    """Refresh `years` in the consolidated table, sorted by year and state. Write all years if it does not exist."""
    partitions = (
        {"report_year": years} if warehouse.has(CONSOLIDATED_EMISSIONS.name) else {}
    )
    sort_key = [*PARTITION_COLUMNS, *HOURLY_EMISSIONS.key]
    sorted_rows = (
        warehouse.read(HOURLY_EMISSIONS.name, partitions)
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
    )
    warehouse.replace(
        CONSOLIDATED_EMISSIONS, sorted_rows, partitions=partitions, rebalance=False
    )


@job(HOURLY_EMISSIONS.columns, key=HOURLY_EMISSIONS.key)
def load_hourly_emissions(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    warehouse: Warehouse | str | None = None,
    consolidate: bool = True,
) -> DataFrame:
    """Write hourly readings with registry plant ids and UTC timestamps, and return the stored table.

    Only the partitions for the selected `years` and `states` are overwritten. Rejected rows are
    quarantined with their reason; rows with unparseable dates are quarantined only when all years are loaded.
    `consolidate` also refreshes the selected years in a compacted copy, sorted by year and state,
    for tools that prefer a single dataset.
    """
    warehouse = Warehouse.of(spark, warehouse)
    year_filter = {"report_year": source.years_among(years)}
    _write_with_quarantine(spark, source, warehouse, {**year_filter, "state": states})
    update_catalog(warehouse)
    if consolidate:
        consolidate_years(warehouse, year_filter["report_year"])
    return warehouse.read(HOURLY_EMISSIONS.name)


@job(PLANT_PARTITIONS.columns, key=PLANT_PARTITIONS.key)
def catalog_emission_partitions(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | str | None = None
) -> DataFrame:
    """Catalog the (year, state) partitions that contain hourly readings for each plant.

    The hourly table is loaded first if needed. The catalog is stored alongside it and updated on every later load.
    `chosen_readings` and the analyses use it to prune partitions given only a list of plants.
    """
    warehouse = Warehouse.of(spark, warehouse)
    if not warehouse.has(HOURLY_EMISSIONS.name):
        ensure_loaded(spark, source, warehouse)
    return refresh_catalog(warehouse)


@job(
    """monitor_plant_id bigint, stack_id string, utc_time timestamp_ntz, plant_id bigint, state string,
    gross_load_mw double, heat_mmbtu double, co2_tons double""",
    key=HOURLY_EMISSIONS.key,
)
def scan_emission_partitions(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2021,
    fuel_type: str = "coal",
    plants: Collection[int] | None = None,
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Read a year's hourly load, heat and CO2 for `plants`, defaulting to the plants that use `fuel_type`.

    Only the partitions for that year and those plants' states are read. If any are missing from the
    `warehouse`, they are loaded first.
    """
    warehouse = Warehouse.of(spark, warehouse)
    validate_selection(spark, source, warehouse, [year], None)
    selected_plants = filter_partitions(
        harvest_plants(spark, source), {"plant_id": plants}
    )
    if plants is None:
        matching_generators = load_generators(spark, source).filter(
            (col("report_year") == year)
            & (col("status") == "existing")
            & (col("fuel_type") == fuel_type)
        )
        selected_plants = attach(
            matching_generators.select("plant_id").distinct(),
            selected_plants,
            ["plant_id"],
        )
    selected_plants = materialize(
        selected_plants.select("plant_id", "state"), "chosen_plants"
    )
    states = selected_plants.agg(collect_set("state")).first()[0]
    readings = warehouse.read(
        HOURLY_EMISSIONS.name, ensure_loaded(spark, source, warehouse, [year], states)
    )
    return semi_join(readings, selected_plants, ["plant_id"])


def get_archive_files(
    spark: SparkSession, source: Source, folder: str | None
) -> DataFrame:
    files = (
        list_files(spark, folder, "archive")
        if folder
        else source.read(spark, "source_files")
    )
    return files.filter("kind = 'archive'")


@job(
    """file_id bigint, member_place string, member_name string, packed_bytes bigint, inflated_bytes bigint,
    checksum bigint, copies bigint, problem string"""
)
def inventory_emission_archives(
    spark: SparkSession, source: Source, *, folder: str | None = None
) -> DataFrame:
    """List the CSV members of the emission archives, to size and validate a backfill before it runs.

    Metadata comes from the zip directories, so no CSV is decompressed. `copies` counts members with the same
    size and checksum across all archives, to detect duplicate deliveries. An archive with an unreadable
    directory, at any nesting depth, produces a row with the error in `problem`.
    """
    members = archive_members(get_archive_files(spark, source, folder)).selectExpr(
        *(
            "file_id",
            "member_name",
            "checksum",
            "problem",
            "array_join(member_place, '.') AS member_place",
        ),
        *("packed_size AS packed_bytes", "size AS inflated_bytes"),
    )
    inventory = materialize(members, "archive_members")
    return with_group_values(
        inventory,
        ["checksum", "inflated_bytes"],
        copies="nullif(count(member_name), 0)",
    )


@step
def archive_chunks(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    encodings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unzip the emission archives."""
    return unzip_archives(get_archive_files(spark, source, folder), encodings)


@step
def archived_readings(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    encodings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each archive line into typed columns, keeping its source location."""
    parsers = {
        "state": code,
        "monitor_plant_id": whole_number,
        "stack_id": clean_id,
        "op_date": dashed_date,
        "op_hour": partial(whole_number, data_type="int"),
        "gross_load_mw": number,
        "heat_mmbtu": number,
        "co2_tons": number,
    }
    lines = explode_archive_lines(
        saved(spark, source, archive_chunks, folder=folder, encodings=encodings)
    )
    raw_fields = parse_lines(
        lines, source.rules(spark), "archive_column", list(parsers)
    )
    return raw_fields.withColumns(
        {column: parse(column) for column, parse in parsers.items()}
    )


def _build_archive_quarantine(
    spark: SparkSession,
    source: Source,
    _: DataFrame,
    folder: str | None = None,
    encodings: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    return {
        "quarantined_archives": get_archive_errors(
            archive_chunks(spark, source, folder=folder, encodings=encodings)
        )
    }


@job(
    """file_id bigint, member_name string, line_no bigint, state string, monitor_plant_id bigint, stack_id string,
    op_date date, op_hour int, gross_load_mw double, heat_mmbtu double, co2_tons double""",
    also_stores=_build_archive_quarantine,
)
def read_emission_archives(
    spark: SparkSession,
    source: Source,
    *,
    folder: str | None = None,
    encodings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read uncorrected hourly readings from zip archives in `source_files` or under `folder`.

    Members are decoded as Latin-1 unless their name matches a pattern in `encodings`.
    """
    return archived_readings(spark, source, folder=folder, encodings=encodings)
