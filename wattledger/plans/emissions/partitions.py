"""The hourly emissions table and the catalog that maps each plant to its partitions."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, concat_ws

from wattledger.functions import named
from wattledger.functions.text import UNKNOWN, code
from wattledger.jobs import Source
from wattledger.operators.joins import stack
from wattledger.plans import EMISSION_YEARS, STACK
from wattledger.schema import TableSpec
from wattledger.sources.raw import build_columns_ddl
from wattledger.sources.warehouse import Partitions, Warehouse, filter_partitions

POLLUTANTS = ("so2_lbs", "nox_lbs", "co2_tons")
READING_MEASURES = (
    "op_time",
    "gross_load_mw",
    "steam_load_klbs",
    "heat_mmbtu",
    *POLLUTANTS,
)
PARTITION_COLUMNS = ("report_year", "state")

HOURLY_EMISSIONS = TableSpec(
    "load_hourly_emissions",
    f"""monitor_plant_id bigint, stack_id string, utc_time timestamp_ntz, plant_id bigint, report_year int,
    state string, {build_columns_ddl("double", READING_MEASURES)}, so2_flag string, nox_flag string, co2_flag string""",
    key=(*STACK, "utc_time"),
    partition_by=PARTITION_COLUMNS,
)
PLANT_PARTITIONS = TableSpec(
    "catalog_emission_partitions",
    """plant_id bigint, report_year int, state string, readings bigint, stacks bigint, first_time timestamp_ntz,
    last_time timestamp_ntz""",
    key=("plant_id", *PARTITION_COLUMNS),
)

type YearAndState = tuple[int, str]


def get_partition_versions(warehouse: Warehouse | None) -> dict[YearAndState, str]:
    """Map each partition of the hourly table to its write version, without opening any data files."""
    if warehouse is None or not warehouse.has(HOURLY_EMISSIONS.name):
        return {}
    split_paths = (
        path.split("/")[-3:] for path in warehouse.locations(HOURLY_EMISSIONS.name)
    )
    values = (
        [unquote(segment.partition("=")[2]) for segment in segments]
        for segments in split_paths
    )
    return {(int(year), state): version for version, year, state in values}


def group_states_by_year(partitions: Iterable[YearAndState]) -> dict[int, list[str]]:
    states_by_year = defaultdict(list)
    for year, state in sorted(partitions):
        states_by_year[year].append(state)
    return states_by_year


def read_partitions(
    warehouse: Warehouse, partitions: Iterable[YearAndState]
) -> DataFrame:
    """Read exactly these partitions of the hourly table, not the cross product of their years and states."""
    filters = [
        {"report_year": [year], "state": states}
        for year, states in group_states_by_year(partitions).items()
    ]
    return stack(
        warehouse.read(HOURLY_EMISSIONS.name, selection)
        for selection in filters or [{"state": []}]
    )


def refresh_catalog(warehouse: Warehouse) -> DataFrame:
    """Incrementally update `PLANT_PARTITIONS` with the partitions written since its last refresh, and return it.

    The catalog's label records the write versions it covers. The result is therefore never stale, regardless
    of which job loaded the table or whether that load failed before updating the catalog.
    """
    versions = get_partition_versions(warehouse)
    catalog_name = PLANT_PARTITIONS.name
    label = " ".join(sorted(set(versions.values())))
    if warehouse.has(catalog_name, label):
        return warehouse.read(catalog_name)
    cataloged_versions = (
        warehouse.label(catalog_name).split() if warehouse.has(catalog_name) else []
    )
    unchanged = {
        partition
        for partition, version in versions.items()
        if version in cataloged_versions
    }
    by_stack = read_partitions(warehouse, versions.keys() - unchanged).groupBy(
        *PLANT_PARTITIONS.key, *STACK
    )
    stack_stats = by_stack.agg(
        *named(
            readings="count(*)", first_time="min(utc_time)", last_time="max(utc_time)"
        )
    )
    rows = stack_stats.groupBy(*PLANT_PARTITIONS.key).agg(
        *named(
            readings="sum(readings)",
            stacks="count(*)",
            first_time="min(first_time)",
            last_time="max(last_time)",
        )
    )
    if unchanged:
        is_unchanged = concat_ws("/", *PARTITION_COLUMNS).isin(
            [f"{year}/{state}" for year, state in unchanged]
        )
        rows = rows.unionByName(warehouse.read(catalog_name).filter(is_unchanged))
    return warehouse.replace(
        PLANT_PARTITIONS,
        rows.sortWithinPartitions("plant_id"),
        label=label,
        check_key=False,
    )


def update_catalog(warehouse: Warehouse) -> None:
    """Refresh an existing catalog after a load, for consumers that read it directly.

    A missing catalog is built lazily on first use.
    """
    if warehouse.has(PLANT_PARTITIONS.name):
        refresh_catalog(warehouse)


def collect_partitions(df: DataFrame) -> list[YearAndState]:
    """Collect the distinct (year, state) pairs to the driver. Both have low cardinality, so the result is small."""
    return [tuple(row) for row in df.select(*PARTITION_COLUMNS).distinct().collect()]


def read_plant_readings(
    warehouse: Warehouse, plants: Collection[int], partition_filter: Partitions
) -> DataFrame:
    """Return the stored readings for `plants`, reading only partitions that contain at least one of them."""
    catalog_entries = filter_partitions(
        refresh_catalog(warehouse), {"plant_id": plants, **partition_filter}
    )
    return filter_partitions(
        read_partitions(warehouse, collect_partitions(catalog_entries)),
        {"plant_id": plants},
    )


def validate_selection(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
    years: Collection[int] | None,
    states: Collection[str] | None,
    columns: Collection[str] | None = None,
) -> None:
    """Raise `ValueError` for unknown years, states or columns, before any readings are scanned.

    A year is valid if it is in `EMISSION_YEARS` or has stored readings. A state is valid if it is `UNKNOWN`,
    appears in `county_shapes` or has stored readings.
    """
    versions = get_partition_versions(warehouse)
    unknown = {
        "columns": set(columns or ()) - set(HOURLY_EMISSIONS.schema.names),
        "years": set(years or ()) - {*EMISSION_YEARS, *(year for year, _ in versions)},
        "states": set(states or ()) - {UNKNOWN, *(state for _, state in versions)},
    }
    if unknown["states"]:
        unknown["states"] -= set(
            source.read(spark, "county_shapes")
            .agg(collect_set(code("state")))
            .first()[0]
        )
    if errors := [
        f"{kind} {sorted(values, key=str)}"
        for kind, values in unknown.items()
        if values
    ]:
        raise ValueError(f"The hourly readings have no {' and no '.join(errors)}")
