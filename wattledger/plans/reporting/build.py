"""End-to-end build from raw sheets and files to validated warehouse tables."""

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from wattledger.jobs import Job, Source, job, saved
from wattledger.operators.joins import stack
from wattledger.operators.validation import ForeignKeyRule, find_orphan_keys
from wattledger.plans import EMISSION_YEARS, GENERATOR, OPERATIONS_YEARS
from wattledger.plans.demand.hourly import load_hourly_demand
from wattledger.plans.emissions.hourly import hourly_emissions
from wattledger.plans.emissions.partitions import HOURLY_EMISSIONS, update_catalog
from wattledger.plans.filings.accounts import load_financial_statements
from wattledger.plans.filings.eras import filing_facts
from wattledger.plans.filings.filers import build_filer_dimension
from wattledger.plans.filings.small_plants import load_small_plants
from wattledger.plans.filings.steam import load_steam_plants, repair_fuel_units
from wattledger.plans.operations.monthly import (
    load_boiler_fuel,
    load_fuel_totals,
    load_generator_output,
)
from wattledger.plans.operations.prices import load_bulk_fuel_series
from wattledger.plans.operations.receipts import load_fuel_receipts
from wattledger.plans.registry.entities import (
    harvest_generators,
    harvest_plants,
    harvest_utilities,
)
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import build_stack_crosswalk, load_ownership
from wattledger.plans.registry.units import infer_units
from wattledger.plans.territories.counties import load_service_territory
from wattledger.plans.utilities.authorities import build_authority_links
from wattledger.plans.utilities.sales import load_retail_sales
from wattledger.schema import TableSpec
from wattledger.scratch import run_concurrently
from wattledger.sources.raw import RAW_SCHEMAS
from wattledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """A group of tables built together, and the years whose source layouts their jobs support."""

    years: range
    jobs: tuple[Job, ...]


DATASETS = {
    "emissions": Dataset(EMISSION_YEARS, (hourly_emissions, build_stack_crosswalk)),
    "registry": Dataset(
        range(2010, 2023),
        (
            infer_units,
            load_generators,
            load_ownership,
            harvest_plants,
            harvest_utilities,
            harvest_generators,
        ),
    ),
    "filings": Dataset(
        range(2010, 2023),
        (
            load_small_plants,
            load_steam_plants,
            repair_fuel_units,
            load_financial_statements,
            build_filer_dimension,
        ),
    ),
    "operations": Dataset(
        OPERATIONS_YEARS,
        (
            load_fuel_totals,
            load_generator_output,
            load_boiler_fuel,
            load_fuel_receipts,
            load_bulk_fuel_series,
        ),
    ),
    "demand": Dataset(range(2020, 2022), (load_hourly_demand,)),
    "utilities": Dataset(
        range(2010, 2022),
        (load_retail_sales, load_service_territory, build_authority_links),
    ),
}
STORED_TABLES: dict[Job, TableSpec] = {
    table_job: HOURLY_EMISSIONS if table_job is hourly_emissions else table_job.table
    for dataset in DATASETS.values()
    for table_job in dataset.jobs
}
STORED_KEY_RULES = (
    ForeignKeyRule("plant", ["plant_id"], parent="harvest_plants"),
    ForeignKeyRule("generator", GENERATOR, parent="harvest_generators"),
    ForeignKeyRule("utility", ["utility_id"], parent="harvest_utilities"),
    ForeignKeyRule("filer", ["filer_id"], parent="build_filer_dimension"),
)
# Intermediate results that are not stored in the warehouse but are too expensive to recompute for each table.
SHARED_STEPS = (filing_facts,)
KEY_FINDINGS = "foreign_key_findings"


@dataclass(frozen=True)
class BuildSettings:
    """The datasets, years and states to build. `None` selects all; `states` filters only the hourly emissions."""

    datasets: Collection[str] = tuple(DATASETS)
    years: Collection[int] | None = None
    states: Collection[str] | None = None

    def __post_init__(self):
        if not self.datasets or set(self.datasets) - set(DATASETS):
            raise ValueError(
                f"Choose datasets among {list(DATASETS)}, not {list(self.datasets)}"
            )
        supported_years = {
            year for name in self.datasets for year in DATASETS[name].years
        }
        if unsupported_years := set(self.years or ()) - supported_years:
            raise ValueError(
                f"None of the chosen datasets covers {list(unsupported_years)}"
            )
        if isinstance(self.states, str):
            raise ValueError("Give the states as a list")

    @classmethod
    def from_file(cls, path: str) -> "BuildSettings":
        """Read the settings from a TOML file with the keys `datasets`, `years` and `states`."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        if unknown_keys := set(config) - {field.name for field in fields(cls)}:
            raise ValueError(f"{path} has the unknown settings {sorted(unknown_keys)}")
        return cls(**config)

    def tables(self) -> dict[Job, TableSpec]:
        return {
            table_job: STORED_TABLES[table_job]
            for name in self.datasets
            for table_job in DATASETS[name].jobs
        }


class WarehouseBackedSource(Source):
    """A source that reads its main tables from a warehouse, building and storing missing ones on first use.

    A stored table is reused only if it covers all requested years and matches `label`, when one is given.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        settings: BuildSettings = BuildSettings(),
        label: str | None = None,
    ):
        years = source.years if settings.years is None else settings.years
        super().__init__(source.folder, years=years, tables=source.tables)
        self._warehouse = warehouse
        self._states = settings.states
        self._label = label
        self._stored = settings.tables()

    def holds(self, step: Job, options: Mapping) -> bool:
        return (
            not options and (step in self._stored or step in SHARED_STEPS)
        ) or super().holds(step, options)

    def _save(self, spark: SparkSession, step: Job, options: Mapping) -> DataFrame:
        table = None if options else self._stored.get(step)
        if table is None:
            return super()._save(spark, step, options)
        scope = {
            "report_year": self.years,
            **({"state": self._states} if table is HOURLY_EMISSIONS else {}),
        }
        partitions = scope if table.partition_by else None
        if self._warehouse.has(table.name, self._label) and self._warehouse.covers(
            table.name, scope
        ):
            return self._warehouse.read(table.name, partitions)
        # Deduplicating revisions leaves hourly rows unique and partitioned, so the largest table is shuffled only once.
        is_hourly = table is HOURLY_EMISSIONS
        df = (
            step.compute(spark, self, in_lots=True)
            if is_hourly
            else step.compute(spark, self)
        )
        write_args = {
            "partitions": partitions,
            "scope": scope,
            "check_key": not is_hourly,
            "rebalance": not is_hourly,
        }
        stored_df = self._warehouse.replace(
            table, df, label=self._label or "", **write_args
        )
        if is_hourly:
            update_catalog(self._warehouse)
        return stored_df


@job("table_name string, row_count bigint", key=["table_name"])
def build_warehouse(
    spark: SparkSession,
    source: Source,
    *,
    settings: BuildSettings = BuildSettings(),
    warehouse: Warehouse | str | None = None,
    revision: str = "",
) -> DataFrame:
    """Build and store the selected tables, validate their foreign keys, and return their row counts.

    Each table is stored with a label derived from the raw files, the settings and `revision`. A run
    with the same label reuses completed tables, so an interrupted build can resume. Change
    `revision` to force a rebuild from unchanged files.
    """
    warehouse = Warehouse.of(spark, warehouse)
    label = f"{source.fingerprint(spark, RAW_SCHEMAS)} {settings} {revision}"
    warehouse_source = WarehouseBackedSource(source, warehouse, settings, label)
    tables = settings.tables()
    dfs = run_concurrently(
        spark,
        *(partial(saved, spark, warehouse_source, table_job) for table_job in tables),
    )
    dfs_by_name = {table.name: df for table, df in zip(tables.values(), dfs)}
    if not warehouse.has(KEY_FINDINGS, label):
        warehouse.replace(
            KEY_FINDINGS, find_orphan_keys(dfs_by_name, STORED_KEY_RULES), label=label
        )

    table_names = spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(dfs_by_name))).alias("table_name")
    )
    row_markers = (
        df.selectExpr(f"'{name}' AS table_name", "true AS is_row")
        for name, df in dfs_by_name.items()
    )
    return (
        stack([table_names, *row_markers])
        .groupBy("table_name")
        .agg(count("is_row").alias("row_count"))
    )
