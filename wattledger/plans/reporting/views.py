"""Denormalized views of the warehouse tables for a given frequency and date range."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, try_divide

from wattledger.functions import named
from wattledger.functions.aggregates import strict_sum
from wattledger.jobs import Job, Source, job, saved, saved_together, step
from wattledger.operators.bloom import probably_among
from wattledger.operators.joins import attach, join_annual, stack, with_group_values
from wattledger.operators.periods import Period
from wattledger.operators.voting import majority, aggregate_votes
from wattledger.plans import BOILER, GENERATOR, GENERATOR_YEAR, PLANT_YEAR
from wattledger.plans.demand.hourly import load_hourly_demand
from wattledger.plans.demand.states import summarize_respondent_demand
from wattledger.plans.economics.costs import (
    generator_cost_calendar,
    generator_marginal_cost,
)
from wattledger.plans.economics.performance import (
    capacity_factors,
    generation,
    unit_heat_rates,
)
from wattledger.plans.emissions.analysis import subplant_emission_rates
from wattledger.plans.emissions.hourly import hourly_emissions
from wattledger.plans.filings.accounts import attach_account_taxonomy
from wattledger.plans.filings.filers import (
    build_filer_dimension,
    filing_plant_view,
    with_plant_ratios,
)
from wattledger.plans.filings.schedules import load_hydro_plants, load_purchased_power
from wattledger.plans.filings.steam import (
    FILED_PLANT_YEAR_KEY,
    capital_additions,
    repair_fuel_units,
    steam_fuel_shares,
)
from wattledger.plans.linkage.to_parts import (
    link_filings_to_plant_parts,
    part_catalogue,
)
from wattledger.plans.operations.monthly import (
    BOILER_FUEL_KEY,
    NUCLEAR,
    load_boiler_fuel,
    load_fuel_totals,
)
from wattledger.plans.operations.prices import (
    fill_prices,
    aggregate_fuel_costs,
    with_state_prices,
)
from wattledger.plans.operations.receipts import load_fuel_receipts
from wattledger.plans.parts.ownership import part_totals, plant_parts_list
from wattledger.plans.registry.entities import (
    harvest_generators,
    harvest_plants,
    harvest_utilities,
)
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import load_boiler_controls, load_ownership
from wattledger.plans.registry.plants import fill_authority_codes, plant_reports
from wattledger.plans.registry.units import get_generator_units, infer_units
from wattledger.plans.reporting.build import STORED_TABLES, WarehouseBackedSource
from wattledger.plans.territories.counties import compile_territories
from wattledger.scratch import run_concurrently
from wattledger.sources.warehouse import Warehouse

ENTITY_VIEWS = ("utilities", "plants", "generators", "boilers", "ownership")
OPERATIONS_VIEWS = ("fuel_totals", "receipts", "boiler_fuel", "generator_output")
ECONOMICS_VIEWS = (
    "capacity_factors",
    "heat_rates",
    "marginal_costs",
    "cost_calendar",
    "plant_parts",
)
FILING_VIEWS = ("filed_plants", "filed_fuel", "statements")
ANALYSIS_VIEWS = (
    *(
        "linked_filings",
        "fuel_mix",
        "capital_additions",
        "territories",
        "hourly_demand",
        "respondent_demand",
    ),
    *("hydro_plants", "pumped_storage", "purchases", "all_filed_plants"),
)
EMISSION_VIEWS = ("hourly_emissions", "emission_rates")
ALL_VIEWS = (
    ENTITY_VIEWS
    + OPERATIONS_VIEWS
    + ECONOMICS_VIEWS
    + FILING_VIEWS
    + ANALYSIS_VIEWS
    + EMISSION_VIEWS
)
LINKED_PART_MEASURES = ("capacity_mw", "net_mwh", "fuel_mmbtu", "fuel_cost")


@job(
    """plant_id bigint, generator_id string, report_year int, plant_name string, state string, utility_id bigint,
    utility_name string, authority_code string, unit_id bigint, status string, prime_mover string, fuel_type string,
    technology string, capacity_mw double, operating_date date, fuel_type_count bigint""",
    key=GENERATOR_YEAR,
)
def generator_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return one denormalized row per generator and year, with static, plant, utility and unit attributes."""
    generators, units, plants, utilities, authorities = saved_together(
        spark,
        source,
        load_generators,
        infer_units,
        harvest_plants,
        harvest_utilities,
        fill_authority_codes,
    )
    static = harvest_generators(spark, source).selectExpr(
        *GENERATOR, "operating_date", "technology AS only_technology"
    )
    return (
        with_group_values(
            generators.drop("operating_date"),
            PLANT_YEAR,
            fuel_type_count="count(DISTINCT fuel_type)",
        )
        .transform(attach, authorities, PLANT_YEAR)
        .transform(attach, static, GENERATOR)
        .transform(attach, get_generator_units(units), GENERATOR_YEAR)
        .transform(attach, plants, ["plant_id"])
        .transform(attach, utilities, ["utility_id"])
        .withColumn("technology", coalesce("technology", "only_technology"))
    )


@step
def plant_operators(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each plant-year's operator by majority vote across its reports, and add the utility name."""
    operators = aggregate_votes(
        plant_reports(spark, source),
        PLANT_YEAR,
        ["utility_id"],
        utility_id=majority("utility_id"),
    )
    return attach(
        operators,
        harvest_utilities(spark, source).select("utility_id", "utility_name"),
        ["utility_id"],
    )


class Analysis:
    """Entry point for all reporting views and analyses at a given frequency and date range.

    Tables are read from `warehouse`; missing tables are built from `source` and stored there.
    `state_prices` and `rolling_prices` impute withheld fuel prices in the receipts view, and
    `allocated` uses generation allocated from plant totals wherever generator output is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | str,
        warehouse: Warehouse | str | None = None,
        *,
        period: Period = Period("raw"),
        state_prices: bool = False,
        rolling_prices: bool = False,
        allocated: bool = False,
    ):
        self.spark, self.period = spark, period
        self.state_prices = state_prices
        self.rolling_prices = rolling_prices
        self.allocated = allocated
        self.warehouse = Warehouse.of(spark, warehouse)
        self.source = WarehouseBackedSource(Source.of(source), self.warehouse)

    def _run(self, table_job: Job, **options) -> DataFrame:
        return table_job(self.spark, self.source, **options)

    def _with_names(self, df: DataFrame) -> DataFrame:
        """Add the plant's name, state and operator to rows with a `report_date` or a `report_year`."""
        operators = self._run(plant_operators)
        if "report_date" in df.columns:
            df = join_annual(df, operators, ["plant_id"]).drop("report_year")
        else:
            df = attach(df, operators, PLANT_YEAR)
        return attach(
            df,
            self._run(harvest_plants).select("plant_id", "plant_name", "state"),
            ["plant_id"],
        )

    def _with_filers(self, df: DataFrame) -> DataFrame:
        return attach(
            self.period.clip(df),
            self._run(build_filer_dimension).drop("name_source"),
            ["filer_id"],
        )

    def _with_units(self, df: DataFrame, equipment_keys: list[str]) -> DataFrame:
        units = (
            self._run(infer_units)
            .select(*equipment_keys, "report_year", "unit_id")
            .distinct()
        )
        return join_annual(df, units, equipment_keys).drop("report_year")

    def _totals(self, facts: DataFrame, keys: list[str], *measures: str) -> DataFrame:
        """Resample facts to the period's frequency with `strict_sum`, recomputing heat content from the totals."""
        if self.period.frequency == "raw":
            return self.period.clip(facts)
        totals = self.period.resample(
            facts, keys, **{measure: strict_sum(measure) for measure in measures}
        )
        if "mmbtu_per_unit" in facts.columns:
            return totals.withColumn(
                "mmbtu_per_unit", try_divide("fuel_mmbtu", "fuel_units")
            )
        return totals

    def utilities(self) -> DataFrame:
        return self._run(harvest_utilities)

    def plants(self) -> DataFrame:
        plant_years = self._run(fill_authority_codes).join(
            self._run(plant_operators), PLANT_YEAR
        )
        return attach(
            self.period.clip(plant_years), self._run(harvest_plants), ["plant_id"]
        )

    def generators(self) -> DataFrame:
        return self.period.clip(self._run(generator_view))

    def boilers(self) -> DataFrame:
        return self._with_names(self.period.clip(self._run(load_boiler_controls)))

    def ownership(self) -> DataFrame:
        return self._with_names(self.period.clip(self._run(load_ownership)))

    def fuel_totals(self, nuclear: bool | None = None) -> DataFrame:
        """Return all totals with reactors combined (`nuclear=None`), nuclear by reactor (True) or the rest (False)."""
        totals = self._run(load_fuel_totals)
        keys = ["plant_id", "prime_mover", "energy_source"]
        if nuclear is not None:
            totals = totals.filter((col("energy_source") == NUCLEAR) == nuclear)
        keys += ["nuclear_unit_id"] if nuclear else []
        return self._with_names(
            self._totals(
                totals, keys, "fuel_units", "fuel_mmbtu", "elec_mmbtu", "net_mwh"
            )
        )

    def receipts(self) -> DataFrame:
        deliveries = self._run(load_fuel_receipts)
        if self.state_prices:
            deliveries = with_state_prices(self.spark, self.source, deliveries)
        imputed = fill_prices(deliveries, from_own_history=self.rolling_prices)
        is_raw = self.period.frequency == "raw"
        return self._with_names(
            self.period.clip(imputed)
            if is_raw
            else aggregate_fuel_costs(imputed, self.period)
        )

    def boiler_fuel(self) -> DataFrame:
        totals = self._totals(
            self._run(load_boiler_fuel), BOILER_FUEL_KEY, "fuel_units", "fuel_mmbtu"
        )
        return self._with_names(self._with_units(totals, BOILER))

    def generator_output(self) -> DataFrame:
        totals = self._totals(
            self._run(generation, allocated=self.allocated), GENERATOR, "net_mwh"
        )
        return self._with_names(self._with_units(totals, GENERATOR))

    def capacity_factors(self) -> DataFrame:
        return self._with_names(
            self._run(capacity_factors, period=self.period, allocated=self.allocated)
        )

    def heat_rates(self) -> DataFrame:
        return self._with_names(
            self._run(unit_heat_rates, period=self.period, allocated=self.allocated)
        )

    def marginal_costs(self) -> DataFrame:
        return self._with_names(
            self._run(
                generator_marginal_cost, period=self.period, allocated=self.allocated
            )
        )

    def cost_calendar(self) -> DataFrame:
        return self._run(
            generator_cost_calendar, period=self.period, allocated=self.allocated
        )

    def plant_parts(self) -> DataFrame:
        return self._with_names(self.period.clip(self._run(plant_parts_list)))

    def filed_plants(self) -> DataFrame:
        return self.period.clip(self._run(filing_plant_view))

    def filed_fuel(self) -> DataFrame:
        total_cols = named(
            fuel_mmbtu="fuel_quantity * mmbtu_per_unit",
            fuel_cost="fuel_quantity * cost_per_unit",
        )
        return self._with_filers(self._run(repair_fuel_units).select("*", *total_cols))

    def statements(self) -> DataFrame:
        return self._with_filers(self._run(attach_account_taxonomy))

    def linked_filings(self) -> DataFrame:
        """Join each large steam plant's filed measures to those of its linked registry plant part."""
        links = saved(self.spark, self.source, link_filings_to_plant_parts).select(
            "record_id", "part_id", "match_type"
        )
        # Few parts are linked to a record, so apply a Bloom filter before any shuffle.
        totals, parts = (
            probably_among(self._run(table), links, "part_id")
            for table in (part_totals, part_catalogue)
        )
        totals = totals.selectExpr(
            "part_id",
            *(f"{measure} AS part_{measure}" for measure in LINKED_PART_MEASURES),
        )
        parts = totals.join(
            parts.select("part_id", "plant_id", "part_level"), "part_id"
        )
        fuel = self._run(steam_fuel_shares).select(
            *FILED_PLANT_YEAR_KEY, "fuel_mmbtu", "fuel_cost", "primary_by_heat"
        )
        capex = self._run(capital_additions).select(
            *FILED_PLANT_YEAR_KEY, "addition_rolling"
        )
        ratios = named(
            heat_rate="try_divide(fuel_mmbtu, net_mwh)",
            cost_per_mmbtu="try_divide(fuel_cost, fuel_mmbtu)",
        )
        return (
            self.filed_plants()
            .filter("plant_class = 'steam'")
            .transform(attach, fuel, FILED_PLANT_YEAR_KEY)
            .transform(attach, capex, FILED_PLANT_YEAR_KEY)
            .transform(attach, links, ["record_id"])
            .transform(attach, parts, ["part_id"])
            .select("*", *ratios)
        )

    def fuel_mix(self) -> DataFrame:
        return self._with_filers(self._run(steam_fuel_shares))

    def capital_additions(self) -> DataFrame:
        return self._with_filers(self._run(capital_additions))

    def hydro_plants(self) -> DataFrame:
        return self._with_filers(
            self._run(load_hydro_plants).filter("schedule = 'hydro'")
        )

    def pumped_storage(self) -> DataFrame:
        return self._with_filers(
            self._run(load_hydro_plants).filter("schedule = 'pumped_storage'")
        )

    def purchases(self) -> DataFrame:
        return self._with_filers(self._run(load_purchased_power))

    def all_filed_plants(self) -> DataFrame:
        """Union steam, small, hydro and pumped-storage plants using the `filed_plants` schema."""
        hydro = self._run(load_hydro_plants).selectExpr(
            "*", "schedule AS plant_class", "double(NULL) AS opex_fuel"
        )
        steam_and_small = self.filed_plants()
        return stack(
            [
                steam_and_small,
                with_plant_ratios(self._with_filers(hydro)).select(
                    *steam_and_small.columns
                ),
            ]
        )

    def territories(self) -> DataFrame:
        return self.period.clip(self._run(compile_territories))

    def hourly_demand(self) -> DataFrame:
        return self.period.clip(self._run(load_hourly_demand))

    def respondent_demand(self) -> DataFrame:
        return self.period.clip(self._run(summarize_respondent_demand))

    def hourly_emissions(self) -> DataFrame:
        return self.period.clip(self._run(hourly_emissions))

    def emission_rates(self) -> DataFrame:
        # Build the hourly table first to prevent concurrent writes from two views.
        self._run(hourly_emissions)
        return self._with_names(
            self.period.clip(
                self._run(subplant_emission_rates, warehouse=self.warehouse)
            )
        )

    def table(self, name: str) -> DataFrame:
        """Return a warehouse table by name, filtered to the date range if it has a report date or year."""
        df = self._run(
            {table.name: table_job for table_job, table in STORED_TABLES.items()}[name]
        )
        return (
            self.period.clip(df)
            if {"report_date", "report_year"} & set(df.columns)
            else df
        )

    def view(self, name: str) -> DataFrame:
        if name not in ALL_VIEWS:
            raise ValueError(f"The views are {ALL_VIEWS}; there is none named {name!r}")
        return getattr(self, name)()

    def publish(
        self, views: tuple[str, ...] = ENTITY_VIEWS + OPERATIONS_VIEWS
    ) -> list[str]:
        """Register each view as a temporary SQL view named `report_<view>`, and return those names."""
        dfs = run_concurrently(
            self.spark, *(partial(self.view, name) for name in views)
        )
        for name, df in zip(views, dfs):
            df.createOrReplaceTempView(f"report_{name}")
        return [f"report_{name}" for name in views]

    def export_csv(self, view: str) -> str:
        """Write a view to the warehouse as CSV, and return the output directory."""
        return self.warehouse.export_csv(f"report_{view}_csv", self.view(view))


@job(
    """plant_id bigint, report_date date, prime_mover string, energy_source string, plant_name string, state string,
    utility_id bigint, utility_name string, fuel_units double, fuel_mmbtu double, net_mwh double,
    mmbtu_per_unit double""",
    key=["plant_id", "report_date", "prime_mover", "energy_source"],
)
def publish_reporting_views(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period("annual"),
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Register the entity and operations SQL views, and return the fuel totals."""
    Analysis(spark, source, warehouse, period=period).publish()
    return spark.sql("SELECT * FROM report_fuel_totals")


@job(
    """record_id string, filer_id bigint, filer_name string, report_year int, plant_name string, capacity_mw double,
    net_mwh double, opex_nonfuel double, fuel_mmbtu double, fuel_cost double, primary_by_heat string,
    addition_rolling double, heat_rate double, cost_per_mmbtu double, part_id string, match_type string,
    plant_id bigint, part_level string, part_capacity_mw double, part_net_mwh double, part_fuel_mmbtu double,
    part_fuel_cost double""",
    key=["record_id"],
)
def publish_analysis_views(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period("annual"),
    warehouse: Warehouse | str | None = None,
) -> DataFrame:
    """Register the filing, linkage, territory and demand SQL views, and return the linked filings."""
    Analysis(spark, source, warehouse, period=period).publish(ANALYSIS_VIEWS)
    return spark.sql("SELECT * FROM report_linked_filings")
