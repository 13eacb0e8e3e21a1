"""Generator performance metrics: capacity factors and heat rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from wattledger.functions.aggregates import sum_columns
from wattledger.functions.dates import year_start
from wattledger.functions.numbers import null_out_of_range
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.gathering import KeyPartitioner
from wattledger.operators.joins import join_annual, checked_join
from wattledger.operators.periods import Period, expand_timeseries
from wattledger.plans import BOILER, GENERATOR, GENERATOR_MONTH, GENERATOR_YEAR
from wattledger.plans.allocation.generators import allocate_to_generators
from wattledger.plans.operations.monthly import (
    BOILER_FUEL_KEY,
    load_boiler_fuel,
    load_generator_output,
)
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.units import infer_units

UNIT_MONTH_KEY = ["plant_id", "unit_id", "report_date"]
# Output can exceed nameplate capacity, but exceeding it by 50% is implausible.
CAPACITY_FACTOR_BOUNDS = (0.0, 1.5)


@step
def generation(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period(),
    allocated: bool = False
) -> DataFrame:
    """Return `net_mwh` by generator and period, either as reported or `allocated` from plant totals."""
    if allocated:
        return saved(spark, source, allocate_to_generators, period=period).select(
            *GENERATOR_MONTH, "net_mwh"
        )
    return period.totals(load_generator_output(spark, source), GENERATOR, "net_mwh")


@job(
    """plant_id bigint, generator_id string, report_date date, attribute_year int, status string, prime_mover string,
    capacity_mw double, net_mwh double, matched string""",
    key=GENERATOR_MONTH,
)
def generator_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each generator's annual attributes to a complete monthly calendar and join its reported output."""
    generators, output = saved_together(
        spark, source, load_generators, load_generator_output
    )
    annual_attributes = generators.selectExpr(
        *GENERATOR,
        "report_year AS attribute_year",
        "status",
        "prime_mover",
        "capacity_mw"
    )
    annual_attributes = KeyPartitioner(generators, "plant_id", growth=12).gather(
        annual_attributes
    )
    calendar = expand_timeseries(
        annual_attributes.withColumn("report_date", year_start("attribute_year")),
        GENERATOR,
    )
    return checked_join(
        calendar,
        output,
        GENERATOR_MONTH,
        "full",
        relation="1:1",
        sides=("calendar", "output"),
    )


@job(
    """plant_id bigint, generator_id string, report_date date, net_mwh double, capacity_mw double,
    capacity_factor double""",
    key=GENERATOR_MONTH,
)
def capacity_factors(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period(),
    allocated: bool = False
) -> DataFrame:
    """Compute each generator's ratio of actual to full-capacity output; implausible ratios are set to null."""
    output = generation(spark, source, period=period, allocated=allocated)
    with_capacity = join_annual(
        output,
        load_generators(spark, source).select(*GENERATOR_YEAR, "capacity_mw"),
        GENERATOR,
    )
    capacity_factor = try_divide("net_mwh", col("capacity_mw") * period.hours())
    return with_capacity.withColumn(
        "capacity_factor", null_out_of_range(capacity_factor, *CAPACITY_FACTOR_BOUNDS)
    )


@job(
    "plant_id bigint, unit_id bigint, report_date date, net_mwh double, fuel_mmbtu double, heat_rate double",
    key=UNIT_MONTH_KEY,
)
def unit_heat_rates(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = Period(),
    allocated: bool = False
) -> DataFrame:
    """Compute each unit's heat rate as boiler fuel consumption divided by generator output."""
    units = saved(spark, source, infer_units)

    def sum_by_unit(
        facts: DataFrame, equipment_key: list[str], measure: str
    ) -> DataFrame:
        unit_mapping = units.select(*equipment_key, "report_year", "unit_id").distinct()
        return (
            join_annual(facts, unit_mapping, equipment_key, "inner")
            .groupBy(*UNIT_MONTH_KEY)
            .agg(*sum_columns(measure))
        )

    output = sum_by_unit(
        generation(spark, source, period=period, allocated=allocated),
        GENERATOR,
        "net_mwh",
    )
    fuel = sum_by_unit(
        period.totals(load_boiler_fuel(spark, source), BOILER_FUEL_KEY, "fuel_mmbtu"),
        BOILER,
        "fuel_mmbtu",
    )
    return output.join(fuel, UNIT_MONTH_KEY).withColumn(
        "heat_rate", try_divide("fuel_mmbtu", "net_mwh")
    )
