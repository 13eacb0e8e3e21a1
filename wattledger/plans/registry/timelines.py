"""Plant attributes at yearly, quarterly and monthly granularity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.functions.dates import dashed_date
from wattledger.functions.text import clean_id, code
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.harvesting import (
    HarvestSpec,
    compute_conflict_rates,
    harvest_from_specs,
)
from wattledger.operators.joins import crosswalk_ids, stack
from wattledger.operators.reducing import Rule
from wattledger.plans import STACK
from wattledger.plans.registry.links import read_link_sheet
from wattledger.schema import TableSpec

# Maximum fraction of a period's plants with conflicting values. Names vary the most in spelling.
CONFLICT_TOLERANCES = {"plant_name": 0.25, "state": 0.05, "utility_id": 0.05}


def define_plant_timelines(
    rules: Mapping[str, Rule] | None = None,
    tolerances: Mapping[str, float] | None = None,
) -> dict[str, HarvestSpec]:
    """Return the harvest specs for the yearly, quarterly and monthly plant tables, keyed by period."""
    return {
        period: HarvestSpec(
            TableSpec(
                f"plants_by_{period}",
                f"plant_id bigint, report_{period} date, plant_name string, state string, utility_id bigint",
                key=["plant_id", f"report_{period}"],
            ),
            rules or {},
            CONFLICT_TOLERANCES | dict(tolerances or {}),
        )
        for period in ("year", "quarter", "month")
    }


def _read_monitor_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Read deduplicated hourly monitor readings, mapping each to its registry plant and report date."""
    readings = (
        source.read(spark, "stack_hours")
        .select("row_id", *STACK, "op_date", "facility_name", "state")
        .distinct()
    )
    cleaned = readings.withColumn("stack_id", clean_id("stack_id")).dropna(subset=STACK)
    mapped = crosswalk_ids(
        cleaned,
        read_link_sheet(spark, source, "crosswalk"),
        STACK,
        "plant_id",
        "monitor_plant_id",
    )
    return mapped.select(
        "plant_id",
        "state",
        *named(report_day=dashed_date("op_date"), plant_name="facility_name"),
    )


@step
def plants_by_period(
    spark: SparkSession, source: Source, *, rules: Mapping[str, Rule] | None = None
) -> DataFrame:
    """Build and union the tables specified by `define_plant_timelines`, including each row's `errors`."""
    inputs = {
        name: source.read(spark, name) for name in ("plant_filings", "fuel_receipts")
    }
    inputs["stack_hours"] = _read_monitor_reports(spark, source)
    specs = define_plant_timelines(rules)
    normalized_inputs = {
        name: reports.withColumn("state", code("state"))
        for name, reports in inputs.items()
    }
    return stack(
        df.withColumnRenamed(f"report_{period}", "period_start").withColumn(
            "period", lit(period)
        )
        for period, df in zip(
            specs, harvest_from_specs(normalized_inputs, list(specs.values()))
        )
    )


def _build_conflict_report(
    spark: SparkSession,
    source: Source,
    _: DataFrame,
    rules: Mapping[str, Rule] | None = None,
    tolerances: Mapping[str, float] | None = None,
) -> dict[str, DataFrame]:
    plants = saved(spark, source, plants_by_period, rules=rules)
    conflict_rates = (
        compute_conflict_rates(plants.filter(col("period") == period), spec).withColumn(
            "period", lit(period)
        )
        for period, spec in define_plant_timelines(rules, tolerances).items()
    )
    return {"plant_period_conflicts": stack(conflict_rates)}


@job(
    """period string, plant_id bigint, period_start date, reports bigint, sources bigint, plant_name string,
    state string, utility_id bigint, conflicts bigint""",
    key=["period", "plant_id", "period_start"],
    also_stores=_build_conflict_report,
)
def harvest_across_periods(
    spark: SparkSession,
    source: Source,
    *,
    rules: Mapping[str, Rule] | None = None,
    tolerances: Mapping[str, float] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve each plant's name, state and operator by vote for every year, quarter and month with reports.

    Annual filings contribute only to yearly records; monthly fuel receipts and daily readings contribute
    to all three granularities. `rules` and `tolerances` override the per-field defaults. With `strict`,
    the job fails if any conflict rate exceeds its tolerance.
    """
    plants = saved(spark, source, plants_by_period, rules=rules)
    if strict:
        (conflict_rates,) = _build_conflict_report(
            spark, source, plants, rules, tolerances
        ).values()
        require_empty(
            conflict_rates.filter("NOT is_tolerated"),
            "Reports on plants conflict too often",
        )
    return plants.withColumn("conflicts", size("errors"))
