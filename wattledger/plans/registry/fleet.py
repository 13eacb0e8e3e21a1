"""Generators common to the registry, output reports, boiler links and stack monitors, for cross-source comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from wattledger.jobs import Source, job, saved
from wattledger.operators.dedupe import intersect_keys
from wattledger.operators.joins import semi_join
from wattledger.plans import GENERATOR, GENERATOR_YEAR
from wattledger.plans.operations.monthly import load_generator_output
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.links import build_stack_crosswalk
from wattledger.plans.registry.units import infer_units


@job(
    "plant_id bigint, generator_id string, report_year int, fuel_type string, capacity_mw double",
    key=GENERATOR_YEAR,
)
def shared_generators(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered generator-years that report output and are linked to a boiler and a monitored stack.

    Any non-null output counts, including zero. The stack crosswalk is undated and applies to all years.
    """
    registered = saved(spark, source, load_generators)
    reported_output = load_generator_output(spark, source).filter("net_mwh IS NOT NULL")
    dated_tables = [
        reported_output.withColumn("report_year", year("report_date")),
        infer_units(spark, source),
    ]
    matched = registered.join(
        intersect_keys(dated_tables, GENERATOR_YEAR), GENERATOR_YEAR
    )
    return semi_join(matched, build_stack_crosswalk(spark, source), GENERATOR)
