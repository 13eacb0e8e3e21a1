"""Map generators to plant parts and resolve equivalent parts to a canonical ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, first, get, lit

from wattledger.functions import named
from wattledger.functions.aggregates import set_signature, unanimous_value
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.dedupe import priority_order
from wattledger.operators.gathering import KeyPartitioner
from wattledger.plans import GENERATOR_YEAR, PLANT_YEAR
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.units import assign_unit_ids

# Part key expression for each level, in descending priority for choosing the canonical part.
PART_LEVELS = {
    "plant": "'all'",
    "unit": "string(unit_id)",
    "prime_mover": "prime_mover",
    "technology": "technology",
    "primary_fuel": "energy_source_1",
    "account": "account",
    "operating_year": "string(year(operating_date))",
    "generator": "generator_id",
}
PART_KEY_COLUMNS = [*PLANT_YEAR, "operating_status", "part_level", "part_key"]
STATUSES = ["existing", "proposed", "retired"]


@step
def classified_generators(spark: SparkSession, source: Source) -> DataFrame:
    """Add the unit ID and `operating_status` to each generator-year; the retirement year counts as operating."""
    units = assign_unit_ids(spark, source).drop("method")
    status = "IF(status = 'existing' OR year(retirement_date) = report_year, 'operating', coalesce(status, 'unknown'))"
    return (
        load_generators(spark, source)
        .join(units, GENERATOR_YEAR)
        .withColumn("operating_status", expr(status))
    )


def explode_to_parts(generators: DataFrame) -> DataFrame:
    """Explode each classified generator into one row per part it belongs to, without a shuffle."""
    stack_args = ", ".join(
        f"'{level}', {key_expr}" for level, key_expr in PART_LEVELS.items()
    )
    members = generators.selectExpr(
        "*", f"stack({len(PART_LEVELS)}, {stack_args}) AS (part_level, part_key)"
    )
    return members.filter("part_key IS NOT NULL").withColumn(
        "part_id", concat_ws("|", *PART_KEY_COLUMNS)
    )


@job(
    """part_id string, generator_id string, plant_id bigint, report_year int, operating_status string,
    part_level string, part_key string""",
    key=["part_id", "generator_id"],
)
def plant_part_members(spark: SparkSession, source: Source) -> DataFrame:
    """Map plant parts at all eight levels to their member generators."""
    return explode_to_parts(classified_generators(spark, source))


@step
def described_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each part's key columns, aggregated generator attributes and canonical part ID."""
    generators = saved(spark, source, classified_generators)
    partitioner = KeyPartitioner(generators, "plant_id", growth=len(PART_LEVELS))
    parts = (
        explode_to_parts(partitioner.gather(generators))
        .groupBy(*PART_KEY_COLUMNS, "part_id")
        .agg(
            *named(
                generators="count(*)",
                members=set_signature("generator_id"),
                fuel_type=unanimous_value("fuel_type"),
                prime_mover=unanimous_value("prime_mover"),
                status=get(
                    lit(STATUSES),
                    (F.min(priority_order("status", STATUSES)) - 1).cast("int"),
                ),
                construction_year="min(year(operating_date))",
                installation_year="max(year(operating_date))",
            )
        )
    )
    # Parts with the same members are at different levels, so each window partition has at most eight rows.
    window = Window.partitionBy(*PLANT_YEAR, "members").orderBy(
        priority_order("part_level", list(PART_LEVELS))
    )
    resolved_parts = parts.withColumn(
        "canonical_part_id", first("part_id").over(window)
    )
    return resolved_parts.withColumn(
        "is_canonical", expr("part_id = canonical_part_id")
    ).drop("members")


@job(
    """part_id string, plant_id bigint, report_year int, operating_status string, part_level string,
    generators bigint, canonical_part_id string, is_canonical boolean, fuel_type string, prime_mover string,
    status string, construction_year int, installation_year int""",
    key=["part_id"],
)
def canonical_plant_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Map each part to the canonical part with the same generators, including the attributes they all share."""
    return described_parts(spark, source)


def match_granularity(records: DataFrame, members: DataFrame, level: str) -> DataFrame:
    """Expand each record to one row per `component_id`: a part at `level` sharing a generator with its `part_id`."""
    components = members.filter(col("part_level") == level).selectExpr(
        *GENERATOR_YEAR, "part_id AS component_id"
    )
    overlaps = (
        members.join(components, GENERATOR_YEAR)
        .select("part_id", "component_id")
        .distinct()
    )
    return records.join(overlaps, "part_id")
