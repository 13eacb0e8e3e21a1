"""Associations between generators and their owners, boilers and monitored stacks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, get, when

from wattledger.functions.aggregates import has_multiple_values
from wattledger.functions.numbers import finite
from wattledger.functions.text import clean_id, code, active_flag_names, tidy, trimmed
from wattledger.jobs import Source, job
from wattledger.operators.dedupe import find_conflicting_duplicates, top_per_key
from wattledger.operators.graph import number_linked_groups
from wattledger.operators.joins import attach, semi_join
from wattledger.plans import BOILER, GENERATOR, GENERATOR_YEAR, STACK
from wattledger.scratch import materialize

# Before this year, ownership is reported as a percentage.
FIRST_YEAR_OF_FRACTIONS = 2012
CONTROL_EQUIPMENT = ("baghouse", "scrubber", "sorbent")


def read_link_sheet(spark: SparkSession, source: Source, sheet: str) -> DataFrame:
    """Read the `owner`, `boiler` or `crosswalk` sheet and normalize its equipment IDs."""
    df = source.read(spark, "generator_links").filter(col("sheet") == sheet)
    return df.withColumns(
        {
            column: clean_id(column)
            for column in ("generator_id", "boiler_id", "stack_id")
        }
    )


@job(
    """plant_id bigint, generator_id string, report_year int, owner_id bigint, owner_name string,
    fraction_owned double, operator_id bigint""",
    key=[*GENERATOR_YEAR, "owner_id"],
)
def load_ownership(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ownership fraction for each owner and generator-year.

    `operator_id` is set to null when the ownership rows disagree on it. It is also nulled when a sole
    owner is listed as the operator, since the sheet only covers generators with third-party owners.
    """
    key = [*GENERATOR_YEAR, "owner_id"]
    owners = top_per_key(
        read_link_sheet(spark, source, "owner").dropna(subset=key), key, desc("row_id")
    )
    fraction = finite("owned_share") / expr(
        f"IF(report_year < {FIRST_YEAR_OF_FRACTIONS}, 100, 1)"
    )
    window = Window.partitionBy(*GENERATOR_YEAR)
    has_operator_conflict = F.min("utility_id").over(window) != F.max(
        "utility_id"
    ).over(window)
    is_sole_owner = expr("utility_id = owner_id") & (fraction == 1)
    operator_id = when(has_operator_conflict | is_sole_owner, None).otherwise(
        col("utility_id")
    )
    return owners.withColumns(
        {
            "owner_name": trimmed("owner_name"),
            "fraction_owned": fraction,
            "operator_id": operator_id,
        }
    )


@job(
    "plant_id bigint, boiler_id string, report_year int, control_1 string, control_2 string, control_3 string",
    key=[*BOILER, "report_year"],
)
def load_boiler_controls(spark: SparkSession, source: Source) -> DataFrame:
    """Return emission controls per boiler-year, filling missing values from the yes/no equipment flags."""
    key = [*BOILER, "report_year"]
    boilers = top_per_key(
        read_link_sheet(spark, source, "boiler").dropna(subset=key), key, desc("row_id")
    )
    installed_controls = active_flag_names(
        {name: code(f"has_{name}") == "Y" for name in CONTROL_EQUIPMENT}
    )
    return boilers.withColumn("fitted", installed_controls).withColumns(
        {
            "control_1": coalesce(tidy("control_1"), get("fitted", 0)),
            "control_2": coalesce(tidy("control_2"), get("fitted", 1)),
            "control_3": get("fitted", 2),
        }
    )


def _build_ambiguous_stack_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    crosswalk = read_link_sheet(spark, source, "crosswalk").dropna(subset=STACK)
    return {
        "ambiguous_stacks": find_conflicting_duplicates(crosswalk, STACK, ["plant_id"])
    }


@job(
    "monitor_plant_id bigint, stack_id string, plant_id bigint, generator_id string, is_ambiguous boolean",
    key=[*STACK, *GENERATOR],
    also_stores=_build_ambiguous_stack_report,
)
def build_stack_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map monitored stacks to registered generators, flagging stacks that map to multiple plants."""
    crosswalk = read_link_sheet(spark, source, "crosswalk").select(*STACK, *GENERATOR)
    registered = source.read(spark, "generator_filings").withColumn(
        "generator_id", clean_id("generator_id")
    )
    ambiguity_flags = crosswalk.groupBy(*STACK).agg(
        has_multiple_values("plant_id").alias("is_ambiguous")
    )
    return attach(
        semi_join(crosswalk.dropna().distinct(), registered, GENERATOR),
        ambiguity_flags,
        STACK,
    )


@job(
    "plant_id bigint, stack_id string, generator_id string, subplant_id bigint",
    key=["plant_id", "stack_id", "generator_id"],
)
def subplant_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a subplant ID to each connected component of reporting stacks and their generators.

    A subplant is the smallest group for which emissions and output are comparable.
    """
    raw_stacks = source.read(spark, "stack_hours").select(*STACK).distinct()
    reporting_stacks = raw_stacks.withColumn("stack_id", clean_id("stack_id"))
    links = semi_join(
        build_stack_crosswalk(spark, source), reporting_stacks, STACK
    ).select(*GENERATOR, "stack_id")
    links = materialize(links.distinct(), "stack_links")
    components = number_linked_groups(
        links, ["plant_id"], "generator_id", "stack_id", "group_no"
    )
    return attach(links, components, GENERATOR).withColumn(
        "subplant_id", col("group_no") - 1
    )
