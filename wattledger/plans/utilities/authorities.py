"""Mapping of utilities to balancing authorities by state and year."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from wattledger.functions.text import UNKNOWN, code, null_sentinels
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.joins import attach, stack
from wattledger.operators.rules import rule_set
from wattledger.plans import PLACEHOLDER_UTILITY_IDS
from wattledger.scratch import materialize

AUTHORITY_LINK_KEY = ["authority_id", "utility_id", "state", "report_year"]
AUTHORITY_YEAR_KEY = ["authority_id", "report_year"]
# Before this year, authorities listed their members; from this year on, utilities report their authority's code.
FIRST_YEAR_OF_CODES = 2013


def _rows(spark: SparkSession, source: Source) -> DataFrame:
    return source.read(spark, "utility_surveys").withColumns(
        {
            **{
                column: null_sentinels(column, PLACEHOLDER_UTILITY_IDS)
                for column in ("utility_id", "authority_id")
            },
            **{column: code(column) for column in ("state", "authority_code")},
        }
    )


@step
def authority_years(spark: SparkSession, source: Source) -> DataFrame:
    """List authorities and their codes by year, backfilling missing codes from the nearest later year."""
    authorities = _rows(spark, source).filter(
        "sheet = 'authority' AND authority_id IS NOT NULL"
    )
    window = Window.partitionBy("authority_id").orderBy(desc("report_year"))
    later_years = window.rangeBetween(Window.unboundedPreceding, -1)
    next_code = F.min(
        expr("IF(authority_code IS NULL, NULL, struct(report_year, authority_code))")
    ).over(later_years)
    codes = authorities.select(*AUTHORITY_YEAR_KEY, "authority_code").distinct()
    return codes.withColumn(
        "authority_code", coalesce("authority_code", next_code["authority_code"])
    ).distinct()


@job(
    "authority_id bigint, utility_id bigint, state string, report_year int",
    key=AUTHORITY_LINK_KEY,
    also_stores=lambda spark, source, _: {
        "authorities": authority_years(spark, source)
    },
)
def build_authority_links(spark: SparkSession, source: Source) -> DataFrame:
    """Link utilities to balancing authorities for each state and year, across both reporting formats."""
    surveys = _rows(spark, source).filter("utility_id IS NOT NULL")
    legacy_surveys, coded_surveys = (
        surveys.filter(f"report_year {op} {FIRST_YEAR_OF_CODES}") for op in ("<", ">=")
    )
    keys = ["utility_id", "report_year"]

    members = (
        legacy_surveys.filter("sheet = 'authority'")
        .select(*keys, "authority_id")
        .distinct()
    )
    states = legacy_surveys.filter(
        "sheet IN ('sales', 'territory') AND state IS NOT NULL"
    ).select(*keys, "state")
    legacy_links = attach(members, states.distinct(), keys)

    sales = (
        coded_surveys.filter("sheet = 'sales'")
        .select(*keys, "state", "authority_code")
        .distinct()
    )
    coded_links = sales.join(
        authority_years(spark, source), ["authority_code", "report_year"]
    )
    return (
        stack([legacy_links, coded_links])
        .select(*AUTHORITY_LINK_KEY)
        .fillna({"state": UNKNOWN})
        .dropna()
        .distinct()
    )


def _reassign_authority_members(
    links: DataFrame, removed_ids: Collection[int]
) -> DataFrame:
    """Reassign the members of each removed authority to the parent authorities that list it as a member."""
    is_removed = col("authority_id").isin(list(removed_ids))
    parents = links.filter(
        col("utility_id").isin(list(removed_ids)) & expr("utility_id != authority_id")
    )
    parents = parents.selectExpr(
        "utility_id AS authority_id", "report_year", "authority_id AS parent_id"
    ).distinct()
    # A parent may also be removed, so move members up one level per pass, with at most one pass per removed authority.
    for _ in removed_ids:
        moved = (
            links.filter(is_removed)
            .join(parents, AUTHORITY_YEAR_KEY)
            .withColumn("authority_id", col("parent_id"))
        )
        grouped = stack([links.filter(~is_removed), moved]).groupBy(*AUTHORITY_LINK_KEY)
        links = materialize(
            grouped.agg(expr("min(struct(copied_from)).copied_from AS copied_from")),
            "authority_links",
        )
        if links.filter(is_removed).isEmpty():
            break
    return links.filter(~is_removed)


@job(
    "authority_id bigint, utility_id bigint, state string, report_year int, copied_from int",
    key=AUTHORITY_LINK_KEY,
)
def repair_authority_links(
    spark: SparkSession,
    source: Source,
    *,
    exclude_states: Collection[str] = (),
    remove_authorities: Collection[int] = (),
) -> DataFrame:
    """Replace an authority's membership in known bad years with a copy from a valid year.

    Links in `exclude_states` are not copied. `remove_authorities` lists IDs that are reported as authorities
    but are actually members of one; their own members are reassigned to that parent authority.
    """
    links = saved(spark, source, build_authority_links)
    repairs = rule_set(source.rules(spark), "authority_repair").selectExpr(
        "try_cast(split_part(raw_value, '|', 1) AS bigint) AS authority_id",
        "try_cast(split_part(raw_value, '|', 2) AS int) AS report_year",
        "try_cast(factor AS int) AS copied_from",
    )
    source_links = links.withColumnRenamed("report_year", "copied_from")
    copied_links = source_links.join(repairs.dropna(), ["authority_id", "copied_from"])
    unchanged = attach(
        links,
        copied_links.select(*AUTHORITY_YEAR_KEY).distinct(),
        AUTHORITY_YEAR_KEY,
        "left_anti",
    )
    repaired = stack(
        [unchanged, copied_links.filter(~col("state").isin(list(exclude_states)))]
    )
    return (
        _reassign_authority_members(repaired, remove_authorities)
        if remove_authorities
        else repaired
    )
