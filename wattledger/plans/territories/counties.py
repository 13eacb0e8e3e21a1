"""Service territories represented as sets of counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_replace

from wattledger.functions import named
from wattledger.functions.numbers import finite
from wattledger.functions.text import code, folded
from wattledger.jobs import Source, job, saved, saved_together, step
from wattledger.operators.joins import (
    attach,
    classify_by_membership,
    cross_join_periods,
    nearest_period_join,
    stack,
)
from wattledger.operators.rules import apply_fixes, compound_key
from wattledger.plans.demand.hourly import respondent_days
from wattledger.plans.utilities.authorities import repair_authority_links
from wattledger.plans.utilities.sales import read_utility_sheet

ENTITY_TYPES = ("utility", "authority", "respondent")
ENTITY_YEAR_KEY = ["entity_type", "entity_id", "report_year"]
UTILITY_COUNTY_KEY = ["utility_id", "report_year", "county_fips"]


def geocode_counties(places: DataFrame, counties: DataFrame) -> DataFrame:
    """Look up `county_fips` and `county_name` by `state` and normalized `place`. Unmatched rows get nulls."""
    county_lookup = counties.groupBy("state", folded("county_name").alias("place")).agg(
        *named(
            county_fips="min(county_fips)",
            county_name="min_by(county_name, county_fips)",
        )
    )
    return attach(places, county_lookup, ["state", "place"])


@step
def listed_counties(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the utilities' county lists into one row per `place`, fix spellings and look up FIPS codes."""
    county_lists = read_utility_sheet(spark, source, "territory").filter(
        "utility_id IS NOT NULL"
    )
    exploded = county_lists.select(
        "utility_id",
        "report_year",
        *named(state=code("state"), place="explode(split(counties, ','))"),
    )
    places = exploded.withColumn(
        "place", regexp_replace(folded("place"), "^st ", "st. ")
    )
    corrected = apply_fixes(
        places,
        source.rules(spark),
        "county_name",
        compound_key("state", "place"),
        "place",
    )
    return geocode_counties(corrected, source.lookup(spark, "county_shapes"))


def _build_unmatched_county_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    unmatched = listed_counties(spark, source).filter(
        "county_fips IS NULL AND place != ''"
    )
    return {
        "unmatched_county_names": unmatched.groupBy("state", "place").agg(
            count("*").alias("row_count")
        )
    }


@job(
    "utility_id bigint, report_year int, county_fips string, state string, county_name string",
    key=UTILITY_COUNTY_KEY,
    also_stores=_build_unmatched_county_report,
)
def load_service_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the utilities' free-text county lists to FIPS codes. Unknown names are dropped, not fuzzy-matched."""
    matched = listed_counties(spark, source).filter("county_fips IS NOT NULL")
    return matched.select(*UTILITY_COUNTY_KEY, "state", "county_name").distinct()


@job(
    "utility_id bigint, report_year int, county_fips string, state string, source_year int",
    key=UTILITY_COUNTY_KEY,
)
def fill_territory_years(spark: SparkSession, source: Source) -> DataFrame:
    """Fill counties from the nearest year when an authority member reported none for a state and year."""
    territories, members = saved_together(
        spark, source, load_service_territory, repair_authority_links
    )
    return nearest_period_join(
        members, territories, ["utility_id", "state"], "report_year", "source_year"
    )


@job(
    "respondent_id bigint, report_year int, entity_code bigint, respondent_type string",
    key=["respondent_id", "report_year"],
)
def classify_respondents(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each demand respondent as an authority or a utility by its entity code, with a row for every year."""
    daily_demand = respondent_days(spark, source)
    surveys = source.read(spark, "utility_surveys")
    respondents = daily_demand.groupBy("respondent_id").agg(
        *named(
            entity_code="max_by(entity_code, row_id) FILTER (WHERE entity_code != 0)"
        )
    )
    ids_by_type = {
        "authority": surveys.select("authority_id"),
        "utility": surveys.select("utility_id"),
    }
    classified = classify_by_membership(
        respondents, "entity_code", ids_by_type, "respondent_type"
    )
    return cross_join_periods(classified, daily_demand, "report_year")


@step
def served_counties(
    spark: SparkSession, source: Source, *, limit_by_state: bool = True
) -> DataFrame:
    """Return the counties served by each utility and authority per year, as `ENTITY_YEAR_KEY` and `county_fips`."""
    utilities = saved(spark, source, fill_territory_years)
    keys = ["utility_id", "report_year", *(["state"] if limit_by_state else [])]
    authorities = (
        repair_authority_links(spark, source)
        .select("authority_id", *keys)
        .distinct()
        .join(utilities, keys)
    )

    def select_entity_counties(entity_type: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{entity_type}' AS entity_type",
            f"{entity_type}_id AS entity_id",
            "report_year",
            "county_fips",
        )

    return stack(
        [
            select_entity_counties("utility", utilities),
            select_entity_counties("authority", authorities).distinct(),
        ]
    )


def _with_county_attributes(
    spark: SparkSession, source: Source, df: DataFrame
) -> DataFrame:
    counties = source.lookup(spark, "county_shapes").withColumn(
        "area_km2", finite("area_km2")
    )
    return df.join(
        counties.select("county_fips", "state", "population", "area_km2"), "county_fips"
    )


@step
def respondent_counties(
    spark: SparkSession, source: Source, *, limit_by_state: bool = True
) -> DataFrame:
    """Map each demand respondent and year to the counties of its matching authority or utility."""
    respondents = classify_respondents(spark, source)
    entities = respondents.withColumnsRenamed(
        {"respondent_type": "entity_type", "entity_code": "entity_id"}
    )
    counties = served_counties(spark, source, limit_by_state=limit_by_state).join(
        entities, ENTITY_YEAR_KEY
    )
    return _with_county_attributes(
        spark, source, counties.select("respondent_id", "report_year", "county_fips")
    )


def _build_territory_tables(
    _spark: SparkSession, _source: Source, territories: DataFrame
) -> dict:
    table = compile_territories.table
    entity_type = col("entity_type")
    return {
        table.named(f"{name}_territories"): territories.filter(entity_type == name)
        for name in ENTITY_TYPES
    }


@job(
    """entity_type string, entity_id bigint, report_year int, county_fips string, state string, population bigint,
    area_km2 double""",
    key=[*ENTITY_YEAR_KEY, "county_fips"],
    also_stores=_build_territory_tables,
)
def compile_territories(
    spark: SparkSession, source: Source, *, limit_by_state: bool = True
) -> DataFrame:
    """List the counties that every utility, authority and demand respondent serves in each year.

    An authority inherits a member's counties only in the states where the two are linked, unless
    `limit_by_state` is false.
    """
    counties = _with_county_attributes(
        spark, source, served_counties(spark, source, limit_by_state=limit_by_state)
    )
    respondents = respondent_counties(spark, source, limit_by_state=limit_by_state)
    return stack(
        [
            counties,
            respondents.selectExpr(
                "*", "'respondent' AS entity_type", "respondent_id AS entity_id"
            ),
        ]
    )
