"""Canonical plant, utility and generator records, resolved by voting across all source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, coalesce, col

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.functions.aggregates import only_value
from wattledger.functions.text import clean_id, code, trimmed
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.cleaning import conform_schema
from wattledger.operators.dedupe import union_distinct
from wattledger.operators.harvesting import harvest_table
from wattledger.operators.joins import stack, upsert
from wattledger.operators.reducing import Rule
from wattledger.operators.rules import decode
from wattledger.operators.voting import (
    SUPERMAJORITY,
    UNIQUE,
    UNTIED_MODE,
    majority,
    most_frequent,
    compute_resolution_rates,
    value_consistency,
    aggregate_votes,
    total_votes,
    top_vote_share,
)
from wattledger.plans import (
    BOILER,
    GENERATOR,
    PLACEHOLDER_UTILITY_IDS,
    PLANT_YEAR,
    STATE_REMAINDER_PLANT_ID,
)
from wattledger.plans.registry.generators import load_generators
from wattledger.plans.registry.plants import plant_reports

PLANT_ATTRIBUTES = ("plant_name", "state", "city", "zip_code", "latitude", "longitude")
GENERATOR_ATTRIBUTES = ("operating_date", "duct_burners", "technology")
PLANT_FIELD_RULES = {
    "utility_id": UNIQUE,
    "plant_name": UNTIED_MODE,
    "state": SUPERMAJORITY,
}
MIN_RESOLVED_FRACTION = 0.9
# Raw tables that can contain duplicate rows due to redelivery.
REDELIVERED_TABLES = ("generator_filings", "generator_links", "monthly_sheets")


def _read_deduplicated(
    spark: SparkSession, source: Source, table_name: str, *columns: str
) -> DataFrame:
    """Read the requested columns that exist in a raw table, deduplicating redelivered rows."""
    df = source.read(spark, table_name)
    df = df.select("row_id", *(column for column in columns if column in df.columns))
    return (df.distinct() if table_name in REDELIVERED_TABLES else df).drop("row_id")


def _read_plant_records(
    spark: SparkSession, source: Source, table_name: str, *columns: str
) -> DataFrame:
    df = _read_deduplicated(
        spark, source, table_name, "plant_id", "plant_name", "state", *columns
    )
    return df.withColumns({"plant_name": trimmed("plant_name"), "state": code("state")})


@step
def plant_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each plant's attributes by vote, with the vote counts in `<attribute>_votes`."""
    rounded_coords = {
        f"{axis}_rounded": bround(axis, 1) for axis in ("latitude", "longitude")
    }
    reports = stack(
        [
            plant_reports(spark, source)
            .select("plant_id", *PLANT_ATTRIBUTES)
            .withColumns(rounded_coords),
            *(
                _read_plant_records(spark, source, table_name)
                for table_name in (
                    "generator_filings",
                    "monthly_sheets",
                    "fuel_receipts",
                )
            ),
        ]
    )
    return aggregate_votes(
        reports.filter(col("plant_id") != STATE_REMAINDER_PLANT_ID),
        ["plant_id"],
        [*PLANT_ATTRIBUTES, *rounded_coords],
        plant_name=most_frequent("plant_name"),
        **{name: majority(name) for name in ("state", "city", "zip_code")},
        **{
            axis: coalesce(majority(axis), majority(f"{axis}_rounded"))
            for axis in ("latitude", "longitude")
        },
        **{f"{name}_votes": total_votes(name) for name in PLANT_ATTRIBUTES},
    )


@job(
    "attribute string, entities bigint, with_votes bigint, resolved bigint, resolved_share double",
    key=["attribute"],
)
def plant_attribute_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how often each plant attribute was reported consistently enough to be resolved."""
    return compute_resolution_rates(plant_votes(spark, source), PLANT_ATTRIBUTES)


@job(
    "plant_id bigint, plant_name string, state string, city string, zip_code string, latitude double, longitude double",
    key=["plant_id"],
    also_stores=lambda spark, source, _: {
        "plant_attribute_resolution": plant_attribute_resolution(spark, source)
    },
)
def harvest_plants(
    spark: SparkSession,
    source: Source,
    *,
    supplement: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Consolidate all reports into one record per plant.

    The most frequent name is used; other attributes require a clear majority. Coordinates without one
    fall back to a vote on values rounded to one decimal place. `supplement` is upserted into the result:
    its non-null values override the vote, and new plants are inserted. With `strict`, the job fails if
    any attribute's resolution rate is below 90%.
    """
    if strict:
        resolution_rates = compute_resolution_rates(
            saved(spark, source, plant_votes), PLANT_ATTRIBUTES
        )
        below_threshold = resolution_rates.filter(
            col("resolved_share") < MIN_RESOLVED_FRACTION
        )
        require_empty(below_threshold, "Plant reports are too inconsistent")
    plants = plant_votes(spark, source)
    if supplement is None:
        return plants
    return upsert(
        plants, conform_schema(supplement, harvest_plants.table), ["plant_id"]
    )


@job(
    "plant_id bigint, attribute string, value string, votes bigint, share double, is_consistent boolean",
    key=["plant_id", "attribute", "value"],
)
def disputed_plant_values(spark: SparkSession, source: Source) -> DataFrame:
    """List conflicting address values in each plant's own filings, with their vote counts."""
    unpivoted = plant_reports(spark, source).unpivot(
        "plant_id", ["state", "city", "zip_code"], "attribute", "value"
    )
    return value_consistency(unpivoted, ["plant_id", "attribute"], "value").filter(
        "share < 1"
    )


@job(
    "utility_id bigint, utility_name string, votes bigint, name_share double, first_year int, last_year int",
    key=["utility_id"],
)
def harvest_utilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return every utility that appears as an operator, owner or filer, with its most frequent name."""
    columns = ["utility_id", "utility_name", "report_year"]
    owners = _read_deduplicated(
        spark,
        source,
        "generator_links",
        "owner_id",
        "owner_name",
        "report_year",
        "sheet",
    )
    table_names = ("plant_filings", "generator_filings", "utility_surveys")
    reports = stack(
        [
            owners.filter("sheet = 'owner'").drop("sheet").toDF(*columns),
            *(
                _read_deduplicated(spark, source, table_name, *columns)
                for table_name in table_names
            ),
        ]
    )
    return aggregate_votes(
        reports.filter(~col("utility_id").isin(*PLACEHOLDER_UTILITY_IDS)).withColumn(
            "name", trimmed("utility_name")
        ),
        ["utility_id"],
        ["name", "report_year"],
        utility_name=most_frequent("name"),
        votes=total_votes("name"),
        name_share=top_vote_share("name"),
        first_year="min(report_year)",
        last_year="max(report_year)",
    )


@step
def generator_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each generator's static attributes, counting one vote per report year.

    Generators referenced only in other tables are included with no votes.
    """
    references = (
        source.read(spark, table_name).select(
            "plant_id", clean_id("generator_id").alias("generator_id")
        )
        for table_name in ("generator_links", "monthly_sheets")
    )
    reports = load_generators(spark, source).selectExpr(
        *GENERATOR, *GENERATOR_ATTRIBUTES, "true AS is_reported"
    )
    return aggregate_votes(
        stack([reports, union_distinct(references, GENERATOR)]),
        GENERATOR,
        [*GENERATOR_ATTRIBUTES, "is_reported"],
        operating_date=majority("operating_date"),
        duct_burners=majority("duct_burners"),
        technology=only_value("technology"),
        years_reported=total_votes("is_reported"),
        **{f"{name}_votes": total_votes(name) for name in GENERATOR_ATTRIBUTES},
    )


def _build_generator_resolution_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    return {
        "generator_attribute_resolution": compute_resolution_rates(
            generator_votes(spark, source), GENERATOR_ATTRIBUTES
        )
    }


@job(
    """plant_id bigint, generator_id string, operating_date date, duct_burners boolean, technology string,
    years_reported bigint""",
    key=GENERATOR,
    also_stores=_build_generator_resolution_report,
)
def harvest_generators(spark: SparkSession, source: Source) -> DataFrame:
    """Return every generator referenced in any table, with its static attributes."""
    return generator_votes(spark, source)


@job(
    "plant_id bigint, boiler_id string, prime_mover string, first_year int, last_year int",
    key=BOILER,
)
def harvest_boilers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every boiler in any sheet, regardless of fuel, with its prime mover resolved by majority vote.

    Boilers that appear only in the undated crosswalk have a null `first_year` and `last_year`.
    """
    references = stack(
        [
            source.read(spark, "monthly_sheets").select(
                *BOILER, "report_year", "prime_mover"
            ),
            source.read(spark, "generator_links").select(*BOILER, "report_year"),
        ]
    )
    boilers = references.withColumn("boiler_id", clean_id("boiler_id")).dropna(
        subset=BOILER
    )
    decoded = decode(
        boilers,
        source.rules(spark),
        "prime_mover",
        code("prime_mover"),
        prime_mover="clean_value",
    )
    return aggregate_votes(
        decoded.distinct(),
        BOILER,
        ["prime_mover", "report_year"],
        prime_mover=majority("prime_mover"),
        first_year="min(report_year)",
        last_year="max(report_year)",
    )


def _build_failure_rate_report(
    _spark: SparkSession, _source: Source, fields: DataFrame
) -> dict[str, DataFrame]:
    failure_rates = fields.groupBy("field_name").agg(
        *named(groups="count(*)", failed_share="count(error) / count(*)")
    )
    return {"plant_field_failures": failure_rates}


@job(
    """plant_id bigint, report_year int, field_name string, resolved_value string, reports bigint, error string,
    conflict string""",
    key=[*PLANT_YEAR, "field_name"],
    also_stores=_build_failure_rate_report,
)
def harvest_with_conflicts(
    spark: SparkSession,
    source: Source,
    *,
    rules: Mapping[str, Rule] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve the operator, name and state per plant-year, listing values by source for unresolved conflicts.

    `rules` overrides or adds per-field rules. With `strict`, any conflict fails the job.
    """
    rules = PLANT_FIELD_RULES | dict(rules or {})
    other_fields = [field for field in rules if field not in ("plant_name", "state")]
    tables = {
        table_name: _read_plant_records(
            spark, source, table_name, "report_year", *other_fields
        )
        for table_name in (
            "plant_filings",
            "generator_filings",
            "monthly_sheets",
            "fuel_receipts",
        )
    }
    fields = harvest_table(tables, PLANT_YEAR, rules)
    if strict:
        require_empty(fields.filter("error IS NOT NULL"), "Reports on a plant conflict")
    return fields
