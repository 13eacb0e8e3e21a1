"""Load and clean annual plant filings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    desc,
    explode,
    expr,
    lit,
)

from wattledger.functions.aggregates import only_value
from wattledger.functions.numbers import finite
from wattledger.functions.text import (
    UNKNOWN,
    assemble_phone,
    code,
    parse_flag,
    postal_code,
    trimmed,
)
from wattledger.jobs import Source, job, step
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.filling import coalesce_with_source, nearest_non_null
from wattledger.operators.joins import attach
from wattledger.operators.rules import (
    apply_fixes,
    compound_key,
    decode_code_list,
    split_codes,
    count_unmapped_values,
)
from wattledger.operators.voting import MAJORITY_THRESHOLD
from wattledger.plans import PLANT_YEAR
from wattledger.scratch import materialize


@step
def plant_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the plant filing columns that do not require a rule table lookup."""
    return (
        source.read(spark, "plant_filings")
        .filter("plant_id IS NOT NULL")
        .withColumns(
            {
                **{
                    name: trimmed(name)
                    for name in ("plant_name", "utility_name", "city", "authority_name")
                },
                "state": code("state"),
                "authority_code": code("authority_code"),
                "zip_code": postal_code("zip_code"),
                "latitude": finite("latitude"),
                "longitude": finite("longitude"),
                "phone": assemble_phone("phone_area", "phone_mid", "phone_last"),
                "has_storage": parse_flag("has_storage"),
            }
        )
    )


def _fix_authority_codes(plants: DataFrame, rules: DataFrame) -> DataFrame:
    return apply_fixes(
        plants,
        rules,
        "authority_fix",
        compound_key("state", "authority_code"),
        "authority_code",
    )


def _build_unknown_region_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    raw_regions = plant_reports(spark, source).select(
        explode(split_codes("region_codes")).alias("spelling")
    )
    return {
        "unknown_region_spellings": count_unmapped_values(
            raw_regions, source.rules(spark), {"region": ["spelling"]}
        )
    }


@job(
    """row_id bigint, plant_id bigint, report_year int, plant_name string, utility_id bigint, utility_name string,
    city string, state string, zip_code string, latitude double, longitude double, phone string,
    has_storage boolean, regions string, authority_code string, authority_name string""",
    key=["row_id"],
    also_stores=_build_unknown_region_report,
)
def load_plants(spark: SparkSession, source: Source) -> DataFrame:
    """Clean annual plant filings. Duplicate plant-years are kept because each counts as a vote downstream."""
    rules = source.rules(spark)
    plants = decode_code_list(
        plant_reports(spark, source), rules, "region", "region_codes", "regions"
    )
    plants = plants.withColumn(
        "regions", coalesce(array_join("regions", "_"), lit(UNKNOWN))
    )
    return _fix_authority_codes(plants, rules)


@job(
    "plant_id bigint, report_year int, authority_code string, fill_rule string",
    key=PLANT_YEAR,
)
def fill_authority_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing balancing authority codes, recording the method in `fill_rule`.

    If the authority name maps to exactly one code, that code is used. Otherwise the code is backfilled
    from a later year, but only if the plant's history suggests that it did not change: it must have
    a clear majority in that history or match the first two years that have a code.
    """
    reports = _fix_authority_codes(plant_reports(spark, source), source.rules(spark))
    latest = top_per_key(reports, PLANT_YEAR, desc("row_id"))
    plant_years = materialize(
        latest.select(*PLANT_YEAR, "authority_code", "authority_name"), "plant_years"
    )
    by_name = plant_years.dropna(subset=["authority_name"]).groupBy("authority_name")
    with_name_codes = attach(
        plant_years,
        by_name.agg(only_value("authority_code").alias("named")),
        ["authority_name"],
    )

    known_code = coalesce("authority_code", "named")
    plant_window = Window.partitionBy("plant_id").orderBy("report_year")
    plant_window = plant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_history = with_name_codes.withColumns(
        {
            "later": nearest_non_null(known_code, ["plant_id"], "report_year", "later"),
            "codes": collect_list(known_code).over(plant_window),
        }
    )
    share_sql = (
        "try_divide(size(codes) - size(array_remove(codes, later)), size(codes))"
    )
    fill_rules = {
        "reported": "authority_code",
        "name": "named",
        "dominant": expr(f"IF({share_sql} > {MAJORITY_THRESHOLD}, later, NULL)"),
        "held": expr(
            "IF(get(codes, 0) = later AND get(codes, 1) = later, later, NULL)"
        ),
    }
    return coalesce_with_source(with_history, "authority_code", "fill_rule", fill_rules)
