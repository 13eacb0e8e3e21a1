"""Load and clean generator filings from the annual, early and monthly releases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, desc, expr, lower, when

from wattledger.errors import require_empty
from wattledger.functions.dates import plausible_month_start
from wattledger.functions.numbers import number, null_non_positive
from wattledger.functions.text import clean_id, code, parse_flag, trimmed
from wattledger.jobs import Source, job, saved
from wattledger.operators.dedupe import priority_order, top_per_key
from wattledger.operators.filling import fill_directional, fill_from_group
from wattledger.operators.rules import decode, count_unmapped_values
from wattledger.plans import GENERATOR, GENERATOR_YEAR

# Release types, ordered from most to least reliable.
DATA_MATURITY_LEVELS = ("final", "provisional", "monthly_update")
ENERGY_SOURCE_COLUMNS = ("energy_source_1", "energy_source_2", "energy_source_3")
RETIRED_CODE = "RE"


def clean_generator_reports(filings: DataFrame) -> DataFrame:
    """Add `data_maturity`, normalize the ID, status code and capacity, and drop rows with a null generator key."""
    source_file = lower("source_file")
    maturity = (
        when(source_file.contains("early_release"), "provisional")
        .when(source_file.startswith("monthly"), "monthly_update")
        .otherwise("final")
    )
    reports = filings.withColumns(
        {
            "generator_id": clean_id("generator_id"),
            "data_maturity": maturity,
            "status_code": coalesce(
                code("status_code"), when(col("sheet") == "retired", RETIRED_CODE)
            ),
            "capacity_mw": null_non_positive(number("capacity_mw")),
        }
    )
    return reports.dropna(subset=GENERATOR)


def get_report_priority_order() -> list[Column]:
    """Return the sort order for a generator-year's reports: most mature first, then most recent."""
    return [
        priority_order("data_maturity", DATA_MATURITY_LEVELS),
        desc("published_at"),
        desc("row_id"),
    ]


@job(
    "rule_set string, raw_value string, row_count bigint", key=["rule_set", "raw_value"]
)
def unknown_generator_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List the generator prime mover, energy source and status codes that have no mapping rule."""
    code_columns = {
        "prime_mover": [code("prime_mover")],
        "energy_source": [code(column) for column in ENERGY_SOURCE_COLUMNS],
        "status": ["status_code"],
    }
    return count_unmapped_values(
        clean_generator_reports(source.read(spark, "generator_filings")),
        source.rules(spark),
        code_columns,
    )


@job(
    """plant_id bigint, generator_id string, report_year int, data_maturity string, utility_id bigint,
    unit_code string, prime_mover string, account string, technology string, status string, capacity_mw double,
    energy_source_1 string, energy_source_2 string, energy_source_3 string, fuel_type string,
    operating_date date, retirement_date date, duct_burners boolean""",
    key=GENERATOR_YEAR,
    also_stores=lambda spark, source, _: {
        "unknown_generator_codes": unknown_generator_codes(spark, source)
    },
)
def load_generators(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Deduplicate to the most mature report per generator-year, then standardize and label its codes.

    Unmapped codes become null or, with `strict`, fail the job.
    """
    if strict:
        require_empty(
            unknown_generator_codes(spark, source),
            "Generators have codes that no rule covers",
        )
    rules = source.rules(spark)
    reports = clean_generator_reports(
        source.read(spark, "generator_filings")
    ).withColumns(
        {
            "unit_code": trimmed("unit_code"),
            "technology": trimmed("technology"),
            "operating_date": plausible_month_start(
                "operating_year", "operating_month"
            ),
            "retirement_date": plausible_month_start(
                "retirement_year", "retirement_month"
            ),
            "duct_burners": parse_flag("duct_burners"),
        }
    )
    return (
        top_per_key(reports, GENERATOR_YEAR, *get_report_priority_order())
        .transform(decode, rules, "status", "status_code", status="label")
        .transform(
            decode,
            rules,
            "prime_mover",
            code("prime_mover"),
            prime_mover="clean_value",
            account="label",
        )
        .transform(
            decode,
            rules,
            "energy_source",
            code("energy_source_1"),
            energy_source_1="clean_value",
            fuel_type="label",
        )
        .transform(
            decode,
            rules,
            "energy_source",
            code("energy_source_2"),
            energy_source_2="clean_value",
        )
        .transform(
            decode,
            rules,
            "energy_source",
            code("energy_source_3"),
            energy_source_3="clean_value",
        )
    )


@job(
    "plant_id bigint, generator_id string, report_year int, technology string, fill_rule string",
    key=GENERATOR_YEAR,
)
def fill_generator_technology(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing technology values per generator-year, recording the method in `fill_rule`.

    Technology is missing for all early years. If a design (prime mover and primary fuel) maps to exactly
    one technology, that value is used. Otherwise it is backfilled from the generator's next year with
    the same design.
    """
    design_key = ["prime_mover", "energy_source_1"]
    generators = saved(spark, source, load_generators).withColumnRenamed(
        "technology", "reported"
    )
    masked = generators.withColumn(
        "technology", when(concat(*design_key).isNotNull(), col("reported"))
    )
    filled = fill_from_group(masked, design_key, "technology")
    filled = filled.withColumn("technology", coalesce("reported", "technology"))
    backfilled = fill_directional(
        filled,
        [*GENERATOR, *design_key],
        "report_year",
        "technology",
        "fill_rule",
        forward=False,
    )
    fill_rule = expr(
        "IF(fill_rule = 'reported' AND reported IS NULL, 'design', fill_rule)"
    )
    return backfilled.withColumn("fill_rule", fill_rule)
