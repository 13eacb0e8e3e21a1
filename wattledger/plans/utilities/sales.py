"""Retail sales and a cross-source profile of each utility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, nullif, struct, zeroifnull

from wattledger.functions import named
from wattledger.functions.aggregates import concat_sorted_distinct, has_multiple_values
from wattledger.functions.numbers import is_close, number
from wattledger.functions.text import code, code_or_unknown, folded, parse_flag, trimmed
from wattledger.functions.units import DOLLARS, THOUSAND_DOLLARS, convert_units
from wattledger.jobs import Source, job
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import build_wide_profile
from wattledger.operators.reshape import unpivot_classes
from wattledger.plans import PLACEHOLDER_UTILITY_IDS
from wattledger.sources.raw import CUSTOMER_CLASSES, SALES_MEASURES

UTILITY_STATE_YEAR_KEY = ["utility_id", "state", "report_year"]


def read_utility_sheet(spark: SparkSession, source: Source, sheet: str) -> DataFrame:
    """Return the `sales`, `territory` or `authority` sheet."""
    return source.read(spark, "utility_surveys").filter(col("sheet") == sheet)


def compare_sales_totals(sales_df: DataFrame) -> DataFrame:
    """Check that the customer classes sum to the reported total for each measure of each wide-format sales row."""

    def build_comparison(measure: str):
        class_sum = sum(
            zeroifnull(number(f"{name}_{measure}")) for name in CUSTOMER_CLASSES
        )
        return struct(
            *named(
                measure=lit(measure),
                parts_sum=class_sum,
                expected=number(f"total_{measure}"),
            )
        )

    totals_df = sales_df.select(
        "row_id", inline(array(*map(build_comparison, SALES_MEASURES)))
    )
    return totals_df.withColumn("passed", is_close("parts_sum", "expected"))


def _build_total_mismatch_report(
    spark: SparkSession, source: Source, _: DataFrame
) -> dict[str, DataFrame]:
    return {
        "sales_total_mismatches": compare_sales_totals(
            read_utility_sheet(spark, source, "sales")
        ).filter("NOT passed")
    }


@job(
    """utility_id bigint, state string, report_year int, authority_code string, customer_class string,
    is_observed boolean, revenue_usd double, sales_mwh double, customers double""",
    key=[*UTILITY_STATE_YEAR_KEY, "authority_code", "customer_class"],
    also_stores=_build_total_mismatch_report,
)
def load_retail_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return annual sales, USD revenue and customers per non-placeholder utility, state, authority and customer class."""
    sales_df = read_utility_sheet(spark, source, "sales").filter(
        ~col("utility_id").isin(*PLACEHOLDER_UTILITY_IDS)
    )
    sales_df = sales_df.withColumns(
        {column: code_or_unknown(column) for column in ("state", "authority_code")}
    )
    deduplicated_df = top_per_key(
        sales_df, [*UTILITY_STATE_YEAR_KEY, "authority_code"], "row_id"
    )
    return unpivot_classes(
        deduplicated_df, "customer_class", CUSTOMER_CLASSES, SALES_MEASURES
    ).withColumns(
        {
            "is_observed": parse_flag("observed", yes=["O"], no=["I"]),
            "revenue_usd": convert_units(
                number("revenue_k"), THOUSAND_DOLLARS, DOLLARS
            ),
            "sales_mwh": number("mwh"),
            "customers": number("customers"),
        }
    )


@job(
    """utility_id bigint, report_year int, in_sales boolean, in_territory boolean, in_plants boolean,
    in_generators boolean, in_all boolean, plants bigint, states bigint, names string, names_conflict boolean""",
    key=["utility_id", "report_year"],
)
def utility_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report which sources contain each utility in each year, and flag conflicting names."""
    common_columns = [
        "utility_id",
        "report_year",
        nullif(folded(trimmed("utility_name")), lit("")).alias("name"),
    ]
    return build_wide_profile(
        {
            "sales": read_utility_sheet(spark, source, "sales").select(
                *common_columns, code("state").alias("state")
            ),
            "territory": read_utility_sheet(spark, source, "territory").select(
                *common_columns
            ),
            "plants": source.read(spark, "plant_filings").select(
                *common_columns, "plant_id"
            ),
            "generators": source.read(spark, "generator_filings").select(
                *common_columns
            ),
        },
        ["utility_id", "report_year"],
        plants="count(DISTINCT plant_id)",
        states="size(collect_set(state))",
        names=concat_sorted_distinct("name", "|"),
        names_conflict=has_multiple_values("name"),
    )
