"""Annual utility survey sheets for metering, demand-side programs, pricing, reliability and operations.

All share the same wide layout, one row per utility with `<class>_<measure>` columns, so each is defined by a spec.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, expr, lit, replace, when

from wattledger.functions.dates import slashed_date
from wattledger.functions.numbers import is_close, number
from wattledger.functions.text import code_or_unknown, parse_flag, trimmed
from wattledger.functions.units import DOLLARS, THOUSAND_DOLLARS
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.cleaning import ConvertUnits
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.joins import stack
from wattledger.operators.reshape import unpivot_classes
from wattledger.operators.rules import decode_code_list
from wattledger.plans import PLACEHOLDER_UTILITY_IDS
from wattledger.plans.utilities.sales import UTILITY_STATE_YEAR_KEY
from wattledger.scratch import materialize
from wattledger.sources.raw import CUSTOMER_CLASSES, build_columns_ddl

REPORT_KEY = [*UTILITY_STATE_YEAR_KEY, "authority_code"]
BY_CUSTOMER = {"customer_class": CUSTOMER_CLASSES}
BY_TECHNOLOGY = {"technology": ("pv", "wind", "other")}
SAVINGS_MEASURES = ("mwh", "peak_mw", "incentives_k", "other_cost_k")

FLAG_COLUMNS = (
    "short_form",
    "auto_recorded",
    "time_of_use",
    "real_time",
    "critical_peak",
)
COMPANY_COLUMNS = ("merge_company", "new_parent")
COLUMNS_IN_THOUSANDS = ("revenue_k", "incentives_k", "other_cost_k")
NUMERIC_COLUMNS = tuple(
    """customers mwh peak_mw capacity_mw smart_meters remote_meters standard_meters water_heaters outage_minutes
    outages summer_peak_mw generated_mwh purchased_mwh lost_mwh circuits optimized_circuits""".split()
)


@dataclass(frozen=True)
class ProgramSpec:
    """Specification of a program table read from a survey `sheet`.

    `measures` repeat for every combination of the dimensions in `classes`, ordered outermost first.
    `attributes` appear once per row.
    """

    sheet: str
    classes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    measures: Sequence[str] = ()
    attributes: Sequence[str] = ()

    def cells(self, depth: int) -> list[str]:
        """Return the column name suffixes that remain after unpivoting the first `depth` dimensions."""
        suffixes = list(self.measures)
        for labels in reversed(list(self.classes.values())[depth:]):
            suffixes = [f"{label}_{suffix}" for label in labels for suffix in suffixes]
        return suffixes


PROGRAMS = {
    "metering": ProgramSpec(
        "metering",
        BY_CUSTOMER,
        ["smart_meters", "remote_meters", "standard_meters", "mwh"],
    ),
    "demand_response": ProgramSpec(
        "demand_response", BY_CUSTOMER, ["customers", *SAVINGS_MEASURES]
    ),
    "water_heaters": ProgramSpec("demand_response", attributes=["water_heaters"]),
    "efficiency": ProgramSpec("efficiency", BY_CUSTOMER, SAVINGS_MEASURES),
    "demand_management": ProgramSpec(
        "demand_management", BY_CUSTOMER, SAVINGS_MEASURES
    ),
    "dynamic_pricing": ProgramSpec(
        "dynamic_pricing", BY_CUSTOMER, ["customers", *FLAG_COLUMNS[2:]]
    ),
    "green_pricing": ProgramSpec(
        "green_pricing", BY_CUSTOMER, ["customers", "mwh", "revenue_k"]
    ),
    "net_metering": ProgramSpec(
        "net_metering", BY_CUSTOMER | BY_TECHNOLOGY, ["capacity_mw", "customers"]
    ),
    "non_net_metering": ProgramSpec(
        "non_net_metering", BY_CUSTOMER | BY_TECHNOLOGY, ["capacity_mw"]
    ),
    "reliability": ProgramSpec(
        "reliability",
        {"standard": ("industry", "own")},
        ["customers", "outage_minutes", "outages"],
        ["auto_recorded"],
    ),
    "operations": ProgramSpec(
        "operations",
        attributes=[
            "observed",
            "summer_peak_mw",
            "generated_mwh",
            "purchased_mwh",
            "lost_mwh",
        ],
    ),
    "operating_revenue": ProgramSpec(
        "operations", {"revenue_class": ("retail", "resale", "wheeling")}, ["revenue_k"]
    ),
    "distribution": ProgramSpec(
        "distribution", attributes=["circuits", "optimized_circuits"]
    ),
    "mergers": ProgramSpec("merger", attributes=["merge_date", *COMPANY_COLUMNS]),
}


def _parse_amount(column: str) -> Column:
    """Parse a string column as a number, allowing commas as thousands separators."""
    has_separators = col(column).rlike(r"^\s*[+-]?\d{1,3}(?:,\d{3})++(?:\.\d*)?\s*\z")
    return number(
        when(has_separators, replace(column, lit(","))).otherwise(col(column))
    )


@step
def program_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Drop placeholder utilities, keep the first report per sheet and key (or per merger), and decode `regions`."""
    reports_df = source.read(spark, "program_sheets").filter(
        ~col("utility_id").isin(*PLACEHOLDER_UTILITY_IDS)
    )
    reports_df = reports_df.withColumns(
        {
            **{
                column: code_or_unknown(column)
                for column in ("state", "authority_code")
            },
            **{column: trimmed(column) for column in COMPANY_COLUMNS},
            "merge_date": slashed_date("merge_date"),
        }
    )
    merger_key = expr("IF(sheet = 'merger', struct(merge_date, merge_company), NULL)")
    deduplicated_df = top_per_key(
        reports_df, ["sheet", *REPORT_KEY, merger_key], "row_id"
    )
    decoded_df = decode_code_list(
        deduplicated_df, source.rules(spark), "region", "region_codes", "regions"
    )
    return decoded_df.withColumn("regions", array_join("regions", "_"))


def _unpivot_program_classes(reports_df: DataFrame, program: ProgramSpec) -> DataFrame:
    df = reports_df.filter(col("sheet") == program.sheet)
    df = df.select(
        *REPORT_KEY, "regions", "short_form", *program.attributes, *program.cells(0)
    )
    for depth, (dimension, classes) in enumerate(program.classes.items(), start=1):
        df = unpivot_classes(df, dimension, classes, program.cells(depth))
    return df


def _find_total_mismatches(reports_df: DataFrame) -> DataFrame:
    """Return the reported totals that do not match the sum across their classes."""
    total_exprs = [
        f"""IF(sheet = '{program.sheet}', struct('{name}' AS program, '{measure}' AS measure, total_{measure} AS total,
            array({", ".join(f"{label}_{measure}" for label in next(iter(program.classes.values())))}) AS parts), NULL)"""
        for name, program in PROGRAMS.items()
        for measure in program.cells(1)
        if f"total_{measure}" in reports_df.columns and measure not in FLAG_COLUMNS
    ]
    totals_df = reports_df.selectExpr(
        *REPORT_KEY, f"inline(array_compact(array({', '.join(total_exprs)})))"
    )
    grouped = totals_df.withColumn("part", explode("parts")).groupBy(
        "program", *REPORT_KEY, "measure"
    )
    comparison_df = grouped.agg(
        F.max(_parse_amount("total")).alias("reported"),
        F.sum(_parse_amount("part")).alias("computed"),
    )
    return comparison_df.filter(~is_close("computed", "reported"))


def _build_program_tables(
    spark: SparkSession, source: Source, stacked: DataFrame
) -> dict[str, DataFrame]:
    def select_program(name: str, program: ProgramSpec) -> DataFrame:
        measures = [
            f"{measure[:-1]}usd" if measure in COLUMNS_IN_THOUSANDS else measure
            for measure in program.measures
        ]
        columns = [
            *REPORT_KEY,
            "regions",
            "short_form",
            *program.classes,
            *measures,
            *program.attributes,
        ]
        return stacked.filter(col("program") == name).select(*columns)

    tables = {
        f"program_{name}": select_program(name, program)
        for name, program in PROGRAMS.items()
    }
    return {
        **tables,
        "wrong_program_totals": _find_total_mismatches(program_reports(spark, source)),
    }


@job(
    f"""program string, utility_id bigint, state string, report_year int, authority_code string, regions string,
    customer_class string, technology string, standard string, revenue_class string, {build_columns_ddl("double", NUMERIC_COLUMNS)},
    revenue_usd double, incentives_usd double, other_cost_usd double, {build_columns_ddl("boolean", FLAG_COLUMNS)}, observed boolean,
    merge_date date, {build_columns_ddl("string", COMPANY_COLUMNS)}""",
    also_stores=_build_program_tables,
)
def load_survey_program_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the program sheets to one typed row per program, utility, year and class, with amounts in dollars.

    Columns that do not apply to a program are null, and reported totals are omitted. If a `warehouse`
    is given, each program is also written to its own table, along with a table of mismatched totals.
    """
    reports_df = saved(spark, source, program_reports)
    unpivoted_df = stack(
        _unpivot_program_classes(reports_df, program).withColumn("program", lit(name))
        for name, program in PROGRAMS.items()
    )
    parse_exprs = {
        **{
            column: _parse_amount(column)
            for column in NUMERIC_COLUMNS + COLUMNS_IN_THOUSANDS
        },
        **{column: parse_flag(column, no=["N"]) for column in FLAG_COLUMNS},
        "observed": parse_flag("observed", yes=["O"], no=["I"]),
    }
    # Materialize the union so the parsing expressions are compiled once rather than once per program.
    materialized_df = materialize(unpivoted_df, "program_cells")
    return materialized_df.withColumns(parse_exprs).transform(
        ConvertUnits(COLUMNS_IN_THOUSANDS, THOUSAND_DOLLARS, DOLLARS)
    )
