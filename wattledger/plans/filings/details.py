"""Legacy rows and XML facts for the detail schedules, which are delivered separately from the main filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wattledger.functions.numbers import archived_number
from wattledger.functions.text import record_id
from wattledger.jobs import Source, step
from wattledger.operators.cleaning import MapColumns
from wattledger.operators.reshape import coalesce_dimensions, pivot_max
from wattledger.plans.filings.eras import (
    FULL_YEAR_PERIOD,
    closes_report_year,
    consolidate_legacy_rows,
    union_eras,
)
from wattledger.sources.filings import ANY_OTHER_AXIS, FILING_KEY, latest_filing_facts
from wattledger.sources.raw import DETAIL_MEASURES, DETAIL_TEXT_COLUMNS

# Schedules that contain lists of records. In XML, each record is identified by its member on the schedule's axis.
LIST_SCHEDULES = ("hydro", "pumped_storage", "purchased_power", "transmission")
DETAIL_AXES = {
    **{name: f"{name}_axis" for name in (*LIST_SCHEDULES, "plant_status")},
    ANY_OTHER_AXIS: "other_axis",
}


@step
def detail_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Read facts from the latest well-formed detail filing per filer and year. Duplicate facts are kept."""
    filings = source.read(spark, "detail_filings").dropna(subset=FILING_KEY)
    return latest_filing_facts(filings, DETAIL_AXES)


def has_only_axes(*allowed_axes: str) -> Column:
    """Return whether a detail fact has no members outside `allowed_axes`."""
    return coalesce(
        *(column for axis, column in DETAIL_AXES.items() if axis not in allowed_axes)
    ).isNull()


def read_legacy_details(
    spark: SparkSession, source: Source, schedules: Sequence[str]
) -> DataFrame:
    """Return the latest version of each full-year legacy row in `schedules`, with numeric columns parsed."""
    predicate = col("schedule").isin(*schedules) & (
        col("report_period") == FULL_YEAR_PERIOD
    )
    return consolidate_legacy_rows(
        source.read(spark, "detail_rows").filter(predicate), DETAIL_MEASURES
    )


def read_list_records(
    spark: SparkSession, source: Source, schedules: Sequence[str]
) -> DataFrame:
    """Union the legacy and XML records for a subset of `LIST_SCHEDULES`.

    Measures are parsed from the first decimal number in their text. Each XML record pivots one member's
    full-year and year-end facts, taking the maximum string value for duplicate concepts. Its id is
    `xml_<schedule>_<year>_<filer>_<member>`.
    """
    facts = detail_facts(spark, source).filter(
        has_only_axes(*schedules) & closes_report_year()
    )
    facts = coalesce_dimensions(
        facts, {name: DETAIL_AXES[name] for name in schedules}, "schedule", "member"
    )
    record_key = ["schedule", "report_year", "filer_id", "member"]
    columns = [*DETAIL_TEXT_COLUMNS, *DETAIL_MEASURES]
    xml = pivot_max(
        facts.filter("axes_set = 1"), record_key, "concept", "value", columns
    )
    xml = xml.withColumns(
        {"record_id": record_id(lit("xml"), *record_key), "era": lit("xml")}
    )
    parse_measures = MapColumns(DETAIL_MEASURES, archived_number)
    return union_eras(
        read_legacy_details(spark, source, schedules),
        parse_measures(xml),
        ["schedule", *columns],
    )
