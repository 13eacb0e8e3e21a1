"""Conversion of daily demand records in local time to hourly records in UTC."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bit_or, bitwise_not, col, expr, lit, zeroifnull

from wattledger.functions.dates import (
    add_hours,
    clock_time,
    local_time_to_utc,
    from_epoch_hour,
    valid_timezone_or_null,
    slashed_date,
)
from wattledger.functions.numbers import finite
from wattledger.functions.text import code
from wattledger.jobs import Source, job, step
from wattledger.operators.cleaning import apply_conditional_fixes
from wattledger.operators.dedupe import top_per_key
from wattledger.operators.gathering import KeyPartitioner
from wattledger.operators.joins import attach
from wattledger.operators.reshape import unpivot_hours
from wattledger.operators.rules import decode, rule_set
from wattledger.operators.validation import check_calendar_coverage

RESPONDENT_YEAR = ["respondent_id", "report_year"]
RESPONDENT_HOUR = ["respondent_id", "utc_time"]
TEST_RESPONDENT_IDS = (99991, 99995)


@dataclass(frozen=True)
class DemandFix:
    """A correction to one respondent's reports, optionally limited to the given years.

    `zone_code` replaces the reported time zone code; if `wrong_zone` is set, the fix applies only to rows
    with that code. `negate` flips the sign of demand that was reported as negative.
    """

    respondent_id: int
    years: Collection[int] | None = None
    zone_code: str | None = None
    wrong_zone: str | None = None
    negate: bool = False

    def applies(self) -> Column:
        condition = col("respondent_id") == self.respondent_id
        if self.years is not None:
            condition &= col("report_year").isin(list(self.years))
        return (
            condition
            if self.wrong_zone is None
            else condition & (col("zone_code") == self.wrong_zone)
        )


@step
def respondent_days(spark: SparkSession, source: Source) -> DataFrame:
    """Read the daily demand records, excluding test respondents."""
    return source.read(spark, "demand_days").filter(
        ~col("respondent_id").between(*TEST_RESPONDENT_IDS)
    )


def _add_date_and_timezone(
    spark: SparkSession, source: Source, fixes: Sequence[DemandFix]
) -> DataFrame:
    """Add `day`, `timezone`, `utc_offset` and `sign`. Rows without a day or offset cannot be converted to UTC."""
    days = respondent_days(spark, source).withColumns(
        {
            "day": slashed_date("plan_date"),
            "zone_code": code("zone_code"),
            "sign": lit(1),
        }
    )
    days = apply_conditional_fixes(
        days, "sign", [(fix.applies(), lit(-1)) for fix in fixes if fix.negate]
    )
    days = apply_conditional_fixes(
        days,
        "zone_code",
        [(fix.applies(), lit(fix.zone_code)) for fix in fixes if fix.zone_code],
    )
    with_timezone = decode(
        days,
        source.rules(spark),
        "zone_code",
        "zone_code",
        timezone="clean_value",
        utc_offset="factor",
    )
    return with_timezone.withColumn("utc_offset", col("utc_offset").try_cast("int"))


def _assign_overlapping_hours(days: DataFrame) -> DataFrame:
    """Add `claimed`, a bitmask of each day's local hours that are not covered by an earlier row.

    Days overlap when a respondent changes time zone. Deduplicating daily rows, each split across the
    two UTC days that it spans, shuffles far fewer rows than deduplicating hourly rows.
    """
    segments = (
        top_per_key(days, ["midnight", "respondent_id"], "row_id")
        .withColumn(
            "utc_day",
            expr(
                "explode(sequence(floor(midnight / 24), floor((midnight + 23) / 24)))"
            ),
        )
        .withColumn("start", expr("int(midnight - (utc_day - 1) * 24)"))
    )
    # Bits 0 to 23 represent the previous UTC day, and bits 24 to 47 the segment's own UTC day.
    full_day_mask = 2**24 - 1
    covered_mask = expr(f"shiftleft({full_day_mask}L, start) & {full_day_mask << 24}")
    day_window = Window.partitionBy("utc_day", "respondent_id").orderBy("row_id")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    available_mask = covered_mask.bitwiseAND(
        bitwise_not(zeroifnull(bit_or(covered_mask).over(preceding_window)))
    )
    return segments.withColumn("free", available_mask).withColumn(
        "claimed", expr("shiftright(free, start)")
    )


def _build_demand_reports(
    spark: SparkSession, source: Source, _: DataFrame, fixes: Sequence[DemandFix] = ()
) -> dict[str, DataFrame]:
    reason = "CASE WHEN day IS NULL THEN 'no_date' WHEN utc_offset IS NULL THEN 'no_offset' END"
    days = _add_date_and_timezone(spark, source, fixes).withColumn(
        "reason", expr(reason)
    )
    coverage = check_calendar_coverage(
        days.filter("reason IS NULL"), ["respondent_id"], "day"
    )
    return {
        "quarantined_demand_days": days.filter("reason IS NOT NULL").drop("sign"),
        "demand_years_with_missing_days": coverage.filter("days_missing > 0"),
    }


@job(
    "respondent_id bigint, utc_time timestamp_ntz, report_year int, timezone string, utc_offset int, demand_mwh double",
    key=RESPONDENT_HOUR,
    also_stores=_build_demand_reports,
)
def load_hourly_demand(
    spark: SparkSession, source: Source, *, fixes: Sequence[DemandFix] = ()
) -> DataFrame:
    """Load demand by respondent and UTC hour, keeping the first record received for duplicate or overlapping days.

    Respondents report in local standard time all year, even under a daylight-saving zone code.
    """
    days = _add_date_and_timezone(spark, source, fixes).withColumn(
        "midnight", expr("unix_date(day) * 24L - utc_offset")
    )
    partitioner = KeyPartitioner(
        respondent_days(spark, source), "respondent_id", growth=2
    )
    hours = unpivot_hours(
        _assign_overlapping_hours(
            partitioner.gather(days.filter("midnight IS NOT NULL"))
        ),
        "demand_mwh",
    )
    return hours.filter("getbit(claimed, hour) = 1").withColumns(
        {
            "utc_time": from_epoch_hour(expr("midnight + hour")),
            "demand_mwh": finite("demand_mwh") * col("sign"),
        }
    )


@job(
    """respondent_id bigint, utc_time timestamp_ntz, timezone string, standard_time timestamp_ntz,
    clock_time timestamp_ntz, round_trip_utc timestamp_ntz, demand_mwh double""",
    key=RESPONDENT_HOUR,
)
def localize_hourly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Add local standard time and wall-clock time to hourly demand, and convert wall-clock time back to UTC."""
    timezones = (
        rule_set(source.rules(spark), "zone_code")
        .selectExpr("clean_value AS timezone")
        .distinct()
    )
    hours = attach(
        load_hourly_demand(spark, source),
        timezones.withColumn("zone", valid_timezone_or_null("timezone")),
        ["timezone"],
    )
    localized = hours.withColumns(
        {
            "standard_time": add_hours("utc_time", "utc_offset"),
            "clock_time": clock_time("utc_time", "zone"),
        }
    )
    return localized.withColumn(
        "round_trip_utc", local_time_to_utc("clock_time", "zone")
    )
