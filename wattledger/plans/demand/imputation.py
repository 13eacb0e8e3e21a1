"""Imputation of missing and flagged hourly demand, and backtests of its accuracy."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from wattledger.functions import named
from wattledger.functions.dates import from_epoch_hour
from wattledger.jobs import Source, job, saved, step
from wattledger.operators.imputation import ImputerSetting, impute_low_rank
from wattledger.operators.joins import attach, broadcast_if_small, stack
from wattledger.operators.validation import error_metrics
from wattledger.plans.demand.hourly import RESPONDENT_HOUR, RESPONDENT_YEAR
from wattledger.plans.demand.screening import (
    HOUR_WORD_INDEX_EXPR,
    compute_coverage,
    flagged_hours,
    build_hour_bitmap,
)
from wattledger.scratch import materialize, run_concurrently

# One week plus five hours, so a simulated gap falls on different days and hours than the real gap it copies.
BACKTEST_SHIFT_HOURS = 173
DAILY_SETTING = ImputerSetting()
CANDIDATE_SETTINGS = {
    "daily": DAILY_SETTING,
    "lagged": ImputerSetting(lags=(1, 24)),
    "weekly": ImputerSetting(cycle_hours=168),
    "blocked": ImputerSetting(blocks=2),
}


@step
def clean_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Select the imputation input columns from the screened hourly demand."""
    return flagged_hours(spark, source).select(
        *RESPONDENT_YEAR, "hour", "utc_offset", "clean_mwh"
    )


@step
def year_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each respondent-year's range of valid hours and whether it is usable for imputation."""
    return compute_coverage(saved(spark, source, clean_hours))


def _get_usable_hours(spark: SparkSession, source: Source) -> DataFrame:
    spans = (
        saved(spark, source, year_spans)
        .filter("is_usable")
        .select(*RESPONDENT_YEAR, "first_hour", "last_hour")
    )
    hours = attach(
        clean_hours(spark, source), broadcast_if_small(spans), RESPONDENT_YEAR, "inner"
    )
    return hours.filter("hour BETWEEN first_hour AND last_hour").selectExpr(
        *RESPONDENT_YEAR,
        "hour",
        "hour + utc_offset AS local_hour",
        "clean_mwh AS value"
    )


@step
def filled_hours(
    spark: SparkSession, source: Source, *, setting: ImputerSetting = DAILY_SETTING
) -> DataFrame:
    """Return a demand estimate for each usable hour, with model fit diagnostics."""
    return impute_low_rank(
        _get_usable_hours(spark, source), "respondent_id", "report_year", setting
    )


def imputation_reports(
    spark: SparkSession,
    source: Source,
    _: DataFrame,
    setting: ImputerSetting = DAILY_SETTING,
) -> dict[str, DataFrame]:
    """Report the respondent-years with too little valid data to impute, and whether each year's fit converged."""
    fit_metrics = named(
        respondents="count(DISTINCT respondent_id)",
        iterations="max(iterations)",
        converged="min(converged)",
    )
    return {
        "sparse_demand_years": year_spans(spark, source)
        .filter("NOT is_usable")
        .drop("first_hour", "last_hour"),
        "imputation_fits": filled_hours(spark, source, setting=setting)
        .groupBy("report_year")
        .agg(*fit_metrics),
    }


@job(
    "respondent_id bigint, utc_time timestamp_ntz, report_year int, demand_mwh double, is_imputed boolean",
    key=RESPONDENT_HOUR,
    also_stores=imputation_reports,
)
def impute_hourly_demand(
    spark: SparkSession, source: Source, *, setting: ImputerSetting = DAILY_SETTING
) -> DataFrame:
    """Impute missing and flagged hours from the daily patterns shared across respondents in each year."""
    imputed = saved(spark, source, filled_hours, setting=setting)
    return imputed.withColumns(
        {
            "utc_time": from_epoch_hour("hour"),
            "demand_mwh": col("estimate"),
            "is_imputed": isnull("value"),
        }
    )


@step
def masked_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Mask known values using time-shifted copies of the real gaps, keeping the originals as `actual_mwh`."""
    hours = _get_usable_hours(spark, source)
    shifted_gaps = hours.filter("value IS NULL").withColumn(
        "hour", col("hour") + BACKTEST_SHIFT_HOURS
    )
    mask_bitmap = broadcast_if_small(
        materialize(
            build_hour_bitmap(shifted_gaps, ["respondent_id"], "true"), "hidden_hours"
        )
    )
    with_bitmap = hours.withColumn("word", expr(HOUR_WORD_INDEX_EXPR)).join(
        mask_bitmap, ["respondent_id", "word"], "left"
    )
    masked = with_bitmap.withColumn(
        "is_hidden", expr("getbit(bits, int(hour & 63)) = 1")
    ).withColumns(
        {
            "value": expr("IF(is_hidden, NULL, value)"),
            "actual_mwh": expr("IF(is_hidden, value, NULL)"),
        }
    )
    return masked.drop("word", "bits", "is_hidden")


def _build_backtest_error_report(
    _spark: SparkSession, _source: Source, trials: DataFrame
) -> dict[str, DataFrame]:
    return {
        "imputation_errors": error_metrics(
            trials, ["respondent_id"], "estimate_mwh", "actual_mwh"
        )
    }


@job(
    "respondent_id bigint, utc_time timestamp_ntz, actual_mwh double, estimate_mwh double, relative_error double",
    key=RESPONDENT_HOUR,
    also_stores=_build_backtest_error_report,
)
def backtest_imputation(
    spark: SparkSession, source: Source, *, setting: ImputerSetting = DAILY_SETTING
) -> DataFrame:
    """Mask known values to simulate the real gaps, impute them, and compare the estimates with the actual values."""
    imputed = impute_low_rank(
        saved(spark, source, masked_hours), "respondent_id", "report_year", setting
    )
    holdout = imputed.filter("actual_mwh IS NOT NULL")
    relative_error = expr("(estimate - actual_mwh) / actual_mwh")
    return holdout.withColumns(
        {
            "utc_time": from_epoch_hour("hour"),
            "estimate_mwh": col("estimate"),
            "relative_error": relative_error,
        }
    )


def _build_tuning_error_report(
    _spark: SparkSession, _source: Source, trials: DataFrame
) -> dict[str, DataFrame]:
    errors = error_metrics(
        trials, ["setting", "respondent_id"], "estimate_mwh", "actual_mwh"
    )
    return {"imputation_errors_by_setting": errors}


@job(
    """setting string, respondent_id bigint, utc_time timestamp_ntz, actual_mwh double, estimate_mwh double,
    setting_error double, is_best boolean""",
    key=["setting", *RESPONDENT_HOUR],
    also_stores=_build_tuning_error_report,
)
def tune_demand_imputation(
    spark: SparkSession,
    source: Source,
    *,
    candidates: Mapping[str, ImputerSetting] | None = None
) -> DataFrame:
    """Backtest several imputer settings on the same masked values, and flag the one with the lowest error.

    `candidates` maps names to settings and defaults to `CANDIDATE_SETTINGS`. Settings are ranked by mean absolute
    relative error, with ties broken by the smallest name. Pass the best one to `impute_hourly_demand` as `setting`.
    """
    candidates = candidates or CANDIDATE_SETTINGS
    backtests = (
        partial(saved, spark, source, backtest_imputation, setting=setting)
        for setting in candidates.values()
    )
    trials = stack(
        df.withColumn("setting", lit(name))
        for name, df in zip(candidates, run_concurrently(spark, *backtests))
    )
    # Sum as decimals so the result is independent of row order and identical settings tie exactly.
    error_expr = "double(sum(cast(abs(relative_error) AS decimal(38, 18)))) / count(*)"
    errors = materialize(
        trials.groupBy("setting").agg(*named(setting_error=error_expr)),
        "setting_errors",
    )
    best_setting = errors.agg(
        expr("min(struct(setting_error, setting)).setting")
    ).scalar()
    return attach(
        trials,
        errors.withColumn("is_best", col("setting") == best_setting),
        ["setting"],
    )
