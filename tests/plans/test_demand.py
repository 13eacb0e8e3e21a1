import random
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows
from tests.plain_screening import reference_flags
from wattledger.plans.demand.hourly import DemandFix, load_hourly_demand
from wattledger.plans.demand.imputation import (
    CANDIDATE_SETTINGS,
    backtest_imputation,
    impute_hourly_demand,
    tune_demand_imputation,
)
from wattledger.plans.demand.screening import (
    demand_coverage,
    demand_flag_summary,
    flag_single_deltas,
    screen_hourly_demand,
)
from wattledger.plans.demand.states import apportion_demand, estimate_state_demand
from wattledger.plans.territories.counties import respondent_counties
from wattledger.plans.utilities.sales import load_retail_sales

HOURLY_KEY = ["respondent_id", "utc_time"]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(HOURLY_KEY, ignore_index=True)


@pytest.fixture(scope="module")
def screened(spark, dataset) -> pd.DataFrame:
    return to_sorted_pandas(screen_hourly_demand(spark, dataset))


def test_flags_match_reference_implementation(spark, dataset, screened):
    expected = [
        flag
        for _, series in screened.groupby("respondent_id")
        for flag in reference_flags(series["demand_mwh"].to_numpy())
    ]
    assert list(screened["flag"]) == expected
    assert screened["clean_mwh"].equals(
        screened["demand_mwh"].where(screened["flag"].isna())
    )
    non_region_flags = [
        None if flag == "ANOMALOUS_REGION" else flag for flag in expected
    ]
    assert (
        list(to_sorted_pandas(flag_single_deltas(spark, dataset))["flag"])
        == non_region_flags
    )


def test_coverage_matches_reference_implementation(spark, dataset, screened):
    expected = []
    for key, group in screened.groupby(["respondent_id", "report_year"]):
        valid_hours = set(group["utc_time"][group["clean_mwh"].notna()])
        span = (
            list(pd.date_range(min(valid_hours), max(valid_hours), freq="h"))
            if valid_hours
            else []
        )
        gaps = [
            len(list(run))
            for is_valid, run in groupby(span, valid_hours.__contains__)
            if not is_valid
        ]
        is_usable = len(span) >= 100 and 10 * len(valid_hours) >= 9 * len(span)
        bounds = min(valid_hours, default=None), max(valid_hours, default=None)
        expected.append(
            (
                *key,
                *bounds,
                len(span),
                len(valid_hours),
                len(gaps),
                max(gaps, default=0),
                is_usable,
            )
        )
    assert collect_sorted_rows(demand_coverage(spark, dataset)) == expected


def test_flags_are_summarized_and_can_be_undone(spark, dataset, screened):
    summary = screened.groupby(["respondent_id", "flag"])["demand_mwh"].agg(
        ["count", "median"]
    )
    assert np.allclose(
        [row[2:] for row in collect_sorted_rows(demand_flag_summary(spark, dataset))],
        summary,
    )
    restored = to_sorted_pandas(
        screen_hourly_demand(spark, dataset, undo=["IDENTICAL_RUN"])
    )
    is_restored = screened["flag"] == "IDENTICAL_RUN"
    assert is_restored.any() and restored["flag"][is_restored].isna().all()
    assert restored["clean_mwh"].equals(
        screened["clean_mwh"].mask(is_restored, screened["demand_mwh"])
    )


def test_imputation_fills_only_gaps_in_usable_years_within_tolerance(
    spark, dataset, screened
):
    imputed = to_sorted_pandas(impute_hourly_demand(spark, dataset))
    by_hour_of_day = screened.groupby(["respondent_id", screened["utc_time"].dt.hour])[
        "clean_mwh"
    ]
    rolling_median = by_hour_of_day.transform(
        lambda values: values.rolling(21, center=True, min_periods=1).median()
    )
    with_coverage = screened.assign(usual=rolling_median).merge(
        demand_coverage(spark, dataset).toArrow().to_pandas()
    )
    expected = with_coverage.query(
        "is_usable and first_time <= utc_time <= last_time"
    ).sort_values(HOURLY_KEY, ignore_index=True)
    assert imputed[HOURLY_KEY].equals(expected[HOURLY_KEY]) and imputed[
        "is_imputed"
    ].equals(expected["clean_mwh"].isna())
    assert (
        imputed["demand_mwh"].mask(imputed["is_imputed"]).equals(expected["clean_mwh"])
    )
    assert np.isfinite(np.log(imputed["demand_mwh"])).all()
    relative_errors = (
        (imputed["demand_mwh"] / expected["usual"] - 1)[imputed["is_imputed"]]
        .dropna()
        .abs()
    )
    assert (relative_errors <= 0.15).mean() >= 0.85


def test_backtest_recovers_holdout_values(spark, medium, warehouse):
    backtest = to_sorted_pandas(backtest_imputation(spark, medium, warehouse=warehouse))
    imputed = to_sorted_pandas(impute_hourly_demand(spark, medium))
    shifted_gaps = imputed.loc[imputed["is_imputed"], HOURLY_KEY].assign(
        utc_time=lambda gaps: gaps["utc_time"] + pd.Timedelta(hours=173)
    )
    holdout = imputed[~imputed["is_imputed"]].merge(shifted_gaps)
    assert len(backtest) >= 500 and list(backtest["actual_mwh"]) == list(
        holdout["demand_mwh"]
    )
    assert 0 < backtest["relative_error"].abs().mean() <= 0.03
    assert warehouse.read("imputation_errors").groupBy().sum("row_count").first()[
        0
    ] == len(backtest)


def test_state_estimates_preserve_total_demand_and_scale_to_sales(
    spark, medium, warehouse
):
    state_demand = (
        estimate_state_demand(spark, medium, warehouse=warehouse).toArrow().to_pandas()
    )
    served_counties = (
        respondent_counties(spark, medium).where("population > 0").toArrow().to_pandas()
    )
    demand = to_sorted_pandas(impute_hourly_demand(spark, medium)).merge(
        served_counties[["respondent_id", "report_year"]].drop_duplicates()
    )
    assert np.allclose(
        state_demand.groupby("utc_time")["demand_mwh"].sum(),
        demand.groupby("utc_time")["demand_mwh"].sum(),
    )

    state_years = served_counties.merge(
        demand[["respondent_id", "report_year"]].drop_duplicates()
    )[["state", "report_year"]]
    sales = (
        load_retail_sales(spark, medium)
        .toArrow()
        .to_pandas()
        .merge(state_years.drop_duplicates())
    )
    scaled_totals = state_demand.groupby("state")["scaled_demand_mwh"].sum()
    assert np.allclose(
        scaled_totals,
        sales.groupby("state")["sales_mwh"]
        .sum()
        .reindex(scaled_totals.index, fill_value=0),
    )

    lines = spark.read.text(warehouse.locations("state_demand_csv")).where(
        "value NOT LIKE 'state,%'"
    )
    assert lines.where(
        lines.value.rlike(r"^\w+,\d{8}T\d\d,\d+\.\d,(\d+\.\d)?$")
    ).count() == len(state_demand)
    unusable_years = demand_coverage(spark, medium).where("NOT is_usable")
    assert warehouse.read("sparse_demand_years").count() == unusable_years.count()


def test_shared_counties_can_be_split_between_respondents(frame):
    noon = datetime(2020, 1, 1, 12)
    demand = frame(
        "respondent_id int, report_year int, utc_time timestamp_ntz, demand_mwh double",
        [(1, 2020, noon, 60), (2, 2020, noon, 10)],
    )
    counties = frame(
        "respondent_id int, report_year int, county_fips string, state string, population bigint",
        [
            (1, 2020, "own", "XA", 100),
            (1, 2020, "shared", "XB", 100),
            (2, 2020, "shared", "XB", 100),
        ],
    )
    sales = frame("state string, report_year int, sales_mwh double", [("XA", 2020, 80)])
    unsplit_rows, split_rows = (
        collect_sorted_rows(
            apportion_demand(demand, counties, sales, split_shared).drop("utc_time")
        )
        for split_shared in (False, True)
    )
    assert unsplit_rows == [("XA", 1, 30, 80), ("XB", 2, 40, None)]
    assert split_rows == [("XA", 1, 40, 80), ("XB", 2, 30, None)]


def test_overlapping_hours_are_deduplicated_keeping_first_report(spark, made_up):
    rng = random.Random(0)
    reports = [(rng.randint(1, 4), rng.randint(-12, 14)) for _ in range(12)]
    daily_rows = [
        {
            "respondent_id": 1,
            "report_year": 1969,
            "plan_date": f"6/{day}/1969",
            "zone_code": str(offset),
        }
        | {
            f"hour{hour + 1:02d}": 100 * index + hour
            for hour in range(24)
            if hour != index
        }
        for index, (day, offset) in enumerate(reports)
    ]
    expected = {}
    for index, (day, offset) in enumerate(reports):
        for hour in range(24):
            value = None if hour == index else 100 * index + hour
            expected.setdefault(
                datetime(1969, 6, day) + timedelta(hours=hour - offset), value
            )
    timezone_rules = [
        ("zone_code", str(offset), None, None, offset) for offset in range(-12, 15)
    ]
    hourly_demand = load_hourly_demand(
        spark, made_up(demand_days=daily_rows, code_rules=timezone_rules)
    )
    assert collect_sorted_rows(
        hourly_demand.select("utc_time", "demand_mwh")
    ) == sorted(expected.items())


def test_fixes_apply_only_to_matching_respondent_and_years(spark, made_up, warehouse):
    def make_daily_row(
        respondent_id: int, year: int, zone_code: str, date_template: str = "1/1/{}"
    ) -> dict:
        return {
            "respondent_id": respondent_id,
            "report_year": year,
            "plan_date": date_template.format(year),
            "zone_code": zone_code,
            "hour01": -5,
        }

    source = made_up(
        demand_days=[
            make_daily_row(1, 2020, "xxx"),
            make_daily_row(1, 2021, "PDT"),
            make_daily_row(2, 2020, "XXX"),
            make_daily_row(2, 2021, "EST", "2/30/{}"),
        ]
    )
    fixes = [
        DemandFix(1, zone_code="EST", wrong_zone="XXX"),
        DemandFix(1, years=[2021], negate=True),
    ]
    hourly_demand = (
        load_hourly_demand(spark, source, fixes=fixes, warehouse=warehouse)
        .dropna()
        .select("utc_time", "demand_mwh")
    )
    assert collect_sorted_rows(hourly_demand) == [
        (datetime(2020, 1, 1, 5), -5),
        (datetime(2021, 1, 1, 8), 5),
    ]
    assert collect_sorted_rows(
        warehouse.read("quarantined_demand_days").select("row_id", "reason")
    ) == [
        (2, "no_offset"),
        (3, "no_date"),
    ]
    assert collect_sorted_rows(
        warehouse.read("demand_years_with_missing_days").select("days_missing")
    ) == [(364,), (365,)]


def test_tuning_scores_every_setting_on_same_holdout(spark, dataset, warehouse):
    trials = tune_demand_imputation(spark, dataset, warehouse=warehouse)
    holdout = to_sorted_pandas(backtest_imputation(spark, dataset))
    errors = {}
    for name in CANDIDATE_SETTINGS:
        setting_trials = to_sorted_pandas(trials.where(trials.setting == name))
        errors[name] = (
            (setting_trials["estimate_mwh"] / setting_trials["actual_mwh"] - 1)
            .abs()
            .mean()
        )
        assert setting_trials[[*HOURLY_KEY, "actual_mwh"]].equals(
            holdout[[*HOURLY_KEY, "actual_mwh"]]
        )
        assert (
            np.allclose(setting_trials["setting_error"], errors[name])
            and errors[name] < 0.05
        )
    assert len(set(errors.values())) == len(errors)
    ((best_setting,),) = trials.where("is_best").select("setting").distinct().collect()
    assert best_setting == min(errors, key=errors.get)
    assert (
        warehouse.read("imputation_errors_by_setting")
        .groupBy()
        .sum("row_count")
        .first()[0]
        == trials.count()
    )

    baseline = to_sorted_pandas(impute_hourly_demand(spark, dataset))
    weekly = to_sorted_pandas(
        impute_hourly_demand(spark, dataset, setting=CANDIDATE_SETTINGS["weekly"])
    )
    differs = baseline["demand_mwh"] != weekly["demand_mwh"]
    assert (
        differs[baseline["is_imputed"]].mean() > 0.5
        and not differs[~baseline["is_imputed"]].any()
    )
