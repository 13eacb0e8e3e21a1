"""Screening and imputation tests on synthetic series: daily cycles with injected anomalies."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import expr

from tests.comparing import collect_sorted_rows
from tests.plain_screening import reference_flags
from wattledger.operators.anomalies import Flag
from wattledger.operators.imputation import ImputerSetting, impute_low_rank
from wattledger.operators.low_rank import (
    LOW_RANK_METHODS,
    Cohort,
    Fit,
    SeriesTensorizer,
    fill_gaps_autoregressive,
)
from wattledger.operators.screening import screen_series


def noisy_sine_wave(rng: np.random.Generator, num_hours: int) -> np.ndarray:
    return (
        1000
        + 150 * np.sin(np.arange(num_hours) * np.pi / 12)
        + rng.normal(0, 5, num_hours)
    )


@pytest.fixture(scope="module")
def faulty_series() -> dict[int, np.ndarray]:
    rng = np.random.default_rng(0)
    values = noisy_sine_wave(rng, 1500)
    values[[5, 300]] = 0, -4
    values[100:106] = 1000
    values[399] = 90_000
    values[[450, 799]] *= 3, 0.2
    values[600:640:4] = 0
    values[900:930] = np.nan
    values[[1014, 1200]] += 300

    # A square wave has a wide IQR but mostly tiny hourly deltas, so only the delta check catches brief level shifts.
    square_wave = 1000 + 200.0 * (np.arange(1300) % 24 >= 12) + rng.normal(0, 2, 1300)
    for start in (99, 398, 799, 1203):
        square_wave[start : start + 3] += 150
    return {
        1: values,
        2: square_wave,
        3: np.array([7.0]),
        4: np.array([np.nan, np.nan]),
    }


@pytest.mark.parametrize("hours_per_task", [100_000, 400], ids=["whole", "in_blocks"])
def test_screening_matches_reference_implementation(
    frame, faulty_series, hours_per_task
):
    rows = [
        (key, hour, hour // 700, None if np.isnan(value) else value)
        for key, values in faulty_series.items()
        for hour, value in enumerate(values)
        if not 905 <= hour < 915 or key != 1
    ]
    screened_df = screen_series(
        frame("k int, hour bigint, year int, value double", rows),
        "k",
        hours_per_task=hours_per_task,
    )
    expected = [
        (key, hour, hour // 700, flag)
        for key, values in faulty_series.items()
        for hour, flag in enumerate(reference_flags(values))
    ]
    assert (
        collect_sorted_rows(screened_df.select("k", "hour", "year", "flag")) == expected
    )
    assert {flag for *_, flag in expected} == {None, *Flag.__members__}


@pytest.fixture(scope="module")
def gappy_hours(frame):
    rng, num_hours = np.random.default_rng(1), 24 * 40
    weather_factor = 1 + 0.2 * np.sin(np.arange(num_hours) / 9) * np.sin(
        np.arange(num_hours) / 50
    )
    rows = []
    for key in range(12):
        truth = noisy_sine_wave(rng, num_hours) * weather_factor * (key + 1)
        masked = range(60 * key + 10, 60 * key + 58)
        rows += [
            (key, 1970, hour, hour, None if hour in masked else value, value)
            for hour, value in enumerate(truth)
        ]
    return frame(
        "k int, year int, hour bigint, local_hour bigint, value double, truth double",
        rows,
    )


@pytest.mark.parametrize("method", LOW_RANK_METHODS)
def test_imputes_gaps_from_correlated_series(gappy_hours, method):
    def compute_mape(iterations: int) -> float:
        imputed_df = impute_low_rank(
            gappy_hours, "k", "year", ImputerSetting(method, max_iterations=iterations)
        )
        assert imputed_df.where("value != estimate").isEmpty()
        return (
            imputed_df.where("value IS NULL")
            .selectExpr("avg(abs(estimate / truth - 1))")
            .first()[0]
        )

    assert compute_mape(10) < compute_mape(1) < compute_mape(0)
    assert compute_mape(10) < compute_mape(0) / 2


@pytest.mark.parametrize("method", LOW_RANK_METHODS)
def test_fit_iterates_to_convergence_and_reports_non_convergence(gappy_hours, method):
    def impute(**options):
        # Most series cover only part of the time range.
        input_df = gappy_hours.where("k = 0 OR hour BETWEEN 60 * k AND 60 * k + 300")
        return (
            impute_low_rank(input_df, "k", "year", ImputerSetting(method, **options))
            .orderBy("k", "hour")
            .toPandas()
        )

    baseline = impute()
    strict = impute(max_iterations=1000, tolerance=1e-10)
    capped = impute(max_iterations=3)
    assert baseline["converged"].all() and not capped["converged"].any()
    assert 3 < baseline["iterations"].max() < strict["iterations"].max()
    assert np.allclose(baseline["estimate"], strict["estimate"], rtol=1e-5)


@pytest.mark.parametrize("method", LOW_RANK_METHODS)
def test_estimates_are_independent_of_row_order_and_series_per_task(frame, method):
    rng = np.random.default_rng(2)
    rows = [
        (
            key,
            1970,
            hour,
            hour,
            None if rng.random() < 0.1 else value * (1 + 0.1 * np.sin(hour / 17)),
        )
        for key in range(110)
        for hour, value in enumerate(noisy_sine_wave(rng, 24 * 8))
    ]
    input_df = frame(
        "k int, year int, hour bigint, local_hour bigint, value double", rows
    )
    config = ImputerSetting(
        method, lags=(1, 24), blocks=2, max_iterations=7 if method == "tubal" else 3
    )
    single_task, multi_task = (
        impute_low_rank(df, "k", "year", config, series_per_task=cohort_size)
        .orderBy("k", "hour")
        .toPandas()
        for df, cohort_size in (
            (input_df, 200),
            (input_df.orderBy("value").repartition(5), 30),
        )
    )
    assert len(multi_task) == len(rows) and (multi_task["estimate"] > 0).all()
    assert np.allclose(single_task["estimate"], multi_task["estimate"], rtol=1e-9)


def test_imputes_constant_series_and_all_null_blocks(frame):
    rows = [
        (1, 1970, hour, hour, value)
        for hour, value in [(0, 50.0), (1, None), (2, 50.0), (24 * 900, None)]
    ]
    imputed_df = impute_low_rank(
        frame("k int, year int, hour bigint, local_hour bigint, value double", rows),
        "k",
        "year",
    )
    assert [row.estimate for row in imputed_df.collect()] == pytest.approx([50.0] * 4)


def test_autoregressive_gap_fill_minimizes_squared_innovations():
    rng = np.random.default_rng(3)
    lags = (1, 5)
    length = 600
    series = rng.normal(size=(1, length))
    for hour in range(5, length):
        series[0, hour] += 0.3 * series[0, hour - 1] + 0.6 * series[0, hour - 5]
    is_gap = np.isin(np.arange(length), [0, *range(100, 112), 300, 305, length - 1])
    observed = np.where(is_gap, 0, series[0])
    c0, c1, c4, c5 = (observed[n:] @ observed[: length - n] for n in (0, 1, 4, 5))
    phi1, phi5 = np.linalg.solve([[c0, c4], [c4, c0]], [c1, c5])
    innovations = sum(
        weight * np.eye(length + 5, length, -lag)
        for weight, lag in ((1, 0), (-phi1, 1), (-phi5, 5))
    )

    for _ in range(8):
        series[0, is_gap] = fill_gaps_autoregressive(
            series, is_gap[None], lags, gain=30
        )
    assert np.allclose(
        series[0, is_gap],
        np.linalg.lstsq(innovations[:, is_gap], -innovations @ observed)[0],
    )


def test_lag_or_cycle_matching_seasonality_reduces_error(frame):
    rng = np.random.default_rng(4)
    hours = np.arange(5, 24 * 7 * 12 + 9)
    truth = 1000 * np.exp(
        0.1 * rng.normal(size=168)[hours % 168] + rng.normal(0, 0.002, len(hours))
    )
    rows = [
        (1, 1970, n, n, None if rng.random() < 0.03 else mwh, mwh)
        for n, mwh in zip(hours.tolist(), truth)
    ]
    input_df = frame(
        "k int, year int, hour bigint, local_hour bigint, value double, truth double",
        rows,
    )

    def compute_mape(**options) -> float:
        imputed = impute_low_rank(
            input_df, "k", "year", ImputerSetting(**options)
        ).toPandas()
        assert len(imputed) == len(rows) and imputed["converged"].all()
        return (
            (imputed["estimate"] / imputed["truth"] - 1)[imputed["value"].isna()]
            .abs()
            .mean()
        )

    baseline = compute_mape(cycle_hours=125)
    assert (
        compute_mape(cycle_hours=125, lags=(1, 168)) < baseline / 2
        and compute_mape(cycle_hours=168) < baseline / 2
    )


def test_blocks_are_fitted_independently(gappy_hours):
    perturbed_df = gappy_hours.withColumn(
        "value", expr("IF(hour < 480, value, value * (1 + hour % 5))")
    )
    expected_df, actual_df = (
        impute_low_rank(df, "k", "year", ImputerSetting(blocks=2))
        for df in (gappy_hours, perturbed_df)
    )
    assert collect_sorted_rows(expected_df.where("hour < 480")) == collect_sorted_rows(
        actual_df.where("hour < 480")
    )


def test_pass_count_is_independent_of_year_count(spark, written_plans):
    def count_passes(num_years: int) -> int:
        df = spark.range(num_years * 4 * 48).selectExpr(
            "id DIV 48 % 4 AS k", "int(1970 + id DIV 192) AS year", "id"
        )
        df = df.selectExpr(
            *(
                "k",
                "year",
                "id % 48 + 8760 * (year - 1970) AS hour",
                "hour AS local_hour",
            ),
            "IF(id % 13 = 0, NULL, 100 + 10 * sin(id)) AS value",
        )
        written_plans.clear()
        imputed_df = impute_low_rank(
            df, "k", "year", ImputerSetting(max_iterations=1), series_per_task=2
        )
        assert imputed_df.where("estimate > 0").count() == num_years * 4 * 48
        return len(written_plans)

    assert count_passes(1) == count_passes(4)


def test_model_deserializes_without_the_package_installed(tmp_path):
    payload = cloudpickle.dumps((ImputerSetting(), Cohort, Fit, SeriesTensorizer))
    load_script = "import pickle, sys; sys.modules['wattledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=payload, cwd=tmp_path, check=True
    )


def test_table_write_count_is_independent_of_iteration_count(
    gappy_hours, written_plans
):
    def count_table_writes(iterations: int) -> int:
        written_plans.clear()
        imputed_df = impute_low_rank(
            gappy_hours,
            "k",
            "year",
            ImputerSetting(max_iterations=iterations),
            series_per_task=2,
        )
        assert collect_sorted_rows(
            imputed_df.select("iterations", "converged").distinct()
        ) == [(iterations, False)]
        return len(written_plans)

    assert count_table_writes(1) == count_table_writes(4)


def test_resuming_cohorts_from_checkpoint_preserves_estimates(gappy_hours, monkeypatch):
    monkeypatch.setattr("wattledger.operators.imputation.PASSES_PER_CHECKPOINT", 3)
    single_task_df, multi_task_df = (
        impute_low_rank(
            gappy_hours, "k", "year", ImputerSetting(max_iterations=6), cohort_size
        ).orderBy("k", "hour")
        for cohort_size in (64, 2)
    )
    assert np.allclose(
        single_task_df.toPandas()["estimate"],
        multi_task_df.toPandas()["estimate"],
        rtol=1e-9,
    )
