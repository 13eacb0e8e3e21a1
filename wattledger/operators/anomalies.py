"""Anomaly checks for hourly demand from Ruggles et al. (2020), doi:10.1038/s41597-020-0483-x.

Each check runs inside a Spark task (see `screening`) on a pandas DataFrame of consecutive hours with
`value` and `flag` columns. It treats already flagged values as missing and sets new flags in place.
"""

from enum import IntEnum

import numpy as np
import pandas as pd


class Flag(IntEnum):
    NEGATIVE_OR_ZERO = 1
    IDENTICAL_RUN = 2
    GLOBAL_OUTLIER = 3
    GLOBAL_OUTLIER_NEIGHBOR = 4
    LOCAL_OUTLIER_HIGH = 5
    LOCAL_OUTLIER_LOW = 6
    DOUBLE_DELTA = 7
    SINGLE_DELTA = 8
    ANOMALOUS_REGION = 9


# Parameters from the paper: window sizes in hours, then thresholds as multiples of the median or IQR.
SHORT_WINDOW = 48
LONG_WINDOW = 480
IQR_WINDOW = 240
DAILY_CYCLE_RADIUS = 240
REGION_RADIUS = 24
GLOBAL_MEDIAN_MULTIPLIER = 9
HIGH_IQR_MULTIPLIER = 3.5
LOW_IQR_MULTIPLIER = 2.5
DOUBLE_DELTA_IQR_MULTIPLIER = 2
SINGLE_DELTA_IQR_MULTIPLIER = 5
RATIO_IQR_MULTIPLIER = 15
FLAG_DENSITY_THRESHOLD = 0.15


def _unflagged_values(hours: pd.DataFrame) -> pd.Series:
    return hours["value"].where(hours["flag"] == 0)


def _set_flag(hours: pd.DataFrame, is_anomalous, flag: Flag) -> None:
    hours["flag"] = hours["flag"].mask(
        is_anomalous & _unflagged_values(hours).notna(), int(flag)
    )


def _centered_window(values: pd.Series, width: int):
    return values.rolling(width, center=True, min_periods=1)


def _rolling_iqr(values: pd.Series) -> pd.Series:
    window = _centered_window(values, IQR_WINDOW)
    return window.quantile(0.75) - window.quantile(0.25)


def _predict(
    values: pd.Series, baseline: pd.Series, long_baseline: pd.Series
) -> pd.Series:
    """Predict demand by adjusting the baseline for hour-of-day seasonality."""
    residuals = np.pad(
        (values - baseline).to_numpy(), (0, -len(values) % 24), constant_values=np.nan
    ).reshape(-1, 24)
    seasonal = (
        _centered_window(pd.DataFrame(residuals), 2 * DAILY_CYCLE_RADIUS // 24 + 1)
        .median()
        .to_numpy()
        .ravel()[: len(values)]
    )
    return baseline * (1 + seasonal / long_baseline)


def flag_impossible(hours: pd.DataFrame) -> None:
    _set_flag(hours, hours["value"] <= 0, Flag.NEGATIVE_OR_ZERO)
    values = _unflagged_values(hours)
    _set_flag(
        hours,
        (values == values.shift(1)) & (values == values.shift(2)),
        Flag.IDENTICAL_RUN,
    )


def flag_global_outliers(hours: pd.DataFrame) -> None:
    """Flag global outliers and their neighbors. Requires `median`, computed over the whole series' valid values."""
    is_outlier = (
        _unflagged_values(hours) - hours["median"]
    ).abs() > GLOBAL_MEDIAN_MULTIPLIER * hours["median"]
    _set_flag(hours, is_outlier, Flag.GLOBAL_OUTLIER)
    _set_flag(
        hours, _centered_window(is_outlier, 3).max() > 0, Flag.GLOBAL_OUTLIER_NEIGHBOR
    )


def flag_local_outliers(hours: pd.DataFrame) -> None:
    values = _unflagged_values(hours)
    baseline = _centered_window(values, SHORT_WINDOW).median()
    hours["prediction"] = _predict(
        values, baseline, _centered_window(values, LONG_WINDOW).median()
    )
    hours["spread"] = _rolling_iqr(values - baseline)
    _set_flag(
        hours,
        values > hours["prediction"] + HIGH_IQR_MULTIPLIER * hours["spread"],
        Flag.LOCAL_OUTLIER_HIGH,
    )
    _set_flag(
        hours,
        values < hours["prediction"] - LOW_IQR_MULTIPLIER * hours["spread"],
        Flag.LOCAL_OUTLIER_LOW,
    )


def flag_double_deltas(hours: pd.DataFrame) -> None:
    values = _unflagged_values(hours)
    delta_prev = values.diff(1)
    delta_next = values.diff(-1)
    hours["step_spread"] = _rolling_iqr(delta_prev)
    threshold = DOUBLE_DELTA_IQR_MULTIPLIER * hours["step_spread"]
    is_spike = (delta_prev > threshold) & (delta_next > threshold)
    _set_flag(
        hours,
        is_spike | ((delta_prev < -threshold) & (delta_next < -threshold)),
        Flag.DOUBLE_DELTA,
    )


def measure_jumps(hours: pd.DataFrame) -> None:
    """Add the columns used by `flag_jumps`, except `ratio_spread` (the series-wide spread of `ratio_step`)."""
    values = _unflagged_values(hours)
    long_baseline = _centered_window(values, LONG_WINDOW).median()
    short_ratio, long_ratio = (
        values / _predict(values, baseline, long_baseline).replace(0.0, np.nan)
        for baseline in (_centered_window(values, SHORT_WINDOW).median(), long_baseline)
    )
    hours["ratio"] = short_ratio
    hours["ratio_step"] = short_ratio.diff()
    hours["deviation"] = np.maximum((1 - short_ratio).abs(), (1 - long_ratio).abs())
    hours["jump_limit"] = SINGLE_DELTA_IQR_MULTIPLIER * _rolling_iqr(values.diff())


def flag_jumps(hours: pd.DataFrame, direction: int) -> None:
    """Scan forward (1) or backward (-1), flagging jumps relative to the last unflagged value.

    Requires a `ratio_spread` column. Rows must be sorted but need not be consecutive hours.
    """
    positions = np.flatnonzero(_unflagged_values(hours).notna())[::direction]
    metrics = hours[
        ["value", "ratio", "deviation", "jump_limit", "ratio_spread"]
    ].to_numpy(float)
    value, ratio, deviation, threshold, ratio_spread = metrics[positions].T

    def is_jump(idx, ref_idx):
        return (
            (np.abs(value[idx] - value[ref_idx]) > threshold[idx])
            & (
                np.abs(ratio[idx] - ratio[ref_idx])
                > RATIO_IQR_MULTIPLIER * ratio_spread[idx]
            )
            & (deviation[idx] > deviation[ref_idx])
        )

    # Comparing adjacent values resolves almost all rows; only those after a jump need a sequential check.
    indices = np.arange(1, len(positions))
    is_anomalous, end = np.zeros(len(hours), bool), 0
    for start in indices[is_jump(indices, indices - 1)]:
        if start > end:
            end = start
            while end < len(positions) and is_jump(end, start - 1):
                end += 1
            is_anomalous[positions[start:end]] = True
    _set_flag(hours, is_anomalous, Flag.SINGLE_DELTA)


def flag_anomalous_regions(hours: pd.DataFrame) -> None:
    is_flagged = hours["flag"] > 0
    width = 2 * REGION_RADIUS + 1
    is_dense = (
        is_flagged.rolling(width, center=True).sum() > FLAG_DENSITY_THRESHOLD * width
    )
    is_near_dense = is_dense.rolling(width, center=True).max() > 0
    pos = pd.Series(np.arange(len(hours)), index=hours.index)
    since_flag = pos - pos.where(is_flagged).ffill()
    until_flag = pos.where(is_flagged).bfill() - pos
    is_short_run = (
        (since_flag < REGION_RADIUS)
        & (until_flag < REGION_RADIUS)
        & (since_flag + until_flag - 1 <= REGION_RADIUS)
    )
    _set_flag(hours, is_short_run & is_near_dense, Flag.ANOMALOUS_REGION)
