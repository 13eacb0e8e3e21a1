"""Sequential reference implementation of anomaly screening, used to verify the distributed version."""

import numpy as np


def _quantile(values: np.ndarray, q: float) -> float:
    observed = np.sort(values[~np.isnan(values)])
    return (
        np.interp(q * (len(observed) - 1), np.arange(len(observed)), observed)
        if len(observed)
        else np.nan
    )


def _rolling_quantile(values: np.ndarray, window: int, q: float) -> np.ndarray:
    return np.array(
        [
            _quantile(values[max(i - window // 2, 0) : i + window // 2], q)
            for i in range(len(values))
        ]
    )


def _rolling_iqr(values: np.ndarray) -> np.ndarray:
    return _rolling_quantile(values, 240, 0.75) - _rolling_quantile(values, 240, 0.25)


def _prediction(x: np.ndarray, window: int) -> np.ndarray:
    level = _rolling_quantile(x, window, 0.5)
    residuals = np.pad(x - level, 240, constant_values=np.nan)
    daily_cycle = np.array(
        [_quantile(residuals[i : i + 481 : 24], 0.5) for i in range(len(x))]
    )
    return level * (1 + daily_cycle / _rolling_quantile(x, 480, 0.5))


def reference_flags(values: np.ndarray) -> list[str | None]:
    x, size = values.astype(float), len(values)
    flags: list[str | None] = [None] * size

    def get_value(i: int) -> float:
        return x[i] if 0 <= i < size else np.nan

    def flag_and_mask(flag: str, predicate) -> None:
        for i in [i for i in range(size) if not np.isnan(x[i]) and predicate(i)]:
            flags[i], x[i] = flag, np.nan

    flag_and_mask("NEGATIVE_OR_ZERO", lambda i: x[i] <= 0)
    flag_and_mask(
        "IDENTICAL_RUN", lambda i: x[i] == get_value(i - 1) == get_value(i - 2)
    )
    median = _quantile(x, 0.5)
    flag_and_mask("GLOBAL_OUTLIER", lambda i: abs(x[i] - median) > 9 * median)
    flag_and_mask(
        "GLOBAL_OUTLIER_NEIGHBOR",
        lambda i: "GLOBAL_OUTLIER" in flags[max(i - 1, 0) : i + 2],
    )

    predicted = _prediction(x, 48)
    residual_iqr = _rolling_iqr(x - _rolling_quantile(x, 48, 0.5))
    flag_and_mask(
        "LOCAL_OUTLIER_HIGH", lambda i: x[i] > predicted[i] + 3.5 * residual_iqr[i]
    )
    flag_and_mask(
        "LOCAL_OUTLIER_LOW", lambda i: x[i] < predicted[i] - 2.5 * residual_iqr[i]
    )

    threshold = 2 * _rolling_iqr(np.diff(x, prepend=np.nan))
    flag_and_mask(
        "DOUBLE_DELTA",
        lambda i: any(
            all(
                sign * (x[i] - get_value(i + offset)) > threshold[i]
                for offset in (-1, 1)
            )
            for sign in (-1, 1)
        ),
    )

    ratio = x / _prediction(x, 48)
    delta_iqr = _rolling_iqr(np.diff(x, prepend=np.nan))
    deviation = np.maximum(abs(1 - ratio), abs(1 - x / _prediction(x, 480)))
    ratio_delta_iqr = _quantile(np.diff(ratio), 0.75) - _quantile(np.diff(ratio), 0.25)
    for direction in (1, -1):
        last_valid = None
        for i in np.flatnonzero(~np.isnan(x))[::direction]:
            if (
                last_valid is not None
                and abs(x[i] - x[last_valid]) > 5 * delta_iqr[i]
                and abs(ratio[i] - ratio[last_valid]) > 15 * ratio_delta_iqr
                and deviation[i] > deviation[last_valid]
            ):
                flags[i], x[i] = "SINGLE_DELTA", np.nan
            else:
                last_valid = i

    high_flag_rate = [
        24 <= i < size - 24 and sum(map(bool, flags[i - 24 : i + 25])) > 0.15 * 49
        for i in range(size)
    ]

    def is_in_anomalous_region(i: int) -> bool:
        if not 24 <= i < size - 24 or not any(high_flag_rate[i - 24 : i + 25]):
            return False
        flagged_before = [j for j in range(i - 23, i) if flags[j]]
        flagged_after = [j for j in range(i + 1, i + 24) if flags[j]]
        return (
            bool(flagged_before and flagged_after)
            and flagged_after[0] - flagged_before[-1] - 1 <= 24
        )

    flag_and_mask("ANOMALOUS_REGION", is_in_anomalous_region)
    return flags
