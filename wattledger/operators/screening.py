"""Distributed anomaly detection for any number of hourly time series of any length.

Spark's sliding percentile re-sorts its window frame for every row, so the tests run on Arrow batches.
A series within the length limit needs one shuffle and runs in a single task. Longer series are split into
blocks that overlap by each test's window radius, while Spark computes the inputs that depend on the whole
series: its quantiles and the last valid value before each block. Both paths produce the same flags.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, lit

from wattledger.functions import named
from wattledger.operators import anomalies
from wattledger.operators.anomalies import (
    DAILY_CYCLE_RADIUS,
    LONG_WINDOW,
    REGION_RADIUS,
    SHORT_WINDOW,
    IQR_WINDOW,
    Flag,
)
from wattledger.operators.joins import attach, over_all_cores, stack
from wattledger.operators.ordered import prefix_scan
from wattledger.scratch import materialize

STAGES = ("basic", "local_outliers", "double_deltas", "single_deltas", "regions")
# About thirty years of hourly data, or tens of megabytes per task.
HOURS_PER_TASK = 262_144

_STATISTICS = ("prediction", "spread", "step_spread")
_JUMP_MEASURES = ("ratio", "ratio_step", "deviation", "jump_limit")
# (test, window radius) pairs, one per stage, that run between the two whole-series quantile computations.
_ROLLING_TESTS = (
    (anomalies.flag_global_outliers, 1),
    (
        anomalies.flag_local_outliers,
        max(DAILY_CYCLE_RADIUS + SHORT_WINDOW // 2, LONG_WINDOW // 2),
    ),
    (anomalies.flag_double_deltas, IQR_WINDOW // 2 + 1),
    (anomalies.measure_jumps, DAILY_CYCLE_RADIUS + LONG_WINDOW // 2 + 1),
)


def screen_series(
    df: DataFrame,
    key: str,
    last_stage: str = "regions",
    hours_per_task: int = HOURS_PER_TASK,
) -> DataFrame:
    """Reindex each series to a continuous hourly grid and run the `STAGES` up to and including `last_stage`.

    `df` has one `value` per `key` and integer `hour`. Other columns are forward-filled into the
    inserted hours. Adds `flag`, the name of the first test that a value failed, along with
    `prediction`, `spread` and `step_spread`, which are populated once their stages have run.
    """
    stage_index = STAGES.index(last_stage)
    spans_df = df.groupBy(key).agg(expr("max(hour) - min(hour) + 1 AS _span"))
    long_keys_df = spans_df.where(col("_span") > hours_per_task)
    if long_keys_df.isEmpty():
        screened_df = _screen_whole_series(df, key, stage_index)
    else:
        short_df, long_df = (
            attach(df, long_keys_df, [key], how) for how in ("left_anti", "left_semi")
        )
        screened_df = stack(
            [
                _screen_whole_series(short_df, key, stage_index),
                _screen_in_blocks(long_df, key, stage_index, hours_per_task),
            ]
        )
    flag_name = get(lit([flag.name for flag in Flag]), col("flag") - 1)
    return screened_df.select(*df.columns, *_STATISTICS, flag_name.alias("flag"))


def _init_result_columns(df: DataFrame, statistics: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*", "0 AS flag", *(f"double(NULL) AS {name}" for name in statistics)
    )


def _screen_whole_series(df: DataFrame, key: str, stage_index: int) -> DataFrame:
    schema = _init_result_columns(df, _STATISTICS).schema.toNullable()
    columns = schema.names

    def screen_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.set_index("hour").sort_index()
        hourly_index = pd.RangeIndex(pdf.index[0], pdf.index[-1] + 1, name="hour")
        hourly_pdf = (
            pdf.reindex(hourly_index, method="ffill")
            .assign(value=pdf["value"], flag=0)
            .reset_index()
        )
        anomalies.flag_impossible(hourly_pdf)
        hourly_pdf["median"] = hourly_pdf["value"][hourly_pdf["flag"] == 0].quantile(
            0.5
        )
        for test, _ in _ROLLING_TESTS[: stage_index + 1]:
            test(hourly_pdf)
        if stage_index >= STAGES.index("single_deltas"):
            hourly_pdf["ratio_spread"] = hourly_pdf["ratio_step"].quantile(
                0.75
            ) - hourly_pdf["ratio_step"].quantile(0.25)
            anomalies.flag_jumps(hourly_pdf, 1)
            anomalies.flag_jumps(hourly_pdf, -1)
        if stage_index >= STAGES.index("regions"):
            anomalies.flag_anomalous_regions(hourly_pdf)
        return hourly_pdf.reindex(columns=columns)

    return over_all_cores(df, key).groupBy(key).applyInPandas(screen_group, schema)


def _screen_in_blocks(
    df: DataFrame, key: str, stage_index: int, block_size: int
) -> DataFrame:
    hourly_df = _init_result_columns(
        _build_hourly_grid(df, key, block_size), (*_STATISTICS, *_JUMP_MEASURES)
    )
    hourly_df = _run_block_tests(
        hourly_df, key, block_size, [(anomalies.flag_impossible, 2)]
    )
    medians_df = _quantiles(hourly_df.where("flag = 0"), key, "value", median=0.5)
    hourly_df = _run_block_tests(
        attach(hourly_df, medians_df, [key]),
        key,
        block_size,
        _ROLLING_TESTS[: stage_index + 1],
    )
    if stage_index >= STAGES.index("single_deltas"):
        quartiles_df = _quantiles(hourly_df, key, "ratio_step", lower=0.25, upper=0.75)
        hourly_df = materialize(
            attach(
                hourly_df,
                quartiles_df.selectExpr(key, "upper - lower AS ratio_spread"),
                [key],
            ),
            "jumps",
        )
        hourly_df = _flag_jumps_in_blocks(
            _flag_jumps_in_blocks(hourly_df, key, block_size, 1), key, block_size, -1
        )
    if stage_index >= STAGES.index("regions"):
        hourly_df = _run_block_tests(
            hourly_df,
            key,
            block_size,
            [(anomalies.flag_anomalous_regions, 2 * REGION_RADIUS)],
        )
    return hourly_df


def _build_hourly_grid(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Insert rows for missing hours, one block at a time so that very long gaps do not create oversized arrays."""
    intervals_df = prefix_scan(df, [key], ["hour"], after={"_next": "hour"})
    return (
        intervals_df.withColumn("_last", expr("coalesce(_next - 1, hour)"))
        .withColumn("_start", expr(f"explode(sequence(hour, _last, {block_size}L))"))
        .withColumn(
            "_hour",
            expr(f"explode(sequence(_start, least(_start + {block_size - 1}, _last)))"),
        )
        .withColumns(
            {"value": expr("IF(_hour = hour, value, NULL)"), "hour": col("_hour")}
        )
        .select(*df.columns)
    )


def _apply_to_blocks(
    blocks_df: DataFrame,
    key: str,
    block_size: int,
    func: Callable[[pd.DataFrame], None],
    label: str,
) -> DataFrame:
    """Apply `func` in place to the rows of each `_block`, then drop the overlap rows from other blocks."""

    def process_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour", ignore_index=True)
        func(pdf)
        return pdf[np.floor_divide(pdf["hour"], block_size) == pdf["_block"]].drop(
            columns="_block"
        )

    schema = blocks_df.drop("_block").schema.toNullable()
    return materialize(
        blocks_df.groupBy(key, "_block").applyInPandas(process_block, schema), label
    )


def _run_block_tests(
    df: DataFrame, key: str, block_size: int, tests: Sequence[tuple[Callable, int]]
) -> DataFrame:
    def run_tests(pdf: pd.DataFrame) -> None:
        for test, _ in tests:
            test(pdf)

    overlap = sum(radius for _, radius in tests)
    block_ids = expr(
        f"explode(sequence(floor((hour - {overlap}) / {block_size}), floor((hour + {overlap}) / {block_size})))"
    )
    return _apply_to_blocks(
        df.withColumn("_block", block_ids),
        key,
        block_size,
        run_tests,
        "screened_blocks",
    )


def _quantiles(df: DataFrame, key: str, column: str, **quantiles: float) -> DataFrame:
    """Compute exact quantiles per series, interpolating each quantile `q` at rank `q * (n - 1)`."""
    counts_df = df.dropna(subset=[column]).groupBy(key, column).count()
    cumsum_df = prefix_scan(
        counts_df,
        [key],
        [column],
        running={"_through": "count"},
        total={"_all": "count"},
    )

    def build_quantile_sql(q: float) -> str:
        low, high = (
            f"min({column}) FILTER (WHERE _through > {round_fn}({q}D * (_all - 1)))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * ({q}D * (max(_all) - 1) % 1)"

    return cumsum_df.groupBy(key).agg(
        *named(**{name: build_quantile_sql(q) for name, q in quantiles.items()})
    )


def _flag_jumps_in_blocks(
    df: DataFrame, key: str, block_size: int, direction: int
) -> DataFrame:
    """Run the jump test on all blocks in parallel, seeding each with the last valid value before it.

    The initial seed is the nearest preceding unflagged, non-null value in the scan direction. If a
    pass flags a seed, the blocks are rescanned with updated seeds until the seeds converge.
    """
    block_id = floor(col("hour") / block_size).alias("_block")
    window = (
        Window.partitionBy(key)
        .orderBy(col("_block") * direction)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_seeds(flags_df: DataFrame) -> DataFrame:
        last_valid_hour = expr(
            f"max(hour * {direction}) FILTER (WHERE flag = 0 AND value IS NOT NULL) AS _kept"
        )
        block_ends_df = flags_df.groupBy(key, block_id).agg(last_valid_hour)
        seeds_df = block_ends_df.select(
            key, "_block", (F.max("_kept").over(window) * direction).alias("hour")
        )
        return materialize(seeds_df.dropna(subset=["hour"]), "walk_starts")

    seeds_df = compute_seeds(df)
    while True:
        blocks_df = stack([df.select("*", block_id), df.join(seeds_df, [key, "hour"])])
        flagged_df = _apply_to_blocks(
            blocks_df,
            key,
            block_size,
            lambda pdf: anomalies.flag_jumps(pdf, direction),
            "walked",
        )
        previous_seeds_df, seeds_df = seeds_df, compute_seeds(flagged_df)
        if seeds_df.exceptAll(previous_seeds_df).isEmpty():
            return flagged_df
