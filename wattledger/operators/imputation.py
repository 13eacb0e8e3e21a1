"""Imputing gaps in hourly series with the low-rank, autoregressive model in `low_rank`.

Series share information only through Gram matrices over cycles and hours, which have a fixed size and
are additive across series. A block with few series is therefore fitted within one task. Larger blocks are
fitted together, with one distributed pass over their cohorts per iteration. Both paths give the same estimates.
"""

import math
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby

import numpy as np
import pandas as pd
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    expr,
    floor,
    isnan,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from wattledger.functions import named
from wattledger.operators.joins import (
    attach,
    broadcast_if_small,
    over_all_cores,
    stack,
    with_group_values,
)
from wattledger.operators.low_rank import (
    HISTORY_SIZE,
    LOW_RANK_METHODS,
    Cohort,
    Fit,
    SeriesTensorizer,
    gap_estimates,
)
from wattledger.scratch import materialize

SERIES_PER_TASK = 64
DAYS_PER_SEGMENT = 400
# Time zone changes can shift a few hours across a year boundary; the margin keeps them in that year's segment.
SEGMENT_MARGIN_DAYS = 16
TOLERANCE = 1e-7
MAX_ITERATIONS = 300
# Maximum total model size for the blocks fitted together, which is enough for 48 years of daily cycles.
BROADCAST_BYTES = 128 * 2**20
REDUCE_CHUNK_SIZE = 2**16
# A task processes its cohorts sequentially and sums their reports, so fewer, longer tasks shuffle less data.
COHORTS_PER_TASK = 64
PASSES_PER_CHECKPOINT = 40

_COHORT_KEYS = ["_fit", "_cohort"]
_COHORT_SCHEMA = "_fit bigint, _cohort bigint, cycles bigint, observed binary, gaps binary, steps array<binary>"
_ESTIMATES_SCHEMA = "_fit bigint, _cohort bigint, estimates binary"
# One iteration uses all cores, so concurrent ones would only evict each other's cached cohorts.
_ITERATION_LOCK = threading.Lock()


@dataclass(frozen=True)
class ImputerSetting:
    """Imputation settings, including the low-rank `method` and the autoregressive `lags` in hours.

    Series are reshaped into cycles of `cycle_hours`, of which the first and last may be incomplete.
    Each year's cycles are split into `blocks` consecutive blocks, which are fitted separately.
    """

    method: str = "tubal"
    lags: Sequence[int] = (1,)
    cycle_hours: int = 24
    blocks: int = 1
    tolerance: float = TOLERANCE
    max_iterations: int = MAX_ITERATIONS

    def __post_init__(self) -> None:
        if self.method not in LOW_RANK_METHODS:
            raise ValueError(
                f"The method is one of {list(LOW_RANK_METHODS)}, not {self.method!r}"
            )
        if not self.lags or min(*self.lags, self.cycle_hours, self.blocks) < 1:
            raise ValueError(
                "There is at least one lag, and lags, cycles and blocks count from 1"
            )
        object.__setattr__(self, "lags", tuple(sorted(set(self.lags))))

    def fit(self, block: Row | pd.Series) -> Fit:
        shape = int(block["_series"]), int(block["_cycles"]), self.cycle_hours
        return Fit(shape, self.method, self.tolerance, self.max_iterations)


def impute_low_rank(
    hourly_df: DataFrame,
    key: str,
    year: str,
    setting: ImputerSetting = ImputerSetting(),
    series_per_task: int = SERIES_PER_TASK,
) -> DataFrame:
    """Add an `estimate` column: the positive `value` where present, otherwise the model's estimate.

    `hourly_df` has one row per `key` and `hour`, and a `local_hour` that counts hours in local time.
    Each `year` is fitted independently on all of its series. A fit iterates until it changes by no more
    than the tolerance, in standard deviations; `iterations` and `converged` record the outcome.
    Results are deterministic. `hourly_df` is read more than once.
    """
    assigned, blocks = _assign_blocks(hourly_df, key, year, setting)
    schema = f"{hourly_df.schema.toNullable().toDDL()}, estimate double, iterations int, converged boolean"
    columns = [*hourly_df.columns, "estimate", "iterations", "converged"]

    def impute_block(rows: pd.DataFrame) -> pd.DataFrame:
        tensorizer = SeriesTensorizer(rows, key, setting.cycle_hours)
        fit = setting.fit(rows.iloc[0])
        steps = []
        cohort = Cohort(tensorizer.observed, setting.lags)
        while not fit.is_finished:
            step, report = cohort.advance(fit.move, steps)
            steps = [*steps, step][-HISTORY_SIZE:]
            fit.learn(report)
        return tensorizer.estimates(
            cohort.completed(steps[-1][0]), fit.iterations, fit.converged
        )[columns]

    def fill_gaps(gaps: pd.DataFrame, estimates: pd.DataFrame) -> pd.DataFrame:
        return gaps.sort_values([key, "hour"]).assign(
            estimate=np.frombuffer(estimates["estimates"].iloc[0])
        )[columns]

    is_large = col("_series") > series_per_task
    results = [
        over_all_cores(assigned.where(~is_large), "_fit")
        .groupBy("_fit")
        .applyInPandas(impute_block, schema)
    ]
    # Safe to collect: the number of blocks is bounded by the date range.
    large_blocks = blocks.where(is_large).collect()
    model_bytes = max(
        (
            8 * row["_cycles"] * (row["_cycles"] + setting.cycle_hours**2)
            for row in large_blocks
        ),
        default=1,
    )
    for batch in batched(large_blocks, max(BROADCAST_BYTES // model_bytes, 1)):
        fits = {row["_fit"]: setting.fit(row) for row in batch}
        cohort_id = pmod(xxhash64(key), ceil(col("_series") / series_per_task))
        rows = assigned.where(col("_fit").isin(list(fits))).withColumn(
            "_cohort", cohort_id
        )
        estimates = _fit_all_blocks(
            _pack_series_runs(rows, key), key, fits, setting, series_per_task
        )
        for name in ("iterations", "converged"):
            rows = rows.withColumn(
                name,
                _lookup_by_fit(
                    {fit_id: getattr(fit, name) for fit_id, fit in fits.items()}
                ),
            )
        # Observed values are used as is, so only the gaps need to be cogrouped with their cohort's estimates.
        is_gap = isnull("value") | isnan("value")
        gaps = rows.where(is_gap).groupBy(*_COHORT_KEYS)
        results.append(
            gaps.cogroup(estimates.groupBy(*_COHORT_KEYS)).applyInPandas(
                fill_gaps, schema
            )
        )
        results.append(
            rows.where(~is_gap)
            .withColumn("estimate", col("value").cast("double"))
            .select(*columns)
        )
    return stack(results)


def _assign_blocks(
    hourly_df: DataFrame, key: str, year: str, setting: ImputerSetting
) -> tuple[DataFrame, DataFrame]:
    """Return the hourly rows joined with their series' `_level` and block metadata, and the table of blocks.

    A block has an id, `_fit`, along with `_series`, `_first_cycle` and `_cycles`. An hour dated far outside
    its year is assigned to a separate segment, so no tensor spans much more than a year.
    """
    segment_keys = [year, "_stretch"]
    cycle = f"floor(local_hour / {setting.cycle_hours})"
    day_of_year = f"floor(local_hour / 24) - unix_date(make_date({year}, 1, 1))"
    segmented = hourly_df.withColumn(
        "_stretch",
        expr(f"floor(({day_of_year} + {SEGMENT_MARGIN_DAYS}) / {DAYS_PER_SEGMENT})"),
    )
    extents = named(
        low="min(value)", high="max(value)", first=f"min({cycle})", last=f"max({cycle})"
    )
    series = materialize(
        segmented.groupBy(key, *segment_keys).agg(*extents), "imputed_series"
    )
    levels = series.groupBy(key, year).agg(
        *named(_level="(ln(min(low)) + ln(max(high))) / 2")
    )

    def block_index_sql(cycle_expr: str) -> str:
        return f"({cycle_expr} - start) * {setting.blocks} DIV span"

    def first_cycle_sql(block_expr: str) -> str:
        return f"(start + ceil(({block_expr}) * span / {setting.blocks}))"

    spans = with_group_values(
        series, segment_keys, start="min(first)", span="max(last) - min(first) + 1"
    )
    series_blocks = spans.selectExpr(
        "*",
        f"explode(sequence({block_index_sql('first')}, {block_index_sql('last')})) AS block",
    )
    bounds = named(
        _first_cycle=first_cycle_sql("block"),
        _cycles=f"{first_cycle_sql('block + 1')} - {first_cycle_sql('block')}",
    )
    block_sizes = (
        series_blocks.groupBy(*segment_keys, *bounds)
        .agg(count("*").alias("_series"))
        .where("_cycles > 0")
    )
    blocks = materialize(
        block_sizes.withColumn("_fit", xxhash64(*segment_keys, "_first_cycle")),
        "imputed_blocks",
    )
    with_levels = attach(segmented, broadcast_if_small(levels), [key, year])
    with_blocks = attach(with_levels, broadcast_if_small(blocks), segment_keys, "inner")
    return (
        with_blocks.where(f"{cycle} - _first_cycle BETWEEN 0 AND _cycles - 1"),
        blocks,
    )


def _deserialize_step(numbers: bytes) -> np.ndarray:
    return np.array(np.split(np.frombuffer(numbers), 2))


def _deserialize_cohort(
    cycles: int, observed: bytes, setting: ImputerSetting
) -> Cohort:
    return Cohort(
        np.frombuffer(observed).reshape(-1, cycles, setting.cycle_hours), setting.lags
    )


def _lookup_by_fit(values: Mapping[int, int | bool]) -> Column:
    return create_map(*map(lit, chain.from_iterable(values.items())))[col("_fit")]


def _pack_series_runs(df: DataFrame, key: str) -> DataFrame:
    """Pack each series into one row per batch to avoid shuffling and sorting individual hourly rows.

    Times are delta-encoded so that they compress well.
    """
    series_cols = [*_COHORT_KEYS, key, "_level", "_first_cycle", "_cycles"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            group_ids = batch.groupby(["_fit", key], dropna=False).ngroup().to_numpy()
            runs = np.split(
                np.argsort(group_ids, stable=True), np.bincount(group_ids).cumsum()[:-1]
            )
            times, values = (
                batch[["hour", "local_hour"]].to_numpy(np.int64),
                batch["value"].astype(float).to_numpy(),
            )
            yield batch.iloc[[run[0] for run in runs]][series_cols].assign(
                _times=[
                    np.diff(times[run], axis=0, prepend=0).tobytes() for run in runs
                ],
                _values=[values[run].tobytes() for run in runs],
            )

    schema = f"{df.select(*series_cols).schema.toNullable().toDDL()}, _times binary, _values binary"
    return df.select(*series_cols, "hour", "local_hour", "value").mapInPandas(
        pack, schema
    )


def _build_cohort_rows(
    key: str, setting: ImputerSetting, runs: Iterator[Row]
) -> Iterator[tuple]:
    """Combine packed runs, which must be sorted by cohort, into one `_COHORT_SCHEMA` row per cohort."""
    for cohort_key, cohort_runs in groupby(
        runs, key=lambda run: (run["_fit"], run["_cohort"])
    ):
        series = pd.DataFrame([run.asDict() for run in cohort_runs]).astype(
            {"_level": float}
        )
        time_deltas = (
            np.frombuffer(times, np.int64).reshape(-1, 2)
            for times in series.pop("_times")
        )
        hour, local_hour = np.concatenate(
            [deltas.cumsum(axis=0) for deltas in time_deltas]
        ).T
        values = list(map(np.frombuffer, series.pop("_values")))
        hourly_rows = series.take(series.index.repeat(list(map(len, values))))
        hourly_rows = hourly_rows.assign(
            hour=hour, local_hour=local_hour, value=np.concatenate(values)
        )
        tensorizer = SeriesTensorizer(hourly_rows, key, setting.cycle_hours)
        yield *cohort_key, tensorizer.observed.shape[
            1
        ], tensorizer.observed.tobytes(), tensorizer.gaps().tobytes(), []


def _fit_all_blocks(
    runs: DataFrame,
    key: str,
    fits: Mapping[int, Fit],
    setting: ImputerSetting,
    series_per_task: int,
) -> DataFrame:
    """Run all fits to completion and return the `estimates` for each cohort's gaps.

    Cohorts stay in their partitions, cached with their latest steps, so an iteration shuffles only its reports.
    Broadcast updates are retained so that a lost executor's cohorts can be recomputed from the last checkpoint.
    """
    spark, active_fits, results = runs.sparkSession, dict(fits), []
    *offsets, num_cohorts = accumulate(
        (math.ceil(fit.shape[0] / series_per_task) for fit in fits.values()), initial=0
    )
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_cohorts, cores * math.ceil(num_cohorts / (cores * COHORTS_PER_TASK))
    )
    partition_id = floor(
        (_lookup_by_fit(dict(zip(fits, offsets))) + col("_cohort"))
        * num_tasks
        / num_cohorts
    ).cast("int")
    partitioned = runs.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        *_COHORT_KEYS
    )
    cohorts = partitioned.rdd.mapPartitions(partial(_build_cohort_rows, key, setting))
    cached = []
    broadcasts = []
    with _ITERATION_LOCK:
        try:
            while active_fits:
                updates = {fit_id: fit.move for fit_id, fit in active_fits.items()}
                broadcasts.append(
                    spark.sparkContext.broadcast(cloudpickle.dumps(updates))
                )
                iteration_rdd = cohorts.mapPartitions(
                    partial(_advance_cohorts, broadcasts[-1], setting)
                )
                cached.append(iteration_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                for fit_id, report in _sum_reports_by_fit(
                    _filter_by_kind(iteration_rdd, "report")
                ).items():
                    active_fits[fit_id].learn(report)
                broadcasts[-1].unpersist()
                if len(cached) > 1:
                    cached.pop(0).unpersist()

                cohorts = _filter_by_kind(iteration_rdd, "cohort")
                if finished := {
                    fit_id for fit_id, fit in active_fits.items() if fit.is_finished
                }:
                    estimates = cohorts.mapPartitions(
                        partial(_estimate_gaps, finished, setting)
                    )
                    results.append(
                        materialize(
                            spark.createDataFrame(estimates, _ESTIMATES_SCHEMA),
                            "gap_estimates",
                        )
                    )
                    active_fits = {
                        fit_id: fit
                        for fit_id, fit in active_fits.items()
                        if fit_id not in finished
                    }
                if active_fits and len(broadcasts) == PASSES_PER_CHECKPOINT:
                    unfinished = spark.createDataFrame(cohorts, _COHORT_SCHEMA).where(
                        col("_fit").isin(list(active_fits))
                    )
                    cohorts = (
                        materialize(unfinished, "cohorts")
                        .repartitionById(num_tasks, partition_id)
                        .rdd
                    )
                    while broadcasts:
                        broadcasts.pop().destroy()
        finally:
            for iteration_rdd in cached:
                iteration_rdd.unpersist()
            for broadcast in broadcasts:
                broadcast.destroy()
    return stack(results)


def _advance_cohorts(
    moves: Broadcast, setting: ImputerSetting, cohorts: Iterator[tuple]
) -> Iterator[tuple[str, tuple]]:
    """Advance each active `cohort` one step, then emit this task's `report` for each fit in chunks keyed by offset."""
    updates, sums = cloudpickle.loads(moves.value), {}
    for fit_id, cohort_id, cycles, observed, gaps, steps in cohorts:
        if fit_id in updates:
            step, report = _deserialize_cohort(cycles, observed, setting).advance(
                updates[fit_id], list(map(_deserialize_step, steps))
            )
            sums[fit_id] = sums.get(fit_id, 0) + report
            yield "cohort", (
                fit_id,
                cohort_id,
                cycles,
                observed,
                gaps,
                [*steps, step.tobytes()][-HISTORY_SIZE:],
            )
    for fit_id, report in sums.items():
        for offset in range(0, len(report), REDUCE_CHUNK_SIZE):
            yield "report", (
                (fit_id, offset),
                report[offset : offset + REDUCE_CHUNK_SIZE],
            )


def _estimate_gaps(
    fits: Collection[int], setting: ImputerSetting, cohorts: Iterator[tuple]
) -> Iterator[tuple]:
    for fit_id, cohort_id, cycles, observed, gaps, steps in cohorts:
        if fit_id in fits:
            completed = _deserialize_cohort(cycles, observed, setting).completed(
                _deserialize_step(steps[-1])[0]
            )
            yield fit_id, cohort_id, gap_estimates(
                np.frombuffer(gaps).reshape(3, -1), completed
            ).tobytes()


def _filter_by_kind(rdd: RDD, kind: str) -> RDD:
    return rdd.filter(lambda item: item[0] == kind).values()


def _sum_reports_by_fit(chunks: RDD) -> dict[int, np.ndarray]:
    sums = chunks.reduceByKey(np.add).collectAsMap()
    by_fit = groupby(sorted(sums), key=lambda chunk_key: chunk_key[0])
    return {
        fit_id: np.concatenate([sums[chunk_key] for chunk_key in chunk_keys])
        for fit_id, chunk_keys in by_fit
    }
