"""How jobs find their inputs, share results and get stored.

A job is a function `(spark, source, **options) -> DataFrame` that calls the jobs it builds on.
`source` is the folder of raw tables, or a `Source` that wraps it. Results stay lazy unless a job
asks for one with `saved`; from then on every job on the same `Source` reads that copy.
"""

import functools
import hashlib
import inspect
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wattledger.schema import TableSpec
from wattledger.scratch import materialize, run_concurrently
from wattledger.sources.folders import Folder
from wattledger.sources.raw import get_raw_path, read_raw, filter_by_years
from wattledger.sources.warehouse import Warehouse

type Job = Callable[..., DataFrame]
type SideTables = Callable[..., Mapping[TableSpec | str, DataFrame]]

LOOKUP_BYTES = 4 * 2**20


class Source:
    """A folder of raw tables, together with the results saved from it so far.

    `years` narrows every dated table. `tables` supplies DataFrames by name, in place of raw
    tables or of the results of jobs.
    """

    def __init__(
        self,
        folder: str | None = None,
        *,
        years: Collection[int] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.folder = None if folder is None else str(folder)
        self.years = years
        self.tables = dict(tables or {})
        self._lookups: dict[str, DataFrame] = {}
        self._results: dict[tuple, Future] = {}
        self._lock = threading.Lock()

    @staticmethod
    def of(source: "Source | str") -> "Source":
        return source if isinstance(source, Source) else Source(source)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Return a raw table with its declared columns and types."""
        table = (
            self.tables[name]
            if name in self.tables
            else read_raw(spark, self.folder, name)
        )
        return table if self.years is None else filter_by_years(table, self.years)

    def years_among(self, years: Collection[int] | None) -> Collection[int] | None:
        """Return those of some years that this source is narrowed to; `None` stands for all."""
        if years is None or self.years is None:
            return self.years if years is None else years
        return sorted(set(years) & set(self.years))

    def lookup(self, spark: SparkSession, name: str) -> DataFrame:
        """Return a raw table that does not grow, marked for broadcast if its files confirm that it is small."""
        if name not in self._lookups:
            table = self.read(spark, name)
            is_small = (
                name not in self.tables
                and Folder(spark, get_raw_path(self.folder, name)).size()
                <= LOOKUP_BYTES
            )
            self._lookups[name] = broadcast(table) if is_small else table
        return self._lookups[name]

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return the hand-kept code, spelling and layout rules."""
        return self.lookup(spark, "code_rules")

    def delivered_columns(self, spark: SparkSession, name: str) -> list[str]:
        """Return the columns that a raw table really has; `read` shows absent ones as null."""
        if name in self.tables:
            return self.tables[name].columns
        return spark.read.parquet(get_raw_path(self.folder, name)).columns

    def fingerprint(self, spark: SparkSession, names: Iterable[str]) -> str:
        """Return a label that stays the same only while the named raw tables and the chosen years do."""
        states = [
            (
                uuid.uuid4().hex
                if name in self.tables
                else Folder(spark, get_raw_path(self.folder, name)).fingerprint()
            )
            for name in names
        ]
        years = None if self.years is None else sorted(self.years)
        return hashlib.sha256(repr((self.folder, years, states)).encode()).hexdigest()

    def holds(self, step: Job, options: Mapping) -> bool:
        """Tell whether a result is supplied, saved or being saved."""
        return (not options and step.__name__ in self.tables) or _cache_key(
            step, options
        ) in self._results

    def result(self, spark: SparkSession, step: Job, options: Mapping) -> DataFrame:
        """Return a saved result, computing it once however many threads ask."""
        if not options and step.__name__ in self.tables:
            return self.tables[step.__name__]
        mine = Future()
        with self._lock:
            result = self._results.setdefault(_cache_key(step, options), mine)
        if result is mine:
            try:
                mine.set_result(self._save(spark, step, options))
            except BaseException as error:
                del self._results[_cache_key(step, options)]
                mine.set_exception(error)
        return result.result()

    def _save(self, spark: SparkSession, step: Job, options: Mapping) -> DataFrame:
        return materialize(step.compute(spark, self, **options), step.__name__)


def _cache_key(step: Job, options: Mapping) -> tuple:
    """Key a result by its step and options. Frames count by identity, and other values by how they print."""
    values = {
        name: value if isinstance(value, DataFrame) else repr(value)
        for name, value in options.items()
    }
    return step, frozenset(values.items())


def _without_defaults(step: Job, options: Mapping) -> dict:
    declared = inspect.signature(step).parameters
    return {
        name: value
        for name, value in options.items()
        if name not in declared or repr(value) != repr(declared[name].default)
    }


def saved(spark: SparkSession, source: Source, step: Job, **options) -> DataFrame:
    """Return a step's result from storage, for a caller that reads it more than once."""
    return source.result(spark, step, _without_defaults(step, options))


def saved_together(
    spark: SparkSession, source: Source, *steps: Job, **options
) -> list[DataFrame]:
    """Like `saved`, for several steps whose Spark work may overlap."""
    return run_concurrently(
        spark,
        *(functools.partial(saved, spark, source, step, **options) for step in steps),
    )


def _load_or_compute(
    step: Job, spark: SparkSession, source: Source, options: Mapping
) -> DataFrame:
    options = _without_defaults(step, options)
    return (
        source.result(spark, step, options)
        if source.holds(step, options)
        else step.compute(spark, source, **options)
    )


def step(compute: Job) -> Job:
    """Declare an intermediate result that jobs can share."""

    @functools.wraps(compute)
    def run(spark: SparkSession, source: Source | str, **options) -> DataFrame:
        return _load_or_compute(run, spark, Source.of(source), options)

    run.compute = compute
    return run


def job(
    columns: str,
    key: Sequence[str] = (),
    *,
    also_stores: SideTables | None = None,
    reads_warehouse: bool = False,
) -> Callable[[Job], Job]:
    """Declare a job by the columns and key of its result, which is cut down to those columns.

    The job gains the option `warehouse`. Given one, it checks its result against the declaration,
    replaces the stored table of its own name, and hands back the stored rows. It also replaces the
    reports and quarantines that `also_stores(spark, source, stored)` returns, passing on any options
    that this function names. A job with its own `warehouse` parameter does its own storing, unless
    it only `reads_warehouse`.
    """

    def declare(compute: Job) -> Job:
        table = TableSpec(compute.__name__, columns, tuple(key))
        stores_itself = (
            "warehouse" in inspect.signature(compute).parameters and not reads_warehouse
        )

        def declared_columns(
            spark: SparkSession, source: Source, **options
        ) -> DataFrame:
            return (
                compute(spark, source, **options)
                .select(*table.schema.names)
                .to(table.schema)
            )

        @functools.wraps(compute)
        def run(spark: SparkSession, source: Source | str, **options) -> DataFrame:
            source = Source.of(source)
            place = None if stores_itself else options.pop("warehouse", None)
            result = _load_or_compute(
                run,
                spark,
                source,
                {**options, "warehouse": place} if reads_warehouse else options,
            )
            if place is None:
                return result
            warehouse = Warehouse.of(spark, place)
            scope = {"report_year": source.years_among(options.get("years"))}
            stored = warehouse.replace(table, result, scope=scope)
            if also_stores:
                wanted = (
                    inspect.signature(also_stores).parameters.keys() & options.keys()
                )
                reports = also_stores(
                    spark, source, stored, **{name: options[name] for name in wanted}
                )
                warehouse.replace_all(reports, scope)
            return stored

        run.compute, run.table = declared_columns, table
        return run

    return declare
