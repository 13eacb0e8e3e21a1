"""Versioned table storage using the write-audit-publish pattern.

Each write goes to a new Parquet directory, `<table>/data/version=<id>`, and becomes visible once a
commit file, `<table>/commits/<number>.json`, references it. An interrupted job or failed validation
therefore leaves the previous version current, and a job can safely overwrite a table it is reading.
A run may `expire` its own replaced writes; `superseded` lists the rest for a retention policy.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import product
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from wattledger.schema import TableSpec
from wattledger.scratch import scratch_path, run_concurrently
from wattledger.sources.folders import Folder

type Partitions = Mapping[str, Collection | None]

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


def _build_partition_predicate(partitions: Partitions) -> Column:
    predicates = (
        col(column).isin(list(values))
        for column, values in partitions.items()
        if values is not None
    )
    return reduce(and_, predicates, lit(True))


def filter_partitions(df: DataFrame, partitions: Partitions) -> DataFrame:
    """Filter rows to the given values of each partition column; `None` matches all values."""
    return df.filter(_build_partition_predicate(partitions))


def _rebalance_for_write(
    df: DataFrame, partition_columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Rebalance to limit small files and skew, then sort by key for better compression and data skipping."""
    return df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *key_columns
    )


def _matches_partition_filter(path: str, partitions: Partitions) -> bool:
    partition_values = dict(part.split("=", 1) for part in path.split("/"))
    return all(
        values is None
        or unquote(partition_values[column]) in {str(value) for value in values}
        for column, values in partitions.items()
    )


def _cells(partitions: Partitions) -> set[frozenset]:
    """Expand a filter into partition specs (sets of column-value pairs), omitting unrestricted columns."""
    pairs_by_column = [
        [(column, str(value)) for value in values]
        for column, values in partitions.items()
        if values is not None
    ]
    return set(map(frozenset, product(*pairs_by_column)))


def _get_covered_partitions(commit: dict | None) -> set[frozenset]:
    return (
        {frozenset(spec.items()) for spec in commit.get("covers", [{}])}
        if commit
        else set()
    )


class Warehouse:
    """A collection of tables under one root directory. Assumes a single writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, str(root))
        self.root = self._folder.path
        self._written: dict[str, set[str]] = {}

    @staticmethod
    def of(spark: SparkSession, location: "Warehouse | str | None") -> "Warehouse":
        """Return the warehouse at `location`, defaulting to a new one in the run's scratch directory."""
        if isinstance(location, Warehouse):
            return location
        return Warehouse(spark, location or scratch_path(spark, "warehouse"))

    def _commit(self, name: str) -> dict | None:
        latest_path = self._folder.find_last(f"{name}/commits/*.json")
        return json.loads(self._folder.read_text(latest_path)) if latest_path else None

    def _current(self, name: str) -> dict:
        commit = self._commit(name)
        if commit is None:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        return commit

    def _publish(self, name: str, previous_commit: dict | None, commit: dict) -> None:
        number = previous_commit["number"] + 1 if previous_commit else 1
        self._folder.publish_text(
            f"{name}/commits/{number:012d}.json",
            json.dumps({**commit, "number": number}),
        )

    def _load(self, name: str, commit: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        if not commit["paths"]:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = f"{self.root}/{name}/data"
        options = CSV_OPTIONS if commit["format"] == "csv" else {}
        paths = [f"{base_path}/{path}" for path in commit["paths"]]
        df = self.spark.read.load(
            paths, commit["format"], schema, basePath=base_path, **options
        )
        return df.select(*schema.names)

    def has(self, name: str, label: str | None = None) -> bool:
        """Return whether a table exists and, if `label` is given, its latest commit has that label."""
        commit = self._commit(name)
        return commit is not None and label in (None, commit["label"])

    def label(self, name: str) -> str:
        return self._current(name)["label"]

    def covers(self, name: str, partitions: Partitions) -> bool:
        """Return whether all requested partitions have been loaded, including any that had no rows."""
        covered_specs = _get_covered_partitions(self._commit(name))
        return self.has(name) and all(
            any(covered <= spec for covered in covered_specs)
            for spec in _cells(partitions)
        )

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table with its declared schema, pruning partitions before listing files."""
        commit = self._current(name)
        paths = [
            path
            for path in commit["paths"]
            if _matches_partition_filter(path, partitions or {})
        ]
        return self._load(name, {**commit, "paths": paths})

    def locations(self, name: str) -> list[str]:
        """Return a table's current data directories, for use by external tools."""
        return [
            f"{self.root}/{name}/data/{path}" for path in self._current(name)["paths"]
        ]

    def superseded(self, name: str) -> list[str]:
        """Return the version directories that the table's current commit does not reference.

        These may include in-progress writes and versions still being read, so apply a retention period.
        """
        live_versions = {path.split("/")[0] for path in self._current(name)["paths"]}
        version_paths = self._folder.find(f"{name}/data/version=*")
        return [
            f"{self.root}/{path}"
            for path in version_paths
            if path.rsplit("/", 1)[1] not in live_versions
        ]

    def expire(self, name: str) -> None:
        """Delete a table's data directories that this instance wrote and later writes have superseded."""
        if not self._written.get(name):
            return
        live_paths = set(self._current(name)["paths"])
        live_versions = {path.split("/")[0] for path in live_paths}
        for path in self._written[name] - live_paths:
            version = path.split("/")[0]
            Folder(
                self.spark,
                f"{self.root}/{name}/data/{path if version in live_versions else version}",
            ).delete()
        self._written[name] &= live_paths

    def replace(
        self,
        table: TableSpec | str,
        df: DataFrame,
        *,
        partitions: Partitions | None = None,
        scope: Partitions | None = None,
        label: str = "",
        rebalance: bool = True,
        check_key: bool = True,
    ) -> DataFrame:
        """Overwrite a table, or only the selected partitions, and return the rows written.

        A `TableSpec` is validated before committing: its schema before the write, and its key against
        the written files, so that `df` is computed only once. A selected partition with no rows in
        `df` ends up empty. Input that is already clustered by partition does not need `rebalance`.
        If `df` was built from a subset of the data, such as certain years, `scope` records it for `covers`.
        """
        if isinstance(table, str):
            table = TableSpec(table, df.schema.toNullable().toDDL())
        table.require_columns(df)
        if not set(partitions or ()) <= set(table.partition_by):
            raise ValueError(
                f"{table.name} is partitioned by {table.partition_by}, not by {list(partitions)}"
            )
        previous_commit = self._commit(table.name)
        df = filter_partitions(df, partitions or {}).select(*table.schema.names)
        if table.partition_by and rebalance:
            df = _rebalance_for_write(df, table.partition_by, table.key)
        version = f"version=v{uuid.uuid4().hex}"
        df.write.partitionBy(*table.partition_by).parquet(
            f"{self.root}/{table.name}/data/{version}"
        )
        return self._put_in_force(
            table, previous_commit, version, partitions, scope, label, check_key
        )

    def replace_split(
        self, df: DataFrame, targets: Mapping[TableSpec, tuple[Column, Partitions]]
    ) -> None:
        """Overwrite partitions of several tables in one pass, routing rows by each table's condition.

        The tables must share partition columns, and each reads back only its own columns. Keys are not
        validated. There is no shuffle, so each task should contain rows for only a few partitions.
        """
        first_table = next(iter(targets))
        version = f"version=v{uuid.uuid4().hex}"
        previous_commits = {table: self._commit(table.name) for table in targets}
        for table in targets:
            table.require_columns(df.select(*table.schema.names))
        routes = (
            when(condition & _build_partition_predicate(partitions), table.name)
            for table, (condition, partitions) in targets.items()
        )
        columns = dict.fromkeys(
            name for table in targets for name in table.schema.names
        )
        routed_df = df.select(*columns, coalesce(*routes).alias("home")).filter(
            "home IS NOT NULL"
        )
        partition_columns = ["home", *first_table.partition_by]
        staging = f"{first_table.name}/staged-{uuid.uuid4().hex}"
        routed_df.sortWithinPartitions(
            *partition_columns, *first_table.key
        ).write.partitionBy(*partition_columns).parquet(f"{self.root}/{staging}")
        for table, (_, partitions) in targets.items():
            for staged_path in self._folder.find(f"{staging}/home={table.name}"):
                self._folder.rename(staged_path, f"{table.name}/data/{version}")
            self._put_in_force(
                table,
                previous_commits[table],
                version,
                partitions,
                None,
                "",
                check_key=False,
            )
        Folder(self.spark, f"{self.root}/{staging}").delete()

    def _put_in_force(
        self,
        table: TableSpec,
        previous_commit: dict | None,
        version: str,
        partitions: Partitions | None,
        scope: Partitions | None,
        label: str,
        check_key: bool,
    ) -> DataFrame:
        data_dir = f"{table.name}/data/"
        leaf_dirs = self._folder.find(
            "/".join(
                [data_dir + version, *(f"{column}=*" for column in table.partition_by)]
            )
        )
        paths = [leaf_dir.removeprefix(data_dir) for leaf_dir in leaf_dirs]
        commit = {
            "format": "parquet",
            "schema": table.schema.jsonValue(),
            "paths": paths,
            "label": label,
        }
        written_df = self._load(table.name, commit)
        if check_key:
            table.require_key(written_df)

        self._written.setdefault(table.name, set()).update(paths)
        covered_specs = _cells({**(scope or {}), **(partitions or {})})
        if previous_commit and partitions:
            paths = paths + [
                path
                for path in previous_commit["paths"]
                if not _matches_partition_filter(path, partitions)
            ]
            covered_specs |= _get_covered_partitions(previous_commit)
        self._publish(
            table.name,
            previous_commit,
            {**commit, "paths": paths, "covers": list(map(dict, covered_specs))},
        )
        return written_df

    def replace_all(
        self,
        tables: Mapping[TableSpec | str, DataFrame],
        scope: Partitions | None = None,
    ) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.replace, table, df, scope=scope)
                for table, df in tables.items()
            ),
        )

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV export and return its output directory."""
        previous_commit = self._commit(name)
        version = f"version=v{uuid.uuid4().hex}"
        output_dir = f"{self.root}/{name}/data/{version}"
        df.write.options(
            **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(output_dir)
        commit = {
            "format": "csv",
            "schema": df.schema.jsonValue(),
            "paths": [version],
            "label": "",
        }
        self._publish(name, previous_commit, commit)
        return output_dir
