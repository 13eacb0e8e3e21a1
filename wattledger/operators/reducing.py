"""Grouped aggregation with user-defined rules per column and error isolation per group.

Rows are first counted by value, preserving each column's type, so a rule processes each distinct value
once regardless of its frequency. A rule is either a `FieldRule`, evaluated by Spark, or one of the `reducers`.
No task holds more than `VALUES_PER_TASK` distinct values of a group at once. The only exception is a reducer
with neither `quantiles` nor `commonest` when the scratch directory is accessible only through Hadoop.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import and_
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    map_filter,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from wattledger.errors import require_empty
from wattledger.functions import named
from wattledger.operators.joins import attach, over_all_cores, stack
from wattledger.operators.ordered import number_rows, prefix_scan
from wattledger.operators.reducers import (
    Fold,
    PagedValues,
    Reducer,
    GroupValues,
    as_reducer,
)
from wattledger.operators.voting import FieldRule, tally_votes, total_votes
from wattledger.scratch import materialize, scratch_path, run_concurrently
from wattledger.sources.task_files import StorageError, read_parquet, tasks_can_open

VALUES_PER_TASK = 100_000

type Rule = FieldRule | Reducer | Fold | Callable[[GroupValues], Any]

_PAGE_KEYS = ["_group", "_page_no"]


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Rule],
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate each group to a `row_count`, one value per column in `rules`, and an `errors` map keyed by column.

    If a rule fails or its result does not fit the column's type, the value is null and the error is recorded.
    An all-null column yields null with no error. Null keys are grouped like any other key. If `strict` is set,
    the first error found is raised instead.
    """
    tallies = tally_votes(
        df.select(*keys, *rules, lit(True).alias("_row")), keys, [*rules, "_row"]
    )
    results_df = resolve_tallies(
        materialize(tallies, "tallies"), keys, rules, row_count=total_votes("_row")
    )
    reduced_df = split_values_and_errors(results_df, list(rules))
    if strict:
        require_empty(
            explode_errors(reduced_df, keys).limit(1), "A group could not be reduced"
        )
    return reduced_df


def explode_errors(reduced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the `errors` map into one row per failure, with `column_name` and `message`."""
    return reduced_df.select(*keys, explode("errors").alias("column_name", "message"))


def format_errors() -> Column:
    """Format `errors` as sorted, pipe-delimited `column=message` pairs, or null if there are none."""
    entries_sql = "sort_array(transform(map_entries(errors), error -> error.key || '=' || error.value))"
    return F.expr(f"nullif(array_join({entries_sql}, '|'), '')")


def resolve_tallies(
    tallies: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Rule],
    **totals: Column | str,
) -> DataFrame:
    """Reduce materialized `tally_votes` output to `struct(value, error, votes)` per group and column, plus `totals`."""
    reducers = {
        column: as_reducer(rule)
        for column, rule in rules.items()
        if not isinstance(rule, FieldRule)
    }

    def build_aggregate(column: str) -> Column:
        if column not in reducers:
            return rules[column].choose(column)
        tally_struct = struct(col(column).alias("value"), "_votes", "_end", "_page")
        return sort_array(collect_list(when(col(column).isNotNull(), tally_struct)))

    def build_result(column: str) -> Column:
        value = col(column)["held"]
        votes = col(column)["votes"]
        if column in reducers:
            all_votes = coalesce(array_max(value["_end"]), votes)
            return _apply_reducer(
                reducers[column], value, tallies.schema[column].dataType
            ).withField("votes", all_votes)
        return struct(
            *named(
                value=value,
                error=when(value.isNull() & (votes > 0), rules[column].error),
                votes=votes,
            )
        )

    aggs = {
        column: struct(*named(held=build_aggregate(column), votes=total_votes(column)))
        for column in rules
    }
    aggregated_df = (
        _compact_skewed_groups(tallies, keys, reducers)
        .groupBy(*keys)
        .agg(*named(**totals, **aggs))
    )
    return aggregated_df.withColumns({column: build_result(column) for column in rules})


def split_values_and_errors(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpack `resolve_tallies` result structs into plain values and an `errors` map keyed by failed column."""
    messages = create_map(
        *(expr for column in columns for expr in (lit(column), col(column)["error"]))
    )
    errors = map_filter(
        messages.cast("map<string, string>"), lambda _, message: message.isNotNull()
    )
    return results_df.withColumns(
        {"errors": errors, **{column: col(column)["value"] for column in columns}}
    )


def _compact_skewed_groups(
    tallies: DataFrame, keys: Sequence[str], reducers: Mapping[str, Reducer | Fold]
) -> DataFrame:
    """Compact each skewed group to only the tallies its reducer needs, or to one tally per `_page`."""
    spark = tallies.sparkSession
    base_df = tallies.selectExpr("*", "bigint(NULL) AS _end", "binary(NULL) AS _page")
    compactors = {}
    for column, reducer in reducers.items():
        if isinstance(reducer, Fold):
            compactors[column] = partial(_summarise_pages, fold=reducer)
        elif reducer.quantiles or reducer.commonest:
            compactors[column] = partial(_select_required_tallies, reducer=reducer)
        elif tasks_can_open(folder := scratch_path(spark, "value_pages")):
            compactors[column] = partial(_write_pages, folder=folder)
    if not compactors:
        return base_df
    # Add a constant join key so that a table with no grouping keys is treated as a single group.
    base_df = base_df.withColumn("_all", lit(0))
    join_keys = [*keys, "_all"]
    sizes_df = base_df.groupBy(*join_keys).agg(
        sum(map(count, compactors)).alias("_values")
    )
    skewed_df = sizes_df.where(col("_values") > VALUES_PER_TASK).withColumn(
        "_group", monotonically_increasing_id()
    )
    skewed_df = materialize(skewed_df.drop("_values"), "crowded_groups")
    if skewed_df.isEmpty():
        return base_df
    joined_df = attach(base_df, skewed_df, join_keys)
    passthrough_df = joined_df.where(
        isnull("_group") | reduce(and_, map(isnull, compactors))
    )

    def compact_column(column: str) -> DataFrame:
        column_df = joined_df.where(isnotnull("_group") & isnotnull(column))
        return compactors[column](column_df.select("_group", column, "_votes"), column)

    compacted_df = stack(
        run_concurrently(
            spark, *(partial(compact_column, column) for column in compactors)
        )
    )
    return stack([passthrough_df, compacted_df.join(skewed_df, "_group")])


def _select_required_tallies(
    tallies: DataFrame, column: str, reducer: Reducer
) -> DataFrame:
    """Select the tallies a reducer declares it needs, each with its cumulative count within the group as `_end`."""
    cumsum_df = prefix_scan(
        tallies,
        ["_group"],
        [column],
        running={"_end": "_votes"},
        total={"_total": "_votes"},
    )
    ranks = (
        f"{float(quantile)}D * (_total - 1)" for quantile in (0, 1, *reducer.quantiles)
    )
    selected_df = cumsum_df.where(
        " OR ".join(
            f"_end - _votes <= ceil({rank}) AND floor({rank}) < _end" for rank in ranks
        )
    )
    if reducer.commonest:
        frequency_rank = row_number().over(
            Window.partitionBy("_group").orderBy(desc("_votes"), column)
        )
        top_values_df = cumsum_df.withColumn("_place", frequency_rank).where(
            col("_place") <= reducer.commonest
        )
        selected_df = selected_df.unionByName(top_values_df.drop("_place")).distinct()
    return selected_df.drop("_total")


def _assign_pages(tallies: DataFrame, column: str) -> DataFrame:
    """Rank each group's distinct values, split them into contiguous pages, and repartition by page."""
    ranked_df = number_rows(tallies, ["_group"], [column], "_rank")
    return over_all_cores(
        ranked_df.withColumn("_page_no", F.expr(f"(_rank - 1) DIV {VALUES_PER_TASK}")),
        *_PAGE_KEYS,
    )


def _aggregate_page_tallies(
    paged_df: DataFrame, column: str, page: Column
) -> DataFrame:
    """Aggregate each page to a single tally with its maximum value and total votes."""
    return paged_df.groupBy(*_PAGE_KEYS).agg(
        *named(**{column: F.max(column)}, _votes="sum(_votes)", _page=page)
    )


def _summarise_pages(tallies: DataFrame, column: str, fold: Fold) -> DataFrame:
    """Compute each page's partial aggregate and store the pickled `(summary, error)` pair in `_page`."""

    def summarise_batch(pages: pa.Array) -> pa.Array:
        results = (
            _try_call(fold.summarise, GroupValues(*page))
            for page in _unpack_struct_arrays(pages)
        )
        return pa.array(map(cloudpickle.dumps, results), pa.binary())

    pages_df = _aggregate_page_tallies(
        _assign_pages(tallies, column),
        column,
        sort_array(collect_list(struct(column, "_votes"))),
    )
    return pages_df.withColumn("_page", arrow_udf(summarise_batch, "binary")("_page"))


def _write_pages(tallies: DataFrame, column: str, folder: str) -> DataFrame:
    """Write each page to its own Parquet partition and store the partition path in `_page`."""
    paged_df = _assign_pages(tallies, column)
    paged_df.write.partitionBy(*_PAGE_KEYS).parquet(folder)
    path = format_string("%s/_group=%s/_page_no=%s", lit(folder), *_PAGE_KEYS)
    return _aggregate_page_tallies(
        tallies.sparkSession.read.schema(paged_df.schema).parquet(folder),
        column,
        path.cast("binary"),
    )


def _read_page(value_type: pa.DataType, path: bytes) -> GroupValues:
    page = read_parquet(path.decode()).sort_by("_rank")
    (values,) = page.drop_columns(["_votes", "_rank"]).columns
    return GroupValues(values.cast(value_type).to_pylist(), page["_votes"].to_pylist())


def _unpack_struct_arrays(arrays: pa.Array) -> Iterator[list[list]]:
    """Convert each array of structs to one Python list per field."""
    fields = [field.to_pylist() for field in arrays.values.flatten()]
    return (
        [field[start:end] for field in fields]
        for start, end in pairwise(arrays.offsets.to_pylist())
    )


def _try_call(func: Callable, *args) -> tuple[Any, str | None]:
    """Call `func` and return `(result, error)`. Memory and storage errors propagate so that Spark retries the task."""
    try:
        return func(*args), None
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        return None, str(error) or type(error).__name__


def _load_page_summary(page: bytes) -> Any:
    summary, error = cloudpickle.loads(page)
    if error:
        raise ValueError(error)
    return summary


def _apply_reducer(
    reducer: Reducer | Fold, tallies: Column, input_type: DataType
) -> Column:
    """Apply a reducer to each array of sorted tallies and return `struct(value, error)`."""
    value_type = DataType.fromDDL(reducer.returns) if reducer.returns else input_type
    arrow_type = to_arrow_type(value_type)
    read_page = partial(_read_page, to_arrow_type(input_type))

    def reduce_group(
        distinct: list,
        counts: list[int],
        ends: list[int | None],
        pages: list[bytes | None],
    ) -> Any:
        if not distinct:
            return None
        if pages[0] is None:
            result = reducer.function(GroupValues(distinct, counts, ends[0] and ends))
        elif isinstance(reducer, Fold):
            result = reducer.finish(
                reduce(reducer.merge, map(_load_page_summary, pages))
            )
        else:
            result = reducer.function(PagedValues(pages, counts, read_page))
        cast_result = pa.scalar(result, arrow_type).as_py()
        if pa.types.is_integer(arrow_type) and cast_result != result:
            raise TypeError(f"{result!r} is no whole number")
        return cast_result

    def reduce_batch(groups: pa.Array) -> pa.Array:
        results = [
            _try_call(reduce_group, *group) for group in _unpack_struct_arrays(groups)
        ]
        return pa.array(results, pa.struct({"value": arrow_type, "error": pa.string()}))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for the value and again for the error.
    result_type = StructType().add("value", value_type).add("error", "string")
    return arrow_udf(reduce_batch, result_type).asNondeterministic()(tallies)
