"""Column expressions for word tokenisation, spans and document keys."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    flatten,
    get,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from wattledger.functions import ColumnOrName, as_column, evaluate_once

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(as_column(text), lit(""))


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def window_starts(length: Column, width: int) -> Column:
    """Return the zero-based start index of every sliding window of size `width` over `length` items."""
    return when(length >= width, sequence(lit(0), length - width)).otherwise(F.array())


def doc_id_sort_key() -> Column:
    """Return a sort key for `doc_id` that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def document_key(*extra_columns: str) -> Column:
    """Return a non-null key that identifies a document and sorts in document order.

    Rows must also match on `extra_columns` to be treated as the same document.
    """
    hash_inputs = [
        expr for name in ("text", *extra_columns) for expr in (isnull(name), col(name))
    ]
    return struct(
        doc_id_sort_key().alias("rank"), xxhash64(*hash_inputs).alias("digest")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame,
    doc_results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left-join `doc_results` to `docs` and add the columns returned by `build_columns`.

    `doc_results` must have at most one row per document, keyed by `doc`. `build_columns` receives that
    row as a struct, which is null for unmatched documents. All other columns of `docs` are unchanged.
    """
    key_column = unique_column_name(docs, "doc")
    result_column = unique_column_name(docs, "found")
    keyed = docs.withColumn(key_column, document_key() if key is None else key)
    result_structs = hint_shuffle_hash(
        doc_results.select(struct("*").alias(result_column))
    )
    joined = keyed.join(
        result_structs, col(key_column) == col(result_column)["doc"], "left"
    )
    return joined.withColumns(dict(build_columns(col(result_column)))).drop(
        key_column, result_column
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the rows of `docs` whose key is not in the `doc` column of `exclusions`."""
    key_column = unique_column_name(docs, "doc")
    keyed = docs.withColumn(key_column, document_key() if key is None else key)
    excluded_keys = exclusions.select(col("doc").alias(key_column))
    return keyed.join(hint_shuffle_hash(excluded_keys), key_column, "left_anti").drop(
        key_column
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Apply a shuffle hash hint to the narrow side of a join with document text.

    This side grows with the corpus, so it is shuffled rather than broadcast. A hash join avoids sorting the text.
    """
    return df.hint("shuffle_hash")


def span(start: Column, stop: Column) -> Column:
    """Return the half-open range from `start` to `stop`."""
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def merge_spans(spans: Column) -> Column:
    """Sort an array of spans and merge overlapping or adjacent ones. No span may be strictly nested in another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["stop"] < right["start"], lit(True))

        first_spans = F.filter(
            sorted_spans, lambda current, i: has_gap(get(sorted_spans, i - 1), current)
        )
        last_spans = F.filter(
            sorted_spans, lambda current, i: has_gap(current, get(sorted_spans, i + 1))
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["stop"]),
        )

    return evaluate_once(sort_array(spans), merge_sorted)


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of merged spans, or 0 if the array is null."""
    total = aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, current: acc + current["stop"] - current["start"],
    )
    return coalesce(total, lit(0))


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the array elements not covered by `spans`, which must already be merged."""

    def extract_gaps(array: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(array))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(array, start + 1, stop - start),
            )
        )

    return evaluate_once(items, extract_gaps)
