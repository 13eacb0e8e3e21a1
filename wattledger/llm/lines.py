"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wattledger.functions import evaluate_once, named
from wattledger.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    total_span_length,
    document_key,
    merge_spans,
    span,
    unique_column_name,
    text_or_empty,
    window_starts,
    join_document_results,
    remove_spans,
)
from wattledger.llm.execution import store
from wattledger.operators.joins import attach

MIN_LINES = 3
MIN_WORDS = 3


def delete_repeated_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of lines from `text` if they have at least `min_lines` lines or `min_words` words.

    A single paragraph can qualify. A shorter line, such as a closing brace or a heading, is kept unless
    it is part of a duplicate run or is an entire text that duplicates an earlier one.

    The first occurrence may start in an earlier document or earlier in the same one, and matching uses the
    original input. Lines are split on line feeds and trimmed before comparison. Blank lines neither count
    towards a run nor break it, and are removed if they fall inside a removed run. Texts without
    duplicates, including nulls, are unchanged. Adds `n_lines`, `n_removed_lines` and
    `removed_lines`, the zero-based ranges of removed lines.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(result["spans"]),
            "n_lines": when(text_or_empty() == "", 0)
            .otherwise(size(split("text", "\n")))
            .cast("long"),
            "n_removed_lines": total_span_length(result["spans"]),
            "removed_lines": coalesce(result["spans"], array()),
        }

    return join_document_results(
        docs, repeated_runs(docs, min_lines, min_words), build_output_columns
    )


def drop_repeated_lines(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Like `delete_repeated_lines`, but add no columns and drop documents that deduplication leaves without words."""
    modified_col = unique_column_name(docs, "cut")
    runs = repeated_runs(docs, min_lines, min_words)
    deduplicated = join_document_results(
        docs,
        runs,
        lambda result: {
            "text": _remove_lines(result["spans"]),
            modified_col: result.isNotNull(),
        },
    )
    return deduplicated.filter(
        ~col(modified_col) | col("text").rlike(WORD_PATTERN)
    ).drop(modified_col)


def repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the merged line `spans` of duplicate runs for each `doc` that has any.

    Every qualifying run contains a window, so identical runs have the same `winnowed` fingerprint at the
    same offset, and only repeated fingerprints are candidates. Each candidate is extended in both
    directions to every qualifying run of at most `min_lines` lines, then compared with the first occurrence
    of that extension. Even a run shared by a third of the corpus therefore costs only one comparison per
    copy. Longer duplicates are found by merging overlapping matches.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word")
    fingerprints = inline(winnowed(min_lines, min_words))
    positions = store(
        docs.select(document_key().alias("doc"), fingerprints), "line_fingerprints"
    )
    repeated = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )

    def build_extension(lines_before: int, length: int) -> Column:
        start = col("above") - lines_before
        context = col("around")
        lines = [get(context, start + offset) for offset in range(length)]
        meets_threshold = _meets_dedup_threshold(
            lines, col("lines_in_text"), min_lines, min_words
        )
        fields = named(
            extension=xxhash64(*(line["hash"] for line in lines)),
            span=span(lines[0]["line"], lines[-1]["line"] + 1),
        )
        return when(
            (start >= 0) & (start + length <= size(context)) & meets_threshold,
            struct(*fields),
        )

    extensions = array(
        *(
            build_extension(lines_before, length)
            for length in range(1, min_lines + 1)
            for lines_before in range(length)
        )
    )
    candidates = attach(positions, repeated, ["fingerprint"], "left_semi").select(
        "*", inline(extensions)
    )
    join_keys = ["fingerprint", "extension"]
    extended = candidates.filter("span IS NOT NULL").select(
        *join_keys, struct("doc", "span").alias("position")
    )
    extended = store(extended, "extended_runs")
    first_occurrences = extended.groupBy(*join_keys).agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    duplicates = (
        attach(extended, first_occurrences.filter("copies > 1"), join_keys, "inner")
        .filter("position > first")
        .select("position.*")
    )
    # A short run may be strictly contained in a longer one, so merge them line by line.
    lines = duplicates.selectExpr(
        "doc", "explode(sequence(span.start, span.stop - 1)) AS line"
    )
    spans = transform(collect_set("line"), lambda line: span(line, line + 1))
    return store(
        lines.groupBy("doc").agg(merge_spans(spans).alias("spans")), "repeated_runs"
    )


def winnowed(min_lines: int, min_words: int) -> Column:
    """Return the minimum line hash in each window of `text` (the last on ties), deduplicated by position.

    Windows vary in length: one starts at each line and ends as soon as it meets the deduplication threshold.
    Each element has the `fingerprint`, the context lines it can extend to (`around`) and how many precede it (`above`).
    """

    def select_fingerprints(lines: Column) -> Column:
        def find_min_hash_index(start: Column) -> Column:
            lookahead = [get(lines, start + offset) for offset in range(min_lines)]
            sort_keys = [
                struct(*named(hash=line["hash"], up=-start - offset))
                for offset, line in enumerate(lookahead)
            ]
            windows = (
                when(
                    (start + length <= size(lines))
                    & _meets_dedup_threshold(
                        lookahead[:length], size(lines), min_lines, min_words
                    ),
                    -array_min(array(*sort_keys[:length]))["up"],
                )
                for length in range(1, min_lines + 1)
            )
            return coalesce(*windows)

        def add_context(index: Column) -> Column:
            lines_before = least(index, lit(min_lines - 1))
            context = F.slice(lines, index - lines_before + 1, lines_before + min_lines)
            fields = named(
                fingerprint=lines[index]["hash"],
                around=context,
                above=lines_before,
                lines_in_text=size(lines),
            )
            return struct(*fields)

        indices = array_compact(
            transform(window_starts(size(lines), 1), find_min_hash_index)
        )
        return transform(array_distinct(indices), add_context)

    return evaluate_once(_hash_lines(min_words), select_fingerprints)


def _meets_dedup_threshold(
    run: list[Column], lines_in_text: Column, min_lines: int, min_words: int
) -> Column:
    word_count = sum(line["words"] for line in run)
    return (
        lit(len(run) == min_lines)
        | (word_count >= min_words)
        | (lines_in_text == len(run))
    )


def _hash_lines(min_words: int) -> Column:
    """Return the line number, hash and word count (capped at `min_words`) of each non-blank line."""

    def hash_line(content: Column, line_number: Column) -> Column:
        word_count = size(split(content, f"[{WHITESPACE}]+", min_words))
        return when(
            content != "",
            struct(*named(line=line_number, hash=xxhash64(content), words=word_count)),
        )

    trimmed_lines = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )
    return array_compact(transform(trimmed_lines, hash_line))


def _remove_lines(spans: Column) -> Column:
    remaining_text = array_join(remove_spans(split("text", "\n"), spans), "\n")
    return when(spans.isNull(), col("text")).otherwise(remaining_text)
