"""Deduplicate passages across documents using a compacted de Bruijn graph.

Each window of words is an edge from its prefix to its suffix. If all occurrences of each edge on a path
continue the same way, the path is non-branching and only occurs as a whole, so one comparison covers all
its windows. Joining the branching edges back to their positions splits the texts into exactly those paths,
without a graph traversal (Minkin, Pham and Medvedev, 2017).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from wattledger.functions import evaluate_once, named
from wattledger.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    run_starts,
    word_hashes,
)
from wattledger.llm.documents import (
    WORD_PATTERN,
    total_span_length,
    document_key,
    merge_spans,
    hint_shuffle_hash,
    span,
    text_or_empty,
    join_document_results,
    remove_spans,
    extract_words,
)
from wattledger.llm.execution import limit_arrow_batch_bytes, store
from wattledger.operators.joins import attach


def remove_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are compared exactly, ignoring the whitespace between them, and are removed with their trailing
    whitespace. Matching uses the original input. Repeats within a document, or between rows with the
    same id, are kept. Null texts and texts with no matches are unchanged. Adds `n_removed` and
    `removed_words`, the removed ranges as zero-based word indices.
    """
    spans = (
        find_repeated_paths(docs, window)
        .groupBy("doc")
        .agg(merge_spans(collect_set("span")).alias("spans"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        words_with_whitespace = regexp_extract_all(
            "text", lit(rf"\s*+{WORD_PATTERN}\s*+"), 0
        )
        deduped_text = concat_ws(
            "", remove_spans(words_with_whitespace, result["spans"])
        )
        return {
            "text": when(result.isNull(), col("text")).otherwise(deduped_text),
            "n_removed": total_span_length(result["spans"]),
            "removed_words": coalesce(result["spans"], array()),
        }

    return join_document_results(
        docs, store(spans, "repeated_spans"), build_output_columns
    )


def find_repeated_paths(docs: DataFrame, window: int) -> DataFrame:
    """Return each `span` of words in a `doc` that matches a compacted path in an earlier document.

    `source_id` and `source_start` locate the path's first occurrence. The graph is built on 64-bit hashes,
    but occurrences are matched by the SHA-256 of their actual words, so a hash collision can only
    add a branch and never causes a false removal.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    segments = store(_find_candidate_segments(docs, window), "shared_stretches")
    # Deduplicate the segments first, since duplicates add nothing to the graph.
    distinct_segments = (
        segments.select("digest", "length", "passage")
        .distinct()
        .withColumn("read", monotonically_increasing_id())
    )
    paths = store(
        _build_compacted_paths(store(distinct_segments, "distinct_stretches"), window),
        "compacted_paths",
    )

    doc_span = span(col("offset") + col("start"), col("offset") + col("stop")).alias(
        "span"
    )
    occurrences = attach(segments, paths, ["digest"], "inner").select(
        "path", "doc", "doc_id", doc_span
    )
    first_occurrence = (
        "min(struct(doc.rank, doc_id AS source_id, span.start AS source_start))"
    )
    sources = (
        occurrences.groupBy("path")
        .agg(*named(first=first_occurrence, last="max(doc.rank)"))
        .filter("first.rank < last")
    )
    duplicates = attach(occurrences, sources, ["path"], "inner").filter(
        "doc.rank > first.rank"
    )
    return duplicates.select(
        "doc", "doc_id", "span", "first.source_id", "first.source_start"
    )


def _find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Extract the segments whose windows may be duplicated, to keep unique text out of the graph.

    Identical windows have the same minimizer, so no duplicate window is missed.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(
        "doc_id", document_key().alias("doc"), text_or_empty().alias("text")
    )
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, minimizer long, start long, stop long"
    runs = store(
        texts.drop("doc_id").mapInArrow(
            lambda batches: _compute_minimizers(batches, window), schema
        ),
        "minimizers",
    )
    shared_minimizers = (
        runs.groupBy("minimizer")
        .agg(expr("min(doc.rank) < max(doc.rank) AS is_shared"))
        .filter("is_shared")
    )
    candidates = attach(
        runs, store(shared_minimizers, "shared_minimizers"), ["minimizer"], "left_semi"
    ).groupBy("doc")
    spans = candidates.agg(
        merge_spans(collect_set(span(col("start"), col("stop")))).alias("spans")
    )

    candidate_docs = texts.join(
        hint_shuffle_hash(store(spans, "candidate_spans")), "doc"
    )
    segments = candidate_docs.select(
        "doc", "doc_id", _explode_passages(extract_words(), col("spans"))
    )
    return segments.select(
        "doc",
        "doc_id",
        "passage",
        *named(offset="start", length="stop - start", digest=_digest(col("passage"))),
    )


def _build_compacted_paths(segments: DataFrame, window: int) -> DataFrame:
    """Split segments where the graph branches. Each `path` is the digest of the words from `start` to `stop`."""
    words = split("passage", " ")
    hashed_segments = segments.select(
        "read", transform(words, lambda word: xxhash64(word)).alias("hashes")
    )
    # A segment boundary counts as a neighbor, so an edge that continues in only some occurrences is a branch.
    edges = hashed_segments.withColumn(
        "start", expr(f"explode(sequence(0, size(hashes) - {window}))")
    ).selectExpr(
        "read",
        "start",
        f"xxhash64(slice(hashes, start + 1, {window})) AS edge",
        "coalesce(get(hashes, start - 1), 0) AS before",
        f"coalesce(get(hashes, start + {window}), 0) AS after",
    )
    branch_flags = named(
        joins="min(before) < max(before)", forks="min(after) < max(after)"
    )
    junctions = store(
        edges.groupBy("edge").agg(*branch_flags).filter("joins OR forks"), "junctions"
    )
    split_points = attach(edges, junctions, ["edge"], "inner").selectExpr(
        "read",
        "explode(array(if(joins, start, NULL), if(forks, start + 1, NULL))) AS cut",
    )
    segments_with_splits = segments.join(
        split_points.groupBy("read").agg(collect_set("cut").alias("cuts")),
        "read",
        "left",
    )
    boundaries = expr(
        f"sort_array(array_union(array(0, length - {window - 1}), coalesce(cuts, array())))"
    )

    def to_spans(offsets: Column) -> Column:
        return transform(
            F.slice(offsets, 2, size(offsets) - 1),
            lambda end, i: span(offsets[i], end + window - 1),
        )

    paths = segments_with_splits.select(
        "digest", _explode_passages(words, evaluate_once(boundaries, to_spans))
    )
    return paths.select(
        "digest", "start", "stop", _digest(col("passage")).alias("path")
    )


def _explode_passages(words: Column, spans: Column) -> Column:
    """Explode spans into rows of `start`, `stop` and `passage`, the span's words joined by spaces."""

    def add_passage(all_words: Column, word_span: Column) -> Column:
        passage = concat_ws(
            " ",
            F.slice(
                all_words,
                word_span["start"] + 1,
                word_span["stop"] - word_span["start"],
            ),
        )
        return word_span.withField("passage", passage)

    return inline(
        evaluate_once(
            words,
            lambda all_words: transform(
                spans, lambda word_span: add_passage(all_words, word_span)
            ),
        )
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_minimizers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word span of each run of windows that share a minimizer (the smallest half-window hash)."""
    ngram_size = (window + 1) // 2
    for batch in batches:
        hashes, word_ids, lengths = word_hashes(batch["text"])
        ngram_hashes = _rolling_reduce(
            hashes[word_ids],
            ngram_size,
            lambda left, right: splitmix64_mix(splitmix64_mix(left) + right),
        )
        minimizers = _rolling_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        doc_offsets = lengths_to_offsets(lengths)
        valid_starts = np.flatnonzero(
            np.arange(len(doc_indices)) + window <= doc_offsets[doc_indices + 1]
        )
        run_offsets = run_starts(doc_indices[valid_starts], minimizers[valid_starts])
        first_windows = valid_starts[run_offsets]
        run_lengths = np.diff(run_offsets, append=len(valid_starts))
        start = first_windows - doc_offsets[doc_indices[first_windows]]
        runs = [
            batch["doc"].take(doc_indices[first_windows]),
            minimizers[first_windows].view(np.int64),
            start,
            start + run_lengths + window - 1,
        ]
        yield pa.record_batch(runs, ["doc", "minimizer", "start", "stop"])


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the width of overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
