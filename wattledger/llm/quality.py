"""Document quality filtering: two fixed thresholds, then robust outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wattledger.functions import evaluate_once, named
from wattledger.llm.documents import (
    WORD_PATTERN,
    total_span_length,
    document_key,
    merge_spans,
    span,
    text_or_empty,
    window_starts,
    join_document_results,
    exclude_documents,
    extract_words,
)
from wattledger.llm.execution import store
from wattledger.llm.mcd import (
    chi_square_quantile,
    fit_mcd,
    shrink_fits,
    squared_mahalanobis_distance,
)
from wattledger.operators.joins import attach

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature, transformed to be roughly normal, to its minimum standard deviation. Without this
# floor, a single symbol or repeated phrase would be infinitely distant from a source that has none.
# None means the floor is estimated from the documents where the feature is nonzero.
FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": None,
    "sqrt(n_repeat_words / n_words)": None,
}
# Estimated spreads are clamped to this range so that identical values or heavy noise cannot dominate them.
SPREAD_LIMITS = (0.05, 0.15)
# Grouping columns for a document's peer groups, from most to least specific.
PEER_GROUP_LEVELS = (("lang", "source"), ("lang",), ())
PRIOR_PEERS = 40


def evaluate_quality(
    docs: DataFrame,
    *,
    false_positive_rate: float = 1e-6,
    prior_peers: float = PRIOR_PEERS,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `base_failed`, the Mahalanobis `distance` and a `kept` flag to each document.

    Documents with fewer than ten words (including null or empty text), or with over 20% of their words in
    repeated five-word windows, fail outright and have a null distance. The rest are compared with the
    minimum covariance determinant fit for their `lang` and `source`, with null as a regular group value.
    They are rejected above the distance that `false_positive_rate` of a normal population would exceed.

    Feature vectors are deduplicated before fitting, so duplicates cannot dominate a fit. Every group gets
    its own fit, however small. That fit is shrunk towards the language fit, which is in turn shrunk towards
    the corpus fit. Shrinkage is 50% at `prior_peers` vectors and decreases as the group grows.
    """
    result_columns = (*COUNT_COLUMNS, "base_failed", "distance", "kept")
    results = _compute_quality_results(docs, false_positive_rate, prior_peers)
    return join_document_results(
        docs,
        results,
        lambda result: {name: result[name] for name in result_columns},
        document_key(*PEER_GROUP_LEVELS[0]),
    )


def drop_low_quality(
    docs: DataFrame,
    *,
    false_positive_rate: float = 1e-6,
    prior_peers: float = PRIOR_PEERS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    rejected = _compute_quality_results(docs, false_positive_rate, prior_peers).filter(
        "NOT kept"
    )
    return exclude_documents(docs, rejected, document_key(*PEER_GROUP_LEVELS[0]))


def _compute_quality_results(
    docs: DataFrame, false_positive_rate: float, prior_peers: float
) -> DataFrame:
    scopes = [
        xxhash64(to_json(struct(lit(len(group_cols)), *group_cols)))
        for group_cols in PEER_GROUP_LEVELS
    ]
    doc_counts = docs.select(
        *named(
            doc=document_key(*PEER_GROUP_LEVELS[0]),
            scopes=array(*scopes),
            counts=_counts(),
        )
    )
    features = store(doc_counts, "text_statistics").select("doc", "scopes", "counts.*")
    features = features.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    features = features.withColumn(
        "x", expr(f"if(base_failed, NULL, array({', '.join(FEATURE_MIN_SPREADS)}))")
    )

    points = (
        features.filter("NOT base_failed")
        .select(explode("scopes").alias("scope"), "x")
        .distinct()
    )
    points = store(points, "statistic_vectors")
    fits = fit_mcd(
        points,
        _estimate_min_spreads(points.filter(col("scope") == scopes[-1]), prior_peers),
    )
    shrunk_fits = shrink_fits(
        fits,
        features.select("scopes").distinct(),
        len(PEER_GROUP_LEVELS),
        len(FEATURE_MIN_SPREADS),
        prior_peers,
    )
    scored = attach(features.distinct(), shrunk_fits, ["scopes"]).withColumn(
        "squared", squared_mahalanobis_distance(len(FEATURE_MIN_SPREADS))
    )
    is_outlier = col("squared") > chi_square_quantile(
        1 - false_positive_rate, len(FEATURE_MIN_SPREADS)
    )
    result_columns = named(
        distance=sqrt(F.abs("squared")), kept=~col("base_failed") & ~is_outlier
    )
    return scored.select("doc", *COUNT_COLUMNS, "base_failed", *result_columns)


def _estimate_min_spreads(points: DataFrame, prior_size: float) -> list[float]:
    """Fill in unset `FEATURE_MIN_SPREADS` values from the IQR, shrunk towards the midpoint of `SPREAD_LIMITS`."""
    low, high = SPREAD_LIMITS
    midpoint = (low + high) / 2

    def build_spread_expr(i: int) -> str:
        # Rounding keeps cardinality low enough to compute exact quartiles for a corpus of any size.
        q1, q3 = (
            f"percentile(round(nullif(x[{i}], 0), 3), {quantile})"
            for quantile in (0.25, 0.75)
        )
        spread = f"least(greatest(({q3} - {q1}) / 1.349, {low}D), {high}D)"
        n_nonzero = f"count_if(x[{i}] > 0)"
        return f"{midpoint}D + ({spread} - {midpoint}D) * zeroifnull(try_divide({n_nonzero}, {n_nonzero} + {prior_size}D))"

    spreads = (
        build_spread_expr(i) if min_spread is None else f"{min_spread}D"
        for i, min_spread in enumerate(FEATURE_MIN_SPREADS.values())
    )
    return list(points.selectExpr(*spreads).first())


def _counts() -> Column:
    text = text_or_empty()

    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{pattern}+"), 0), ""))

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_non_letters": count_matching_chars(r"[^\p{L}\s\p{M}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        struct(extract_words().alias("words"), lines_with_words.alias("lines")),
        build_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Texts without repeats skip the sort."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, index - 1)["hash"],
                get(sorted_windows, index + 1)["hash"],
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        return total_span_length(
            merge_spans(
                transform(starts, lambda start: span(start, start + REPEAT_WINDOW))
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, evaluate_once(sort_array(windows), count_covered_words)
        ).otherwise(0)

    def hash_window(start: Column) -> Column:
        return xxhash64(*(words[start + i] for i in range(REPEAT_WINDOW)))

    return evaluate_once(
        transform(window_starts(size(words), REPEAT_WINDOW), hash_window),
        count_from_hashes,
    )
