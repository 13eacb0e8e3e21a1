"""Character n-gram TF-IDF vectors for names, in a compressed form that preserves dot products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    count,
    desc,
    expr,
    lit,
    map_keys,
    zeroifnull,
)

from wattledger.functions import named
from wattledger.operators.joins import over_all_cores


def vectorize_names(
    records: DataFrame, name_col: str, min_n: int, max_n: int
) -> DataFrame:
    """Return L2-normalized term `weights` and suffix norms (`tails`) for each distinct name that has an n-gram.

    N-grams with identical counts in every name always contribute together, so they are merged into one
    term. That makes most vectors ten times shorter. Terms are ordered from least to most frequent, and
    a term's suffix norm is the L2 norm of the vector from that term on. The cosine similarity of two
    names is at most the product of their suffix norms at the rarest term they share. Both `weights`
    and `tails` are stored in ascending term order.
    """
    ngram_counts = (
        over_all_cores(
            records.groupBy(col(name_col).alias("name")).agg(
                count("*").alias("records")
            ),
            "name",
            "records",
        )
        .selectExpr("*", f"explode(sequence({min_n}, {max_n})) AS size")
        .filter("size <= length(name)")
        .selectExpr("*", "explode(sequence(1, length(name) - size + 1)) AS start")
        .groupBy(
            "name", "records", expr("xxhash64(substring(name, start, size)) AS gram")
        )
        .count()
    )
    doc_freqs = ngram_counts.groupBy("gram").agg(
        *named(holders="sum(records)", term="bit_xor(xxhash64(name, count))")
    )
    ngrams = over_all_cores(ngram_counts.join(doc_freqs, "gram"), "name")
    squared_weight = (
        f"count(*) * pow(count * (ln({records.count() + 1}D / (holders + 1)) + 1), 2)"
    )
    terms = ngrams.groupBy("name", "term", "holders", "count").agg(
        expr(squared_weight).alias("mass")
    )

    name_window = Window.partitionBy("name")
    with_suffix_sums = terms.withColumn(
        "rest", F.sum("mass").over(name_window.orderBy(desc("holders"), "term"))
    )
    with_totals = with_suffix_sums.withColumn("whole", F.max("rest").over(name_window))
    return with_totals.groupBy("name").agg(
        *named(
            weights="map_from_entries(sort_array(collect_list(struct(term, sqrt(mass / whole)))))",
            tails="sort_array(collect_list(struct(term, sqrt(rest / whole) AS tail)))",
        )
    )


def name_cosine_similarity(weights: Column, other_weights: Column) -> Column:
    """Return the cosine similarity of two names from their term weights, or 0 if either has none."""
    shared_terms = array_intersect(map_keys(weights), map_keys(other_weights))
    return zeroifnull(
        aggregate(
            shared_terms,
            lit(0.0),
            lambda acc, term: acc + weights[term] * other_weights[term],
        )
    )
