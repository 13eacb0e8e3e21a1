"""Detect near-duplicate documents with SimHash (Charikar, 2002), indexed by deletion variants of segments."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from wattledger.functions import named
from wattledger.llm.documents import (
    document_key,
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from wattledger.llm.execution import limit_arrow_batch_bytes, store
from wattledger.operators.graph import connected_components
from wattledger.operators.joins import attach, tiled_join

HASH_SEED = 42
# Larger buckets are first reduced by a linear-time pass. This affects the plan, not the result.
HOT_BUCKET_THRESHOLD = 16
ROWS_PER_TILE = 1000

_BUCKET_KEYS = ("wildcard", "signature")
_HASH_BATCH_SIZE = 2**16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` words is a single shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles],
            np.uint64,
        )
        bit_counts = np.zeros(64, np.uint64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, texts.to_pylist()), pa.int64())

    return simhash_udf(text_or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked when their fingerprints differ in at most `max_distance` bits. Documents with no
    words all have fingerprint 0 and are linked like any others. A group in which every id is null has
    a null `component_id`.
    """
    return join_document_results(
        docs,
        _with_canonical_doc(docs, shingle_words, max_distance),
        lambda result: {
            "fingerprint": result["fingerprint"],
            "component_id": result["first"]["doc_id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, taken from the group's first document."""
    canonical_docs = _with_canonical_doc(docs, shingle_words, max_distance).filter(
        "doc = first.doc"
    )
    join_key = unique_column_name(docs, "doc")
    canonical_rows = docs.withColumn(join_key, document_key()).join(
        canonical_docs.select(col("doc").alias(join_key)), join_key, "left_semi"
    )
    return canonical_rows.dropDuplicates([join_key]).drop(join_key)


def _with_canonical_doc(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    limit_arrow_batch_bytes(docs.sparkSession)
    hashed_docs = docs.select(
        "doc_id",
        *named(doc=document_key(), fingerprint=simhash(col("text"), shingle_words)),
    )
    fingerprints = store(hashed_docs, "fingerprints")
    # Deduplicate by fingerprint so later steps process each one only once.
    distinct_fingerprints = store(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(struct(doc, doc_id)) AS first")
        ),
        "distinct_prints",
    )
    components = hamming_components(distinct_fingerprints, max_distance)
    canonical_docs = components.groupBy("component").agg(F.min("first").alias("first"))
    canonical_docs = attach(components.drop("first"), canonical_docs, ["component"])
    return attach(
        fingerprints.select("doc", "fingerprint").distinct(),
        canonical_docs.drop("component"),
        ["fingerprint"],
    )


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Label each distinct `fingerprint` with `component`, the smallest fingerprint in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked. Near-duplicates create hot buckets,
    so to avoid an all-pairs comparison, each member of a hot bucket is first compared with one pivot,
    which merges most into one component. Only members outside a bucket's largest component are then compared
    with the rest. Any pair that could still merge two components includes such a member, so no merge is missed.
    """
    members = store(
        _build_bucket_index(fingerprints.select("fingerprint"), max_distance),
        "bucket_members",
    )
    within_distance = f"bit_count(fingerprint ^ other) <= {max_distance}"
    pivot_edges = (
        members.filter(f"size > {hot_bucket_threshold}")
        .selectExpr("fingerprint", "pivot AS other")
        .filter(within_distance)
    )
    pivot_components = connected_components(pivot_edges, "fingerprint", "other")

    labeled_members = _remap_components(
        members.selectExpr(*_BUCKET_KEYS, "fingerprint", "fingerprint AS component"),
        pivot_components,
    )
    counts_by_bucket = (
        labeled_members.groupBy(*_BUCKET_KEYS, "component")
        .count()
        .groupBy(*_BUCKET_KEYS)
    )
    bucket_stats = counts_by_bucket.agg(
        *named(largest="max(struct(count, component)).component", groups="count(*)")
    )
    unresolved = store(
        attach(
            labeled_members, bucket_stats.filter("groups > 1"), _BUCKET_KEYS, "inner"
        ),
        "unsettled_members",
    )
    minority_members = unresolved.filter("component != largest").select(
        *_BUCKET_KEYS, "fingerprint", "component"
    )
    candidates = unresolved.selectExpr(
        *_BUCKET_KEYS, "fingerprint AS other", "component AS other_component"
    )
    edges = tiled_join(
        minority_members, candidates, _BUCKET_KEYS, ROWS_PER_TILE
    ).filter(f"component != other_component AND {within_distance}")
    merged_components = connected_components(edges, "component", "other_component")
    return _remap_components(
        _remap_components(
            fingerprints.withColumn("component", col("fingerprint")), pivot_components
        ),
        merged_components,
    )


def _build_bucket_index(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Index fingerprints so that any two within `max_distance` share a bucket, omitting singleton buckets.

    When split into `max_distance // 2 + 1` segments, such a pair differs by at most one bit in some segment.
    A bucket is keyed by a segment with one wildcard bit, so it covers up to two segment values.
    Fingerprints with the same value only need to be compared once, under the segment's first wildcard.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("Fingerprints differ by 0 to 64 bits")
    num_segments = max_distance // 2 + 1
    boundaries = [64 * i // num_segments for i in range(num_segments + 1)]
    stack_args = ", ".join(
        f"{low}, {high}, fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low})"
        for low, high in zip(boundaries, boundaries[1:])
    )
    segments = fingerprints.selectExpr(
        "fingerprint", f"stack({num_segments}, {stack_args}) AS (low, high, value)"
    )
    segment_stats = segments.groupBy("low", "high", "value").agg(
        *named(size="count(*)", pivot="min(fingerprint)")
    )
    variants = segment_stats.selectExpr(
        "*", "explode(sequence(low, high - 1)) AS wildcard"
    )
    buckets = (
        variants.groupBy(
            "low", "wildcard", expr("value & ~shiftleft(1L, wildcard) AS signature")
        )
        .agg(*named(size="sum(size)", pivot="min(pivot)", sides="count(*)"))
        .filter("sides = 2 OR wildcard = low AND size > 1")
    )
    buckets_by_value = buckets.withColumn(
        "value", expr("explode(array(signature, signature | shiftleft(1L, wildcard)))")
    )
    return attach(segments, buckets_by_value, ["low", "value"], "inner").select(
        *_BUCKET_KEYS, "fingerprint", "size", "pivot"
    )


def _remap_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace `component` with the component it was merged into, if any."""
    joined_df = attach(
        df,
        components.selectExpr("node AS component", "component AS merged"),
        ["component"],
    )
    return joined_df.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
