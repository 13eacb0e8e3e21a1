"""Token id encoding, n-gram extraction and balanced sharding of n-grams.

A set of n-grams is an integer array with n rows: the last row is the predicted token and the others are
its context. Like range partition boundaries, the lexicon and shard layout are estimated from a sample.
They affect how many bytes an id takes and which task counts it, but never the resulting counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wattledger.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    run_starts,
    word_hashes,
)
from wattledger.llm.execution import store

START = 0
END = 1
FIRST_LISTED = 2
FIRST_UNLISTED = 2**62
SHARDS_PER_TASK = 6
SAMPLE_FRACTION = 1 / 16
# Size limit for each of the frequent-word and skewed-context lists, since they are serialized with every task.
LIST_BYTES = 8 * 2**20

_CONTEXT_STRIDE = 13
_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def token_ids(texts: pa.Array, lexicon: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word ids of all texts, with `END` after each text, and the id count per text.

    ASCII letters are lowercased. Words in the lexicon get small ids; all others use 62 bits of their hash.
    """
    hashes, word_indices, lengths = word_hashes(pc.ascii_lower(texts))
    hashed_ids = (hashes >> 2).view(np.int64) | FIRST_UNLISTED
    lexicon_indices = lexicon.get_indexer(hashed_ids)
    ids = np.where(lexicon_indices >= 0, FIRST_LISTED + lexicon_indices, hashed_ids)
    return np.insert(ids.take(word_indices), np.cumsum(lengths), END), lengths + 1


def extract_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with `START`."""
    ngrams = np.empty((order, len(ids)), np.int64)
    text_starts = lengths_to_offsets(lengths)[:-1]
    ngrams[-1] = ids
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, text_starts] = START
    return ngrams


def sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sorted distinct n-grams, with their total counts appended as an extra row."""
    keys = sort_keys(ngrams)
    sort_order = np.argsort(keys)
    starts = run_starts(keys[sort_order])
    return np.vstack(
        [
            ngrams.take(sort_order[starts], axis=1),
            np.add.reduceat(counts[sort_order], starts),
        ]
    )


def find(sorted_ngrams: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query n-gram in an array of sorted distinct n-grams, or -1 if absent."""
    sorted_keys, query_keys = np.split(
        sort_keys(np.hstack([sorted_ngrams, queries])), [sorted_ngrams.shape[1]]
    )
    sort_order = np.argsort(query_keys)
    indices = np.empty_like(query_keys)
    query_keys = query_keys[sort_order]
    insertion_points = np.searchsorted(sorted_keys, query_keys)
    indices[sort_order] = np.where(
        np.append(sorted_keys, -1)[insertion_points] == query_keys, insertion_points, -1
    )
    return indices


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an integer sort key for each n-gram that preserves equality and lexicographic order."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    key_bound = 1
    for ids in ngrams:
        hashed_indices = np.flatnonzero(ids >= FIRST_UNLISTED)
        ranks = ids.copy()
        ranks[hashed_indices] = 0
        ranks[hashed_indices] = (
            ranks.max(initial=0)
            + 1
            + np.unique(ids[hashed_indices], return_inverse=True)[1]
        )
        radix = int(ranks.max(initial=0)) + 1
        if key_bound * radix >= 2**63:
            keys, key_bound = np.unique(keys, return_inverse=True)[1], len(keys)
        keys *= radix
        keys += ranks
        key_bound *= radix
    return keys


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning of n-grams by context, with skewed contexts spread across all shards.

    `crowded` holds the hashes of skewed contexts of any length, and always includes the empty context.
    """

    shards: int
    crowded: np.ndarray

    def crowded_place(self, contexts: np.ndarray) -> np.ndarray:
        """Return the index of each context in `crowded`, or -1 if it is not skewed."""
        return pd.Index(self.crowded).get_indexer(_hash_contexts(contexts))

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        keys = _hash_contexts(ngrams[:-1])
        is_skewed = pd.Index(self.crowded).get_indexer(keys) >= 0
        hashes = splitmix64_mix(keys * _MULTIPLIER + is_skewed * ngrams[-1]) >> 32
        return ((hashes * np.uint64(self.shards)) >> 32).view(np.int64)

    def tasks(self, df: DataFrame, groups: int = 0) -> int:
        """Return a task count that gives each task a few shards, regardless of the session's partition count."""
        cores = df.sparkSession.sparkContext.defaultParallelism
        return max(cores, math.ceil((groups or self.shards) / SHARDS_PER_TASK))

    def grouped(
        self, blocks: DataFrame, *extra_keys: str, groups: int = 0
    ) -> GroupedData:
        return blocks.repartition(
            self.tasks(blocks, groups), "shard", *extra_keys
        ).groupBy("shard", *extra_keys)


def plan_shard_layout(
    texts: DataFrame, order: int, tokens_per_shard: int
) -> tuple[pd.Index, ShardLayout]:
    """Return a lexicon of frequent words in the `text` column, most frequent first, and an n-gram shard layout."""
    sample = store(texts.sample(fraction=SAMPLE_FRACTION, seed=0), "sampled_texts")
    words, n_tokens = _find_frequent_keys(
        sample, lambda batch: token_ids(batch, pd.Index([], np.int64))[0], 0.0
    )
    lexicon = pd.Index(words)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        n_partitions, math.ceil(n_tokens / SAMPLE_FRACTION / tokens_per_shard)
    )

    def sample_context_hashes(batch: pa.Array) -> np.ndarray:
        ngrams = extract_ngrams(*token_ids(batch, lexicon), order)[:, ::_CONTEXT_STRIDE]
        return np.concatenate(
            [_hash_contexts(ngrams[start:-1]) for start in range(order)]
        )

    skewed_contexts, _ = _find_frequent_keys(
        sample, sample_context_hashes, 1 / (8 * n_shards * order)
    )
    return lexicon, ShardLayout(n_shards, np.union1d(skewed_contexts, [0]))


def _find_frequent_keys(
    texts: DataFrame, key_fn: Callable[[pa.Array], np.ndarray], min_fraction: float
) -> tuple[np.ndarray, int]:
    """Return the top keys above `min_fraction` of all occurrences, capped at `LIST_BYTES`, and the total count."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(key_fn(batch["text"]), return_counts=True)),
                ["key", "count"],
            )

    counts = texts.mapInArrow(count_keys, "key long, count long")
    observation = Observation()
    counts = counts.groupBy("key").agg(F.sum("count").alias("count"))
    counts = store(
        counts.observe(observation, expr("coalesce(sum(count), 0) AS total")),
        "sampled_counts",
    )
    # There are few distinct counts, so a histogram cheaply finds the frequency cutoff for the size limit.
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("keys"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    cutoff = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["keys"].to_numpy()) * 8 > LIST_BYTES]
        .max(initial=0)
    )
    frequent = counts.where(
        col("count") > max(min_fraction * observation.get["total"], int(cutoff))
    ).toArrow()
    return (
        frequent.sort_by([("count", "descending"), ("key", "ascending")])[
            "key"
        ].to_numpy(),
        observation.get["total"],
    )


def _hash_contexts(contexts: np.ndarray) -> np.ndarray:
    keys = np.zeros(contexts.shape[1], np.int64)
    for ids in contexts:
        keys = keys * _MULTIPLIER + ids + 1
    return keys
