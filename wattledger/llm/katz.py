"""Train an n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

The probability of an observed n-gram is its discounted count divided by its context count. The leftover
probability mass is redistributed to unseen tokens in proportion to their lower-order probabilities, and a
backoff weight normalises each context's distribution to sum to 1. Unigrams back off to a single unknown
token. The model is not pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from wattledger.llm.arrays import run_starts
from wattledger.llm.documents import text_or_empty
from wattledger.llm.execution import limit_arrow_batch_bytes, store
from wattledger.llm.ngrams import (
    FIRST_LISTED,
    FIRST_UNLISTED,
    ShardLayout,
    find,
    extract_ngrams,
    plan_shard_layout,
    sort_keys,
    sum_ngram_counts,
    token_ids,
)
from wattledger.llm.packing import (
    BLOCK_SCHEMA,
    PLANE_DTYPES,
    shard_sort_order,
    from_planes,
    packed,
    unpack_blocks,
)
from wattledger.operators.joins import stack
from wattledger.scratch import scratch_path
from wattledger.sources.folders import Folder

TOKENS_PER_SHARD = 2**20
# Logarithms are stored in fixed point, as integer multiples of this unit, so sums are order-independent.
# The unit is negative because most logarithms are, and small positive integers pack most compactly.
LOG_UNIT = -(2.0**-36)


class NgramShard:
    """One shard's sorted n-grams, their counts and their distinct contexts."""

    def __init__(self, block: pa.Table | pa.RecordBatch, order: int):
        records = unpack_blocks(block, order + 1)
        self.order = order
        self.grams = records[:-1]
        self.counts = records[-1]
        self._starts = run_starts(np.zeros_like(self.counts), *self.grams[:-1])
        self.contexts = self.grams[:-1].take(self._starts, axis=1)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)

    def by_gram(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self._starts, append=len(self.counts)))

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct suffixes (n-grams without their first token) and each n-gram's index into them."""
        keys, inverse = np.unique(sort_keys(self.grams[1:]), return_inverse=True)
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return self.grams[1:].take(unique_indices, axis=1), inverse


@dataclass(frozen=True)
class KatzEstimates:
    """Model parameters shared with every task: discounts by order and count, and aggregates for skewed contexts."""

    layout: ShardLayout
    discounts: np.ndarray
    crowded_totals: np.ndarray
    crowded_backoffs: np.ndarray

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[order - 1].take(counts, mode="clip")

    def context_sums(self, shard: NgramShard) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's count within the shard and the count mass left over by discounting."""
        leftover_mass = shard.counts - self.discounted(shard.order, shard.counts)
        return shard.by_context(shard.counts), shard.by_context(leftover_mass)

    def totals(self, shard: NgramShard) -> np.ndarray:
        """Return the denominator of each n-gram's probability."""
        skewed_index = self.layout.crowded_place(shard.contexts)
        return shard.by_gram(
            np.where(
                skewed_index >= 0,
                self.crowded_totals[skewed_index],
                _total(*self.context_sums(shard)),
            )
        )


@dataclass(frozen=True)
class KatzModel:
    """A persisted model, with a `counts` table and a `backoffs` table for each order and one row per shard."""

    path: str
    lexicon: pd.Index
    listed_counts: np.ndarray
    estimates: KatzEstimates
    tokens: int
    vocabulary: int

    @property
    def order(self) -> int:
        return len(self.estimates.discounts)

    def table(self, spark: SparkSession, name: str, order: int) -> DataFrame:
        return (
            spark.read.schema(BLOCK_SCHEMA)
            .parquet(f"{self.path}/{name}/order={order}")
            .where("size > 0")
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KatzModel":
        """Load the model that `train_katz` wrote to `path`."""
        summary = spark.read.parquet(f"{path}/summary").toArrow()
        arrays = {
            name: summary[name][0].values.to_numpy() for name in summary.column_names
        }
        order, num_shards, num_tokens, vocab_size = arrays["sizes"].tolist()
        discounts = arrays["discounts"].reshape(order, -1)
        layout = ShardLayout(num_shards, arrays["crowded"])
        estimates = KatzEstimates(
            layout, discounts, arrays["crowded_totals"], arrays["crowded_backoffs"]
        )
        return KatzModel(
            path,
            pd.Index(arrays["lexicon"]),
            arrays["listed_counts"],
            estimates,
            num_tokens,
            vocab_size,
        )


def train_katz(
    docs: DataFrame,
    path: str | None = None,
    *,
    order: int = 3,
    max_discounted: int = 5,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KatzModel:
    """Train a Katz backoff model on the `text` column and write it to a new folder (a scratch path by default).

    Each text is tokenised into ASCII-lowercased words plus an end-of-text token, which null and empty
    texts also get. Rows are not deduplicated. Counts above `max_discounted` are not discounted, nor is
    any count whose Good-Turing discount would fall outside (0, 1). A context with no leftover mass has
    its count incremented by one to reserve probability for unseen tokens. Empty input produces a model
    that assigns probability 1 to the unknown token.
    """
    if order < 1:
        raise ValueError("The order is at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_bytes(spark)
    path = path or scratch_path(spark, "katz")
    texts = docs.select(text_or_empty().alias("text"))
    lexicon, layout = plan_shard_layout(texts, order, tokens_per_shard)
    work_dir = scratch_path(spark, "katz_work")
    counts, suffixes = _count_ngrams(texts, lexicon, layout, order, path, work_dir)
    sizes, frequencies = _count_frequencies(counts, layout, max_discounted + 1)

    zeros = np.zeros(len(layout.crowded), np.int64)
    estimates = KatzEstimates(
        layout,
        np.array([good_turing_discounts(row) for row in frequencies]),
        zeros + 1,
        zeros,
    )
    for level in range(1, order + 1):
        estimates = _write_backoff_weights(
            counts, suffixes, estimates, level, path, work_dir
        )
    Folder(spark, work_dir).delete()

    summary = {
        "sizes": np.array([order, layout.shards, *sizes]),
        "lexicon": lexicon.to_numpy(),
        "listed_counts": _lexicon_token_counts(counts[1], lexicon),
        "discounts": estimates.discounts.ravel(),
        "crowded": layout.crowded,
        "crowded_totals": estimates.crowded_totals,
        "crowded_backoffs": estimates.crowded_backoffs,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in summary.items()
    }
    store(spark.createDataFrame(pa.table(row)), "summary", path)
    return KatzModel(path, lexicon, summary["listed_counts"], estimates, *sizes)


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Compute the Katz discount for each count from the frequencies of frequencies. The last count is not discounted."""
    discounts = np.ones(len(frequencies))
    max_count = len(frequencies) - 1
    counts = np.arange(1, max_count)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = max_count * frequencies[max_count] / frequencies[1]
        adjusted_counts = (counts + 1) * frequencies[counts + 1] / frequencies[counts]
        ratios = (adjusted_counts / counts - cutoff_correction) / (
            1 - cutoff_correction
        )
    discounts[counts] = np.where(
        (ratios > 0) & (ratios < 1) & (cutoff_correction < 1), ratios, 1
    )
    return discounts


def to_log_units(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(values) / LOG_UNIT).astype(np.int64)


def _total(context_counts: np.ndarray, leftover_mass: np.ndarray) -> np.ndarray:
    return context_counts + (leftover_mass == 0)


def _backoff_weights(
    context_counts: np.ndarray, leftover_mass: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Return, in log units, each context's leftover probability divided by the lower-order mass of its unseen tokens."""
    return to_log_units(
        (leftover_mass + (leftover_mass == 0))
        / _total(context_counts, leftover_mass)
        / (1 - lower_order_mass)
    )


def _count_ngrams(
    texts: DataFrame,
    lexicon: pd.Index,
    layout: ShardLayout,
    order: int,
    path: str,
    work_dir: str,
) -> tuple[dict[int, DataFrame], dict[int, DataFrame]]:
    """Count the highest-order n-grams in the texts, then derive each lower order from the one above it.

    Counts are pre-aggregated before each shuffle. Returns two dicts keyed by order: the counts, and the
    suffix blocks that each order's shards emitted for the next lower order.
    """

    def combine_and_shard(
        ngrams: np.ndarray, counts: np.ndarray, source_shard: int = 0
    ) -> pa.RecordBatch:
        records = sum_ngram_counts(ngrams, counts)
        return packed(records, layout.shard_of(records[:-1]), source_shard)

    def count_text_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = extract_ngrams(*token_ids(batch["text"], lexicon), order)
            yield combine_and_shard(ngrams, np.ones(ngrams.shape[1], np.int64))

    def write_merged_counts(blocks: DataFrame, level: int) -> DataFrame:
        def merge_shard(key: tuple[pa.Scalar], partial_counts: pa.Table) -> pa.Table:
            records = unpack_blocks(partial_counts, level + 1)
            return pa.table(
                packed(sum_ngram_counts(records[:-1], records[-1]), key[0].as_py())
            )

        return store(
            layout.grouped(blocks).applyInArrow(merge_shard, BLOCK_SCHEMA),
            f"counts/order={level}",
            path,
        )

    def write_suffix_counts(table: DataFrame, level: int) -> DataFrame:
        def count_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_single_row_batches(batches):
                records = unpack_blocks(block, level + 1)
                yield combine_and_shard(
                    records[1:-1], records[-1], block["shard"][0].as_py()
                )

        return store(
            table.coalesce(layout.tasks(table)).mapInArrow(
                count_suffixes, BLOCK_SCHEMA
            ),
            f"suffixes_{level}",
            work_dir,
        )

    counts = {
        order: write_merged_counts(
            texts.mapInArrow(count_text_ngrams, BLOCK_SCHEMA), order
        )
    }
    suffixes = {}
    for level in range(order, 1, -1):
        suffixes[level] = write_suffix_counts(counts[level], level)
        counts[level - 1] = write_merged_counts(suffixes[level], level - 1)
    return counts, suffixes


def _count_frequencies(
    counts: dict[int, DataFrame], layout: ShardLayout, max_count: int
) -> tuple[list[int], np.ndarray]:
    """Return the token count and vocabulary size, and each order's frequencies of frequencies up to `max_count`."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            values, num_ngrams = np.unique(
                from_planes(block["counts"], 1), return_counts=True
            )
            levels = np.full(len(values), block["level"][0].as_py())
            yield pa.record_batch({"level": levels, "n": values, "grams": num_ngrams})

    count_planes_expr = (
        f"slice(planes, -{len(PLANE_DTYPES)}, {len(PLANE_DTYPES)}) AS counts"
    )
    blocks = stack(
        table.selectExpr(f"{level}L AS level", count_planes_expr)
        for level, table in counts.items()
    )
    histograms = blocks.coalesce(layout.tasks(blocks)).mapInArrow(
        build_histograms, "level long, n long, grams long"
    )
    totals = histograms.groupBy("level", least("n", lit(max_count + 1))).agg(
        F.sum("grams"), expr("sum(n * grams)")
    )
    frequencies = np.zeros((len(counts), max_count + 2), np.int64)
    num_tokens = 0
    for level, count, num_ngrams, occurrences in totals.collect():
        frequencies[level - 1, count] = num_ngrams
        num_tokens += occurrences if level == 1 else 0
    return [num_tokens, int(frequencies[0].sum())], frequencies[:, :-1]


def _lexicon_token_counts(unigrams: DataFrame, lexicon: pd.Index) -> np.ndarray:
    """Return the unigram counts of reserved and in-lexicon tokens, indexed by token id."""

    def filter_lexicon_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = unpack_blocks(batch, 2)
            yield pa.record_batch({"id": ids, "count": counts}).filter(
                ids < FIRST_UNLISTED
            )

    lexicon_unigrams = unigrams.mapInArrow(
        filter_lexicon_tokens, "id long, count long"
    ).toArrow()
    counts = np.zeros(FIRST_LISTED + len(lexicon), np.int64)
    counts[lexicon_unigrams["id"].to_numpy()] = lexicon_unigrams["count"].to_numpy()
    return counts


def _write_backoff_weights(
    counts: dict[int, DataFrame],
    suffixes: dict[int, DataFrame],
    estimates: KatzEstimates,
    level: int,
    path: str,
    work_dir: str,
) -> KatzEstimates:
    """Write one order's backoff weights and return `estimates` updated with its skewed contexts' totals and weights.

    Each suffix block is a lookup request to the next lower order, which responds with the global counts
    of those suffixes. Responses omit the keys and are matched by position, in request order.
    """
    layout = estimates.layout

    def look_up_suffixes(
        key: tuple[pa.Scalar], requests: pa.Table, block: pa.Table
    ) -> pa.Table:
        shard = NgramShard(block, level - 1)
        indices = find(shard.grams, unpack_blocks(requests, level)[:-1])
        source_shards = np.repeat(
            requests["part"].to_numpy(), requests["size"].to_numpy()
        )
        return pa.table(
            packed(
                [estimates.totals(shard)[indices], shard.counts[indices]],
                source_shards,
                part=key[0].as_py(),
            )
        )

    def compute_shard_weights(
        key: tuple[pa.Scalar], responses: pa.Table, block: pa.Table
    ) -> pa.Table:
        shard = NgramShard(block, level)
        context_counts, leftover_mass = estimates.context_sums(shard)
        lower_order_mass = np.zeros(len(context_counts))
        if level > 1:
            (unique_suffixes, inverse), (totals, suffix_counts) = (
                shard.suffixes(),
                unpack_blocks(responses.sort_by("part"), 2),
            )
            probabilities = np.empty(len(totals))
            probabilities[shard_sort_order(layout.shard_of(unique_suffixes))] = (
                estimates.discounted(level - 1, suffix_counts) / totals
            )
            lower_order_mass = shard.by_context(probabilities[inverse])
        skewed_index = layout.crowded_place(shard.contexts)
        partial_sums = pa.table(
            {
                "place": skewed_index,
                "seen": context_counts,
                "freed": leftover_mass,
                "lower": lower_order_mass,
            }
        ).filter(skewed_index >= 0)
        weights = pa.table(
            packed(
                [_backoff_weights(context_counts, leftover_mass, lower_order_mass)],
                key[0].as_py(),
            )
        )
        return pa.concat_tables([weights, partial_sums], promote_options="default")

    responses = counts[level].sparkSession.createDataFrame([], BLOCK_SCHEMA).limit(0)
    if level > 1:
        cogrouped = layout.grouped(suffixes[level]).cogroup(
            layout.grouped(counts[level - 1])
        )
        responses = store(
            cogrouped.applyInArrow(look_up_suffixes, BLOCK_SCHEMA),
            f"answers_{level}",
            work_dir,
        )
    schema = f"{BLOCK_SCHEMA}, place long, seen long, freed double, lower double"
    shard_weights = (
        layout.grouped(responses)
        .cogroup(layout.grouped(counts[level]))
        .applyInArrow(compute_shard_weights, schema)
    )

    partial_sums = store(shard_weights, f"backoffs/order={level}", path).where(
        "place IS NOT NULL"
    )
    sums = partial_sums.groupBy("place").sum("seen", "freed", "lower").toArrow()
    skewed_index, context_counts, leftover_mass, lower_order_mass = (
        column.to_numpy() for column in sums.columns
    )
    totals = estimates.crowded_totals.copy()
    backoffs = estimates.crowded_backoffs.copy()
    totals[skewed_index], backoffs[skewed_index] = _total(
        context_counts, leftover_mass
    ), _backoff_weights(context_counts, leftover_mass, lower_order_mass)
    return replace(estimates, crowded_totals=totals, crowded_backoffs=backoffs)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
