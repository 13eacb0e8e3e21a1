"""Score documents with a Katz backoff model that is too large to fit on one machine.

Each token is routed to the shard of its highest-order n-gram. If that n-gram was seen in training, its probability
is used. Otherwise the context's backoff weight is applied and the lookup is repeated at the next lower order.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from wattledger.functions import named
from wattledger.llm.arrays import lengths_to_offsets, run_starts
from wattledger.llm.documents import document_key, text_or_empty, join_document_results
from wattledger.llm.execution import limit_arrow_batch_bytes, broadcast_if_small, store
from wattledger.llm.katz import (
    LOG_UNIT,
    TOKENS_PER_SHARD,
    KatzEstimates,
    KatzModel,
    NgramShard,
    to_log_units,
)
from wattledger.llm.ngrams import (
    FIRST_UNLISTED,
    SAMPLE_FRACTION,
    ShardLayout,
    find,
    extract_ngrams,
    token_ids,
)
from wattledger.llm.packing import (
    BLOCK_SCHEMA,
    from_planes,
    packed,
    to_planes,
    unpack_blocks,
)
from wattledger.operators.joins import attach, stack

# For a large model, the highest-order n-grams are scored in up to this many passes, each over a subset of
# the shards, so shuffle files hold only that subset of the tokens and the model at any one time.
MAX_PASSES = 3
SHARDS_PER_PASS = 16

# Values of the `part` column for model blocks and for lookup result blocks, respectively.
_COUNTS, _BACKOFFS = 0, 1
_SUMS, _UNSEEN = 0, 1
_MEASURES = ("log_probability", "log_count", "known")
_DOCUMENTS_PER_BLOCK = 1024

type _Choice = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
type _Evaluation = Callable[[np.ndarray, np.ndarray, pa.Table], list[pa.RecordBatch]]


def score_documents(
    docs: DataFrame, model: KatzModel, *, tokens_per_shard: int = TOKENS_PER_SHARD
) -> DataFrame:
    """Add a `score` column with each document's log10 probability under the model.

    Also adds `n_tokens`, `n_known` (tokens seen in training), `base_score` (a unigram baseline with add-0.5
    smoothing) and `score_per_token` (for comparing texts of different lengths). A null or empty text is
    scored as a single end-of-text token. Scores are always finite, and identical texts get identical scores.
    """
    spark = docs.sparkSession
    limit_arrow_batch_bytes(spark)
    estimates = model.estimates
    layout = model.estimates.layout
    encoded = store(
        _encode_documents(docs, model.lexicon, model.listed_counts), "token_ids"
    )
    sample = encoded.sample(fraction=SAMPLE_FRACTION, seed=0)

    def run_lookup(
        tokens: DataFrame,
        loads: DataFrame,
        order: int,
        evaluate: _Evaluation,
        shard_filter: str = "true",
    ) -> DataFrame:
        backoffs = model.table(spark, "backoffs", order).withColumn(
            "part", lit(_BACKOFFS)
        )
        tables = stack([model.table(spark, "counts", order), backoffs]).where(
            shard_filter
        )
        return store(
            _evaluate_on_shards(
                tokens, tables, loads.where(shard_filter), order, evaluate, layout
            ),
            "token_scores",
        )

    def estimate_loads(tokens: DataFrame, sample_fraction: float = 1.0) -> DataFrame:
        tiles = ceil(F.sum("size") / sample_fraction / (2 * tokens_per_shard)).alias(
            "tiles"
        )
        return store(tokens.groupBy("shard").agg(tiles), "shard_loads")

    word_loads = estimate_loads(
        _route_to_shards(sample, layout, _select_out_of_lexicon_words), SAMPLE_FRACTION
    )
    lookups = [
        run_lookup(
            _route_to_shards(encoded, layout, _select_out_of_lexicon_words),
            word_loads,
            1,
            _count_words,
        )
    ]

    back_off = partial(_back_off, estimates)
    select_ngrams = partial(_select_pass_ngrams, layout, model.order)
    loads = estimate_loads(
        _route_to_shards(sample, layout, partial(select_ngrams, range(layout.shards))),
        SAMPLE_FRACTION,
    )

    def run_pass(start: int, stop: int) -> DataFrame:
        tokens = _route_to_shards(
            encoded, layout, partial(select_ngrams, range(start, stop))
        )
        return run_lookup(
            tokens, loads, model.order, back_off, f"shard >= {start} AND shard < {stop}"
        )

    num_passes = min(
        MAX_PASSES, 1 + model.tokens // (SHARDS_PER_PASS * tokens_per_shard)
    )
    lookups.append(
        stack(
            run_pass(*bounds)
            for bounds in pairwise(
                layout.shards * n // num_passes for n in range(num_passes + 1)
            )
        )
    )
    for order in range(model.order - 1, 0, -1):
        unseen = lookups[-1].where(col("part") == _UNSEEN)
        lookups.append(run_lookup(unseen, estimate_loads(unseen), order, back_off))

    def build_output_columns(result: Column) -> dict[str, Column]:
        log_total_count = np.log10(model.tokens + 0.5 * (model.vocabulary + 1))
        log_counts = result["listed_logs"] + result["log_count"] * LOG_UNIT
        return {
            "n_tokens": result["length"],
            "n_known": result["listed_known"] + result["known"].cast("long"),
            "base_score": log_counts - result["length"] * float(log_total_count),
            "score": result["log_probability"] * LOG_UNIT,
            "score_per_token": result["log_probability"] * LOG_UNIT / result["length"],
        }

    totals = _totals(stack(lookups).where(col("part") == _SUMS))
    return join_document_results(
        docs,
        encoded.drop("ids").join(totals, "number").dropDuplicates(["doc"]),
        build_output_columns,
    )


def _encode_documents(
    docs: DataFrame, lexicon: pd.Index, listed_counts: np.ndarray
) -> DataFrame:
    """Number and tokenize each document, computing unigram statistics for the frequent lexicon words in the same pass."""

    @arrow_udf("ids array<binary>, length long, listed_logs double, listed_known long")
    def tokenize(texts: pa.Array) -> pa.Array:
        ids, lengths = token_ids(texts, lexicon)
        offsets = lengths_to_offsets(lengths)
        indices = np.minimum(ids, len(listed_counts))
        stats_by_id = np.log10(listed_counts + 0.5), listed_counts > 0
        sums = (
            np.add.reduceat(np.append(values, 0)[indices], offsets[:-1])
            for values in stats_by_id
        )
        names = ["ids", "length", "listed_logs", "listed_known"]
        return pa.StructArray.from_arrays(
            [to_planes([ids], offsets), lengths, *sums], names
        )

    columns = named(
        doc=document_key(),
        number=monotonically_increasing_id(),
        tokens=tokenize(text_or_empty()),
    )
    return docs.select(*columns).select("doc", "number", "tokens.*")


def _route_to_shards(
    encoded: DataFrame, layout: ShardLayout, select_tokens: _Choice
) -> DataFrame:
    """Pack the document number and n-gram of each selected token into blocks keyed by shard."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            indices, grams = select_tokens(from_planes(batch["ids"], 1)[0], lengths)
            numbers = np.repeat(
                batch["number"].to_numpy(),
                np.diff(np.searchsorted(indices, lengths_to_offsets(lengths))),
            )
            yield packed([numbers, *grams], layout.shard_of(grams))

    return (
        encoded.select("number", "ids", "length")
        .coalesce(layout.tasks(encoded))
        .mapInArrow(route_batches, BLOCK_SCHEMA)
    )


def _select_out_of_lexicon_words(
    ids: np.ndarray, _lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(ids >= FIRST_UNLISTED)
    return indices, ids[None, indices]


def _select_pass_ngrams(
    layout: ShardLayout, order: int, shards: range, ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    grams = extract_ngrams(ids, lengths, order)
    shard_ids = layout.shard_of(grams)
    indices = np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
    return indices, grams.take(indices, axis=1)


def _evaluate_on_shards(
    tokens: DataFrame,
    tables: DataFrame,
    loads: DataFrame,
    order: int,
    evaluate: _Evaluation,
    layout: ShardLayout,
) -> DataFrame:
    """Cogroup tokens with model shards and apply `evaluate`. Skewed shards are replicated and their tokens salted."""

    def evaluate_group(blocks: pa.Table, shard: pa.Table) -> pa.Table:
        records = unpack_blocks(blocks, order + 1)
        return pa.Table.from_batches(evaluate(records[0], records[1:], shard))

    num_skewed, num_groups = loads.selectExpr(
        "count_if(tiles > 1)", "coalesce(sum(tiles), 1)"
    ).first()
    skewed_shards = broadcast_if_small(loads.where("tiles > 1"), 16 * num_skewed)
    tokens, tables = (
        attach(side, skewed_shards, ["shard"]).fillna({"tiles": 1})
        for side in (tokens, tables)
    )
    tokens = tokens.withColumn("tile", expr("pmod(xxhash64(planes), tiles)"))
    tables = tables.withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
    tokens, tables = (
        layout.grouped(side.toDF(*side.columns), "tile", groups=num_groups)
        for side in (tokens, tables)
    )
    return tokens.cogroup(tables).applyInArrow(evaluate_group, BLOCK_SCHEMA)


def _back_off(
    estimates: KatzEstimates, numbers: np.ndarray, grams: np.ndarray, blocks: pa.Table
) -> list[pa.RecordBatch]:
    """Run one backoff step: score seen n-grams, apply backoff weights to unseen ones and emit them one order lower."""
    shard = NgramShard(_filter_part(blocks, _COUNTS), len(grams))
    probabilities = estimates.discounted(shard.order, shard.counts) / estimates.totals(
        shard
    )
    indices = find(shard.grams, grams)
    log_terms = np.append(to_log_units(probabilities), 0)[indices]
    unseen = np.flatnonzero(indices < 0)

    # An unseen context has a backoff weight of 1.
    contexts = grams[:-1].take(unseen, axis=1)
    weights = np.append(unpack_blocks(_filter_part(blocks, _BACKOFFS), 1), 0)
    skewed_indices = estimates.layout.crowded_place(contexts)
    log_terms[unseen] = np.where(
        skewed_indices >= 0,
        estimates.crowded_backoffs[skewed_indices],
        weights[find(shard.contexts, contexts)],
    )
    partial_sums = _sum_by_document(numbers, log_probability=log_terms)
    if shard.order == 1:
        return [partial_sums]
    suffixes = grams[1:].take(unseen, axis=1)
    return [
        partial_sums,
        packed(
            [numbers[unseen], *suffixes], estimates.layout.shard_of(suffixes), _UNSEEN
        ),
    ]


def _count_words(
    numbers: np.ndarray, words: np.ndarray, blocks: pa.Table
) -> list[pa.RecordBatch]:
    shard = NgramShard(_filter_part(blocks, _COUNTS), 1)
    indices = find(shard.grams, words)
    log_counts = to_log_units(np.append(shard.counts, 0) + 0.5)
    return [
        _sum_by_document(numbers, log_count=log_counts[indices], known=indices >= 0)
    ]


def _filter_part(blocks: pa.Table, part: int) -> pa.Table:
    return blocks.filter(pc.equal(blocks["part"], part))


def _sum_by_document(numbers: np.ndarray, **measures: np.ndarray) -> pa.RecordBatch:
    sort_indices = np.argsort(numbers, kind="stable")
    numbers = numbers[sort_indices]
    starts = run_starts(numbers)
    sums = {
        name: np.add.reduceat(values[sort_indices], starts, dtype=np.int64)
        for name, values in measures.items()
    }
    columns = [
        numbers[starts],
        *(sums.get(name, np.zeros_like(starts)) for name in _MEASURES),
    ]
    return packed(columns, numbers[starts] // _DOCUMENTS_PER_BLOCK, _SUMS)


def _totals(blocks: DataFrame) -> DataFrame:
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, *sums = unpack_blocks(batch, 1 + len(_MEASURES))
            codes, unique_numbers = pd.factorize(numbers)
            yield pa.record_batch(
                [unique_numbers, *(np.bincount(codes, values) for values in sums)],
                ["number", *_MEASURES],
            )

    partitioned = blocks.repartition("shard").sortWithinPartitions("shard")
    partial_sums = partitioned.mapInArrow(
        aggregate_batches,
        "number long, " + ", ".join(f"{name} double" for name in _MEASURES),
    )
    return partial_sums.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
