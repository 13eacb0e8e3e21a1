"""Export a Katz model as plain tables that any Spark job can join, with one row per word, n-gram or context."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit

from wattledger.llm.documents import lower_ascii, extract_words
from wattledger.llm.execution import shuffles_released, store
from wattledger.llm.katz import LOG_UNIT, KatzEstimates, KatzModel, NgramShard
from wattledger.llm.ngrams import token_ids
from wattledger.llm.packing import unpack_blocks
from wattledger.operators.joins import stack


class KatzTables(NamedTuple):
    """The exported tables. `words` maps each `word` to its `token` ID; 0 is start padding and 1 is end-of-text.

    `ngrams` has the `count` and `log_probability` of each observed (`context`, `token`) pair. `contexts` has
    the `log_backoff` weight applied to tokens not seen after that `context`. Both are partitioned by `order`.
    """

    words: DataFrame
    ngrams: DataFrame
    contexts: DataFrame


def write_katz_tables(docs: DataFrame, model: KatzModel) -> KatzTables:
    """Write the tables to the model's directory. `docs` supplies the word strings, which the model does not store."""
    spark = docs.sparkSession
    lexicon = model.lexicon
    estimates = model.estimates

    @arrow_udf("long")
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(token_ids(words, lexicon)[0][::2])

    def build_order_tables(order: int) -> tuple[DataFrame, DataFrame]:
        counts, backoffs = (
            model.table(spark, name, order) for name in ("counts", "backoffs")
        )
        schema = "context array<long>, token long, count long, log_probability double"
        ngrams = counts.mapInArrow(partial(_ngram_rows, estimates, order), schema)
        shards = estimates.layout.grouped(counts).cogroup(
            estimates.layout.grouped(backoffs)
        )
        contexts = shards.applyInArrow(
            lambda block, weights: _context_rows(
                estimates, NgramShard(block, order), weights
            ),
            "context array<long>, log_backoff double",
        )
        # Deduplicate because a skewed context spans multiple shards.
        return ngrams.withColumn("order", lit(order)), contexts.distinct().withColumn(
            "order", lit(order)
        )

    def write_table(name: str, order_dfs: tuple[DataFrame, ...]) -> DataFrame:
        df = stack(order_dfs)
        path = f"{model.path}/{name}"
        with shuffles_released(spark):
            df.write.partitionBy("order").parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    words = docs.select(
        explode(extract_words(lower_ascii(col("text")))).alias("word")
    ).distinct()
    tables = map(
        write_table,
        ("ngrams", "contexts"),
        zip(*map(build_order_tables, range(1, model.order + 1))),
    )
    return KatzTables(
        store(words.withColumn("token", encode_words("word")), "words", model.path),
        *tables,
    )


def _ngram_rows(
    estimates: KatzEstimates, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        NgramShard(batch.slice(row, 1), order)
        for batch in batches
        for row in range(batch.num_rows)
    ):
        log_probs = np.log10(
            estimates.discounted(order, shard.counts) / estimates.totals(shard)
        )
        columns = [
            _to_list_array(shard.grams[:-1]),
            shard.grams[-1],
            shard.counts,
            log_probs,
        ]
        yield pa.record_batch(columns, ["context", "token", "count", "log_probability"])


def _context_rows(
    estimates: KatzEstimates, shard: NgramShard, weights: pa.Table
) -> pa.Table:
    skewed_indices = estimates.layout.crowded_place(shard.contexts)
    log_units = np.where(
        skewed_indices >= 0,
        estimates.crowded_backoffs[skewed_indices],
        unpack_blocks(weights, 1)[0],
    )
    return pa.table(
        {"context": _to_list_array(shard.contexts), "log_backoff": log_units * LOG_UNIT}
    )


def _to_list_array(grams: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(grams.shape[1] + 1) * len(grams), grams.T.ravel()
    )
