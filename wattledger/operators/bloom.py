"""Bloom filter for pruning wide rows at scan time, before a join would shuffle them (Bloom, 1970)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_KEY = 16
NUM_HASHES = 4
# The filter is sent to every executor, so cap it at 16 MB. Beyond that, more keys raise the false positive rate.
MAX_WORDS = 2**21


def probably_among(df: DataFrame, keys_df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose `columns` appear in `keys_df`, plus a few false positives, without shuffling `df`.

    `keys_df` should already be materialized.
    """
    # Equal values only have the same hash if their data types also match.
    keys_df = keys_df.select(
        *(col(name).try_cast(df.schema[name].dataType).alias(name) for name in columns)
    )
    num_words = min(keys_df.count() * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    bits = [
        pmod(xxhash64(lit(seed), *columns), 64 * num_words)
        for seed in range(NUM_HASHES)
    ]

    def to_bitmask(bit: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("bigint"), (bit % 64).cast("int"))

    masks_df = keys_df.select(explode(array(*bits)).alias("bit")).select(
        shiftright("bit", 6), to_bitmask(col("bit"))
    )
    zeros_df = df.sparkSession.range(num_words).withColumn(
        "mask", lit(0).cast("bigint")
    )
    words_df = zeros_df.union(masks_df).groupBy("id").agg(bit_or("mask").alias("word"))
    bloom_filter = words_df.agg(
        expr("sort_array(collect_list(struct(id, word))).word")
    ).scalar()
    is_set = (
        col("_bloom")[shiftright(bit, 6)].bitwiseAND(to_bitmask(bit)) != 0
        for bit in bits
    )
    return (
        df.withColumn("_bloom", bloom_filter)
        .filter(reduce(and_, is_set))
        .drop("_bloom")
    )
