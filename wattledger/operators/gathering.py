"""Partitioning once by a key, such as a plant, so that many per-key steps share one shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit

from wattledger.operators.joins import attach, stack, with_group_values

ROWS_PER_TASK = 250_000


class KeyPartitioner:
    """Repartitions by `key` so that later aggregations and windows within that key need no shuffle.

    `sizing_df` is counted eagerly, with each row expected to expand to `growth` rows. This sets the
    partition count, which Spark would otherwise base on the size before expansion. If any key is too
    large for one task, repartitioning is skipped and each step shuffles separately, with the same result.
    """

    def __init__(self, sizing_df: DataFrame, key: str, growth: int = 1):
        key_counts = sizing_df.groupBy(key).count()
        total_rows, max_key_rows = key_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        self.key = key
        self.fits = max_key_rows * growth <= ROWS_PER_TASK
        self.tasks = max(
            sizing_df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_rows * growth / ROWS_PER_TASK),
        )

    def gather(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks, self.key) if self.fits else df

    def gather_with(
        self, df: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]
    ) -> DataFrame:
        """Repartition `df` and left-join lookup tables, each of which must be unique on its join keys.

        The join keys must include the partition key. Null keys never match.
        """
        lookups = [(table.dropna(subset=list(keys)), keys) for table, keys in lookups]
        if not self.fits:
            for table, keys in lookups:
                df = attach(df, table, keys)
            return df
        combined = self.gather(
            stack(
                [df.withColumn("_is_own", lit(True)), *(table for table, _ in lookups)]
            )
        )
        for table, keys in lookups:
            lookup_cols, window = [
                name for name in table.columns if name not in keys
            ], Window.partitionBy(*keys)
            combined = combined.withColumns(
                {
                    name: first(name, ignorenulls=True).over(window)
                    for name in lookup_cols
                }
            )
        return combined.filter("_is_own").drop("_is_own")

    def with_group_values(
        self, partitioned_df: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add group-level aggregates to every row. Each must be a single SQL aggregate function call."""
        if not self.fits:
            return with_group_values(partitioned_df, keys, **aggregates)
        window = Window.partitionBy(*keys)
        return partitioned_df.withColumns(
            {name: F.expr(expr).over(window) for name, expr in aggregates.items()}
        )
