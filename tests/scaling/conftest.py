import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


@pytest.fixture
def shuffles(spark, configure, monkeypatch) -> Callable[..., int]:
    """Count shuffles whose input includes all the given columns, across a result and the test's earlier writes.

    Automatic broadcast joins are disabled to mimic tables that exceed the broadcast threshold.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_exchanges = []
    original_write = DataFrameWriter.parquet

    def find_exchanges(df: DataFrame) -> list[str]:
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        return re.findall(r"\) Exchange\nInput.*", plan)

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        write_exchanges.extend(find_exchanges(writer._df))
        original_write(writer, *args, **kwargs)

    def count_shuffles(result_df: DataFrame, *columns: str) -> int:
        return sum(
            all(f"{column}#" in exchange for column in columns)
            for exchange in [*write_exchanges, *find_exchanges(result_df)]
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return count_shuffles


@pytest.fixture
def shuffled_rows(configure, monkeypatch) -> Callable[[DataFrame], int]:
    """Count the shuffle records written to compute a result and the test's earlier writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def sum_shuffle_records(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    def count_shuffled_rows(result_df: DataFrame) -> int:
        for df in (*written_dfs, result_df):
            df.collect()
        return sum(
            sum_shuffle_records(df._jdf.queryExecution().executedPlan())
            for df in (*written_dfs, result_df)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return count_shuffled_rows
