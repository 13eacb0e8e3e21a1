import numpy as np

from wattledger.operators.imputation import ImputerSetting, impute_low_rank


def test_series_are_partitioned_into_cohorts_without_shuffling_hourly_rows(
    spark, configure, shuffles, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    hourly_df = spark.range(0, 6 * 96, numPartitions=2).selectExpr(
        *(
            "id % 6 AS k",
            "1970 AS year",
            "id DIV 6 - 10 AS hour",
            "hour - id % 6 AS local_hour",
        ),
        "IF(id % 13 = 0, NULL, 100 + 10 * sin(id)) AS value",
    )
    shuffle_inputs = []
    repartition_by_id = type(hourly_df).repartitionById
    monkeypatch.setattr(
        type(hourly_df),
        "repartitionById",
        lambda df, *args: shuffle_inputs.append(df) or repartition_by_id(df, *args),
    )
    single_task_pdf, distributed_pdf = (
        impute_low_rank(
            hourly_df, "k", "year", ImputerSetting(max_iterations=1), series_per_task
        )
        .orderBy("k", "hour")
        .toPandas()
        for series_per_task in (64, 2)
    )
    assert len(distributed_pdf) == 6 * 96 and np.allclose(
        single_task_pdf["estimate"], distributed_pdf["estimate"], rtol=1e-9
    )
    (packed_df,) = shuffle_inputs
    assert (
        shuffles(packed_df, "local_hour", "value") == 0 and packed_df.count() <= 6 * 6
    )
