import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.roughening import write_dirty_copy
from wattledger import Source, Warehouse, build_session
from wattledger.catalog import all_jobs
from wattledger.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_blocks(configure) -> None:
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> Source:
    return Source(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> Source:
    return Source(samples / "sf0.01")


@pytest.fixture(scope="session")
def rough(samples, tmp_path_factory) -> Source:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(samples / "sf0.01", folder)
    return Source(folder)


@pytest.fixture(scope="session", params=["medium", "rough"])
def dataset(request) -> Source:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a DDL schema and rows given as tuples or dicts. Omitted columns are null."""

    def create_df(ddl: str, rows=()) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        assert all(record.keys() <= set(schema.names) for record in records)
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def made_up(frame, samples) -> Callable[..., Source]:
    """Build a Source that overrides the given raw tables or job outputs; others come from the smallest sample."""

    def create_source(**tables: list) -> Source:
        overrides = {}
        for name, rows in tables.items():
            ddl = RAW_SCHEMAS.get(name) or all_jobs()[name].table.columns
            if ddl.split()[0] == "row_id":
                rows = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
            overrides[name] = frame(ddl, rows)
        return Source(samples / "sf0.001", tables=overrides)

    return create_source


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def written_plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test writes as Parquet."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
