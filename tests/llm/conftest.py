from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Build a documents DataFrame with extra columns that expose name collisions. Rows may omit trailing fields."""
    return lambda rows: with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, rows).repartition(3)
    )
