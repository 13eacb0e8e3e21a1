"""Spark jobs that transform raw energy filings into validated tables and analyses."""

import sys

from pyspark import cloudpickle

from wattledger.errors import DataCheckError
from wattledger.jobs import Source
from wattledger.schema import TableSpec
from wattledger.session import build_session
from wattledger.sources.warehouse import Warehouse

__all__ = ["DataCheckError", "Source", "TableSpec", "Warehouse", "build_session"]

# Pickle the few executor-side Python helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
