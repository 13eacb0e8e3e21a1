"""Table specifications: schema, primary key, partitioning and field constraints."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from wattledger.errors import DataCheckError, require_empty


@dataclass(frozen=True)
class Field:
    """Constraints on a single column. A missing value violates only `required`."""

    name: str
    required: bool = False
    unique: bool = False
    numeric: bool = False
    max_length: int | None = None
    bounds: tuple[float, float] | None = None
    pattern: str | None = None
    allowed: Sequence[str] | None = None


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, DDL schema, primary key, partition columns and field constraints."""

    name: str
    columns: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    fields: Sequence[Field] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def named(self, name: str) -> "TableSpec":
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def require_columns(self, df: DataFrame) -> None:
        """Raise unless `df` has exactly the declared columns and types. Reads no data."""
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        actual = set(df.dtypes)
        if expected != actual:
            raise DataCheckError(
                f"{self.name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
            )

    def require_key(self, df: DataFrame) -> None:
        """Raise if any primary key contains a null or is duplicated."""
        if not self.key:
            return
        has_null_key = " OR ".join(f"`{column}` IS NULL" for column in self.key)
        is_invalid = expr(f"count(*) > 1 OR bool_or({has_null_key})").alias("_broken")
        # Check 8-byte key hashes first to keep the shuffle small; shuffle the full keys only to confirm a violation.
        if (
            not df.groupBy(xxhash64(*self.key))
            .agg(is_invalid)
            .filter("_broken")
            .isEmpty()
        ):
            invalid_keys_df = (
                df.groupBy(*self.key).agg(is_invalid).filter("_broken").drop("_broken")
            )
            require_empty(invalid_keys_df, f"{self.name} has null or repeated keys")
