"""Unit conversion and correction of values reported in the wrong unit."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.numbers import null_out_of_range


@dataclass(frozen=True)
class Unit:
    """A unit of measure for a `quantity`, identified by a column name `suffix`.

    `size` and `zero` are the scale factor and offset relative to the quantity's base unit, which
    allows conversion between any two units of the same quantity.
    """

    quantity: str
    suffix: str
    size: float = 1.0
    zero: float = 0.0

    def __post_init__(self):
        if not 0 < self.size < math.inf:
            raise ValueError(f"The unit {self.suffix} needs a positive size")


KWH = Unit("energy", "_kwh", 0.001)
MWH = Unit("energy", "_mwh")
PER_KW = Unit("capacity cost", "_per_kw", 1000)
PER_MW = Unit("capacity cost", "_per_mw")
PER_KWH = Unit("energy cost", "_per_kwh", 1000)
PER_MWH = Unit("energy cost", "_per_mwh")
THOUSAND_DOLLARS = Unit("money", "_k", 1000)
DOLLARS = Unit("money", "_usd")
PERCENT = Unit("share", "_pct", 0.01)
FRACTION = Unit("share", "_fraction")


def convert_units(column: ColumnOrName, from_unit: Unit, to_unit: Unit) -> Column:
    """Convert values from `from_unit` to `to_unit`."""
    if from_unit.quantity != to_unit.quantity:
        raise ValueError(
            f"There is no way from {from_unit.quantity} to {to_unit.quantity}"
        )
    return (
        as_column(column) * (from_unit.size / to_unit.size)
        + (from_unit.zero - to_unit.zero) / to_unit.size
    )


@dataclass(frozen=True)
class UnitRepair:
    """A quantity's valid range and the multipliers that correct common unit errors.

    To keep corrections unambiguous, the source ranges of the factors must not overlap each other
    or the valid range.
    """

    low: float
    high: float
    factors: Sequence[float]

    def __post_init__(self):
        if self.low > self.high or any(factor <= 0 for factor in self.factors):
            raise ValueError(
                "A unit repair needs an ordered range and positive factors"
            )
        ranges = sorted(
            (self.low / factor, self.high / factor) for factor in (1, *self.factors)
        )
        for lower, upper in pairwise(ranges):
            if lower[1] >= upper[0]:
                raise ValueError(f"The source ranges {lower} and {upper} overlap")

    def __call__(self, column: ColumnOrName) -> Column:
        column = as_column(column)
        candidates = [column, *(column * factor for factor in self.factors)]
        return coalesce(
            *(null_out_of_range(value, self.low, self.high) for value in candidates)
        )


def repair_units(
    column: ColumnOrName, category: ColumnOrName, repairs: Mapping[str, UnitRepair]
) -> Column:
    """Correct unit errors by category. Uncorrectable values become null; unlisted categories are unchanged."""
    repaired = as_column(column)
    for name, repair in repairs.items():
        repaired = when(as_column(category) == name, repair(column)).otherwise(repaired)
    return repaired
