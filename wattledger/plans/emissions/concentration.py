"""Concentration of state emissions across stack hours, used to assess whether targeting the highest is worthwhile."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import Source, job
from wattledger.operators.reducers import Fold, GroupValues
from wattledger.operators.reducing import format_errors, reduce_groups
from wattledger.plans.emissions.hourly import chosen_readings
from wattledger.plans.emissions.partitions import POLLUTANTS, PARTITION_COLUMNS
from wattledger.sources.warehouse import Warehouse


class RankedMass(NamedTuple):
    """Partial Gini aggregate over readings in ascending order: count, sum and rank-weighted sum."""

    readings: int
    mass: float
    ranked_mass: float

    @classmethod
    def of(cls, values: GroupValues) -> "RankedMass":
        if values[0] < 0:
            raise ValueError("negative")
        reading_count, mass, ranked_mass = 0, 0.0, 0.0
        for value, count in values.counted():
            mass += value * count
            ranked_mass += value * count * (reading_count + (count + 1) / 2)
            reading_count += count
        return cls(reading_count, mass, ranked_mass)

    def followed_by(self, higher: "RankedMass") -> "RankedMass":
        ranked_mass = (
            self.ranked_mass + higher.ranked_mass + self.readings * higher.mass
        )
        return self._make(
            (self.readings + higher.readings, self.mass + higher.mass, ranked_mass)
        )

    def gini(self) -> float:
        if not self.mass:
            raise ValueError("no_emissions")
        return (2 * self.ranked_mass / self.mass - self.readings - 1) / self.readings


GINI = Fold(RankedMass.of, RankedMass.followed_by, RankedMass.gini)


@job(
    "report_year int, state string, readings bigint, so2_gini double, nox_gini double, co2_gini double, errors string",
    key=PARTITION_COLUMNS,
    reads_warehouse=True,
)
def emission_concentration(
    spark: SparkSession,
    source: Source,
    *,
    years: Collection[int] | None = None,
    states: Collection[str] | None = None,
    plants: Collection[int] | None = None,
    warehouse: Warehouse | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the Gini coefficient of each pollutant's non-null hourly readings, by state and year.

    The coefficient is 0 when all readings are equal and approaches 1 when a few dominate. A pollutant with a
    negative reading or only zeros gets a null result and is listed in `errors`; with `strict`, the job fails instead.
    """
    readings = chosen_readings(
        spark,
        source,
        warehouse,
        years,
        states,
        plants,
        [*PARTITION_COLUMNS, *POLLUTANTS],
    )
    coefficients = reduce_groups(
        readings, PARTITION_COLUMNS, dict.fromkeys(POLLUTANTS, GINI), strict=strict
    )
    column_renames = {
        pollutant: f"{pollutant.partition('_')[0]}_gini" for pollutant in POLLUTANTS
    }
    return coefficients.withColumn("errors", format_errors()).withColumnsRenamed(
        {"row_count": "readings", **column_renames}
    )
