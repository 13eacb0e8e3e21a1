"""Declarative validation cases for plants, generators and fuels, used by the jobs in `plausibility`."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Sample:
    """A `measure` and its `weight`, selected from a dataset filtered by the SQL predicate `where`."""

    dataset: str
    measure: str
    subset: str = "all"
    where: str = "true"
    weight: str = "1"

    @property
    def name(self) -> str:
        return f"{self.dataset}|{self.measure}|{self.subset}"


@dataclass(frozen=True)
class PercentileLimit:
    """Optional lower and upper bounds on a weighted percentile of a sample."""

    sample: Sample
    percentile: int
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class DriftCheck:
    """The low, middle and high percentiles of a sample to check against the range of their yearly values."""

    sample: Sample
    percentiles: tuple[int, int, int] = (5, 50, 95)


def make_fuel_sample(
    dataset: str, measure: str, fuel: str, weight: str = "1", where: str = "true"
) -> Sample:
    """Build a sample filtered by `fuel`: a lowercase fuel type, or uppercase energy source codes joined by `+`."""
    column = "fuel_type" if fuel.islower() else "energy_source"
    in_values = "', '".join(fuel.split("+"))
    return Sample(
        dataset, measure, fuel, f"{column} IN ('{in_values}') AND {where}", weight
    )


def _make_limits(
    sample: Sample, **percentile_bounds: tuple[float | None, float | None]
) -> list[PercentileLimit]:
    return [
        PercentileLimit(sample, int(name.removeprefix("p")), *bounds)
        for name, bounds in percentile_bounds.items()
    ]


def _make_heat_content_sample(dataset: str, fuel: str) -> Sample:
    return make_fuel_sample(dataset, "mmbtu_per_unit", fuel, "fuel_units")


def _make_filed_fuel_sample(measure: str, fuel: str) -> Sample:
    weight = (
        "fuel_quantity * mmbtu_per_unit"
        if measure == "cost_per_mmbtu"
        else "fuel_quantity"
    )
    return make_fuel_sample("filings", measure, fuel, weight)


def _size(fuel: str) -> Sample:
    return make_fuel_sample("generators", "capacity_mw", fuel)


# Low gas prices changed how gas generators are dispatched, so earlier years are not representative.
_DATE_FILTERS_BY_FUEL = {"coal": "true", "gas": "year(report_date) >= 2015"}
_CAPACITY_FACTOR_SAMPLES = {
    fuel: make_fuel_sample(
        "utilization",
        "capacity_factor",
        fuel,
        "capacity_mw",
        f"{date_filter} AND capacity_factor != 0",
    )
    for fuel, date_filter in _DATE_FILTERS_BY_FUEL.items()
}
_FILED_CAPACITY = Sample("filings", "capacity_mw")
_FILED_CAPEX = Sample("filings", "capex_per_mw", weight="capacity_mw")
_FILED_FUEL_COST = Sample(
    "filings", "fuel_cost_per_mwh", where="fuel_cost_per_mwh > 0", weight="net_mwh"
)
_FILED_NONFUEL_COST = Sample(
    "filings",
    "nonfuel_cost_per_mwh",
    where="nonfuel_cost_per_mwh > 0",
    weight="net_mwh",
)
_FILED_CAPACITY_FACTOR = Sample(
    "filings", "capacity_factor", where="capacity_factor > 0.05"
)

# Limits are in MW, dollars, and MMBtu per ton of coal, barrel of oil and Mcf of gas.
FILED_PLANT_LIMITS = (
    *_make_limits(_FILED_CAPACITY, p95=(None, 2000)),
    *_make_limits(
        Sample("filings", "capacity_mw", "steam", "plant_kind = 'steam'"),
        p95=(None, 2500),
    ),
    *_make_limits(_FILED_CAPEX, p50=(200_000, 600_000), p95=(None, 2_200_000)),
    *_make_limits(_FILED_FUEL_COST, p50=(10, 25), p95=(None, 80)),
    *_make_limits(_FILED_NONFUEL_COST, p5=(1.2, None), p30=(2.5, 5), p95=(None, 25)),
    *_make_limits(
        _FILED_CAPACITY_FACTOR, p50=(0.5, None), p70=(0.6, 0.8), p95=(None, 0.9)
    ),
    *_make_limits(
        _make_filed_fuel_sample("mmbtu_per_unit", "coal"), p5=(15, None), p95=(None, 26)
    ),
    *_make_limits(
        _make_filed_fuel_sample("mmbtu_per_unit", "oil"),
        p5=(5.5, None),
        p95=(None, 6.8),
    ),
    *_make_limits(
        _make_filed_fuel_sample("mmbtu_per_unit", "gas"),
        p5=(0.98, None),
        p95=(None, 1.08),
    ),
    *_make_limits(
        _make_filed_fuel_sample("cost_per_mmbtu", "coal"),
        p5=(0.75, None),
        p95=(None, 4.2),
    ),
    *_make_limits(
        _make_filed_fuel_sample("cost_per_mmbtu", "oil"), p5=(5, None), p95=(None, 25)
    ),
    *_make_limits(
        _make_filed_fuel_sample("cost_per_mmbtu", "gas"), p5=(1.8, None), p95=(None, 12)
    ),
    *_make_limits(
        _make_filed_fuel_sample("cost_per_unit", "coal"), p10=(7, None), p95=(None, 100)
    ),
    *_make_limits(
        _make_filed_fuel_sample("cost_per_unit", "oil"), p5=(25, None), p95=(None, 140)
    ),
    *_make_limits(
        _make_filed_fuel_sample("cost_per_unit", "gas"), p5=(2, None), p95=(None, 12)
    ),
)
OPERATIONS_LIMITS = (
    *(
        limit
        for dataset in ("totals", "boilers")
        for limit in (
            *_make_limits(_make_heat_content_sample(dataset, "coal"), p50=(10, 30)),
            *_make_limits(
                _make_heat_content_sample(dataset, "oil"), p5=(5, None), p95=(None, 6.6)
            ),
            *_make_limits(
                _make_heat_content_sample(dataset, "DFO"),
                p5=(5.5, None),
                p50=(5.75, 5.85),
                p95=(None, 6),
            ),
        )
    ),
    *_make_limits(
        _make_heat_content_sample("totals", "gas"),
        p20=(0.95, None),
        p50=(0.975, 1.075),
        p90=(None, 1.1),
    ),
    *_make_limits(
        _make_heat_content_sample("boilers", "gas"),
        p1=(0.95, None),
        p50=(1.018, 1.036),
        p99=(None, 1.15),
    ),
    *_make_limits(
        _make_heat_content_sample("boilers", "BIT"),
        p5=(17, None),
        p50=(20.5, 26.5),
        p95=(None, 30),
    ),
    *_make_limits(
        _make_heat_content_sample("boilers", "SUB"),
        p5=(15, None),
        p50=(16.5, 18),
        p95=(None, 20.5),
    ),
    *_make_limits(
        _make_heat_content_sample("boilers", "LIG"),
        p5=(10, None),
        p50=(12, 14),
        p95=(None, 15),
    ),
    *_make_limits(
        _CAPACITY_FACTOR_SAMPLES["coal"],
        p10=(0.04, None),
        p60=(0.5, 0.9),
        p95=(None, 0.95),
    ),
    *_make_limits(
        _CAPACITY_FACTOR_SAMPLES["gas"],
        p15=(0.01, None),
        p65=(0.4, 0.7),
        p95=(None, 0.95),
    ),
    *_make_limits(_size("BIT"), p45=(30, None), p90=(None, 700)),
    *_make_limits(_size("SUB+LIG"), p35=(30, None), p90=(None, 800)),
    *_make_limits(_size("NG"), p55=(30, None), p90=(None, 250)),
)

_COST_WEIGHTS = {
    "cost_per_mmbtu": "total_mmbtu",
    "cost_per_mwh": "net_mwh",
    "heat_rate": "net_mwh",
}
HISTORICAL_DRIFT_CHECKS = (
    *(
        DriftCheck(make_fuel_sample("costs", measure, fuel, weight, date_filter))
        for fuel, date_filter in _DATE_FILTERS_BY_FUEL.items()
        for measure, weight in _COST_WEIGHTS.items()
    ),
    DriftCheck(
        make_fuel_sample("costs", "capacity_factor", "coal", "capacity_mw"), (5, 60, 95)
    ),
    DriftCheck(
        make_fuel_sample(
            "costs",
            "capacity_factor",
            "gas",
            "capacity_mw",
            _DATE_FILTERS_BY_FUEL["gas"],
        ),
        (10, 65, 95),
    ),
    DriftCheck(Sample("generators", "capacity_mw"), (55, 70, 95)),
    DriftCheck(_size("NUC")),
    DriftCheck(_size("NG")),
    DriftCheck(_size("BIT+SUB+LIG"), (25, 50, 95)),
    DriftCheck(_size("SUB+LIG"), (10, 50, 95)),
    *map(
        DriftCheck,
        (_FILED_CAPACITY, _FILED_CAPEX, _FILED_FUEL_COST, _FILED_CAPACITY_FACTOR),
    ),
    DriftCheck(_FILED_NONFUEL_COST, (5, 30, 95)),
    *(
        DriftCheck(_make_filed_fuel_sample(measure, fuel))
        for measure in ("mmbtu_per_unit", "cost_per_mmbtu", "cost_per_unit")
        for fuel in ("coal", "oil", "gas")
    ),
)
RESAMPLED_DRIFT_CHECKS = tuple(
    DriftCheck(_make_heat_content_sample(dataset, fuel))
    for dataset in ("totals", "boilers")
    for fuel in ("coal", "oil", "gas")
)
