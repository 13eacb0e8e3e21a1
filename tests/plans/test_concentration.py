import pytest

from tests.comparing import (
    assert_same_rows,
    expected_rows,
    open_duckdb,
    collect_sorted_rows,
)
from wattledger import DataCheckError, Source
from wattledger.operators import reducing
from wattledger.plans.emissions.concentration import emission_concentration
from wattledger.plans.emissions.partitions import HOURLY_EMISSIONS, POLLUTANTS


def test_concentration_handles_uniform_skewed_negative_zero_and_null_emissions(
    spark, frame
):
    masses = {
        "XA": [(3.0, 0.0, 1.0), (3.0, 0.0, 2.0), (3.0, 0.0, 3.0), (3.0, 8.0, None)],
        "XB": [(-1.0, 0.0, None), (5.0, 0.0, None)],
    }
    rows = [
        {"report_year": 2021, "state": state, **dict(zip(POLLUTANTS, row))}
        for state in masses
        for row in masses[state]
    ]
    source = Source(tables={"hourly_emissions": frame(HOURLY_EMISSIONS.columns, rows)})
    assert collect_sorted_rows(emission_concentration(spark, source)) == [
        (2021, "XA", 4, 0, 0.75, pytest.approx(2 / 9), None),
        (2021, "XB", 2, None, None, None, "nox_lbs=no_emissions|so2_lbs=negative"),
    ]
    with pytest.raises(DataCheckError, match="XB"):
        emission_concentration(spark, source, strict=True)


def test_gini_matches_lorenz_curve_reference_when_states_span_multiple_tasks(
    spark, small, monkeypatch
):
    monkeypatch.setattr(reducing, "VALUES_PER_TASK", 40)
    expected = expected_rows(open_duckdb(small.folder), "emission_concentration")
    assert_same_rows(
        emission_concentration(spark, small).toArrow(),
        expected,
        emission_concentration.table.key,
    )
