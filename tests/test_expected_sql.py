"""Compare each job that has reference SQL against that SQL, using realistic, dirty and empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, expected_rows, open_duckdb
from tests.roughening import write_empty_copy
from wattledger import Source
from wattledger.catalog import all_jobs, has_sql
from wattledger.plans.operations.receipts import MINE_COLUMNS, load_fuel_receipts

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.fixture(scope="module")
def empty(samples, tmp_path_factory) -> Source:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_copy(samples / "sf0.001", folder)
    return Source(folder)


@pytest.fixture(scope="module", params=["small", "rough", "empty"])
def results(request, spark):
    """Run the selected jobs in a small thread pool, since a single job leaves most cores idle."""
    source = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    job_names = [name for name in JOBS_WITH_SQL if name in selected]
    futures = {
        name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
        for name in job_names
    }
    yield futures, open_duckdb(source.folder)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    futures, connection = results
    assert_same_rows(
        futures[name].result(), expected_rows(connection, name), JOBS[name].table.key
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_sql(name) and JOBS[name].table.key]
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).count() == 0


def test_receipts_match_reference_sql_and_mine_ids_map_one_to_one_to_mines(
    spark, dataset
):
    receipts = load_fuel_receipts(spark, dataset).toArrow()
    assert_same_rows(
        receipts.drop(["mine_id"]),
        expected_rows(open_duckdb(dataset.folder), "clean_receipts"),
        ["row_id"],
    )
    rows = receipts.to_pylist()
    assert all(
        (row["mine_id"] is None) == (None in (row["mine_name"], row["mine_state"]))
        for row in rows
    )
    mines = {
        (row["mine_id"], tuple(map(row.get, MINE_COLUMNS)))
        for row in rows
        if row["mine_id"] is not None
    }
    assert (
        0
        < len(mines)
        == len({mine_id for mine_id, _ in mines})
        == len({attributes for _, attributes in mines})
    )
