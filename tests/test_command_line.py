import pytest

from tests.comparing import collect_sorted_rows
from wattledger import cli


@pytest.fixture
def run(spark, small, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(
        [*args, "--source", small.folder, "--warehouse", warehouse.root]
    )


def test_build_accepts_settings_file(run, warehouse, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('datasets = ["demand"]\nyears = [2020]\n')
    assert run("build_warehouse", "--settings", str(settings_path)) == 0
    assert collect_sorted_rows(
        warehouse.read("load_hourly_demand").select("report_year").distinct()
    ) == [(2020,)]


@pytest.mark.parametrize("text", ["years = [1066]", "colour = 1", "years = ["])
def test_invalid_settings_are_rejected_before_build_starts(run, tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit, match="2"):
        run("build_warehouse", "--settings", str(tmp_path / "settings.toml"))
    assert not (tmp_path / "warehouse").exists()


def test_foreign_key_check_reports_violations_before_failing(run, warehouse, capsys):
    assert run("check_foreign_keys") == 1
    assert (
        "orphan_key" in capsys.readouterr().out
        and warehouse.read("check_foreign_keys").count() > 0
    )
    assert run("check_foreign_keys", "--no-strict") == 0


def test_period_options_are_passed_to_jobs_and_exports(run, warehouse):
    assert (
        run("capacity_factors", "--frequency", "annual", "--start", "2021-01-01") == 0
    )
    assert (
        run(
            "export_view", "fuel_totals", "--frequency", "annual", "--end", "2018-12-31"
        )
        == 0
    )
    for table in ("capacity_factors", "report_fuel_totals_csv"):
        assert warehouse.read(table).select("report_date").distinct().count() == 1


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert "estimate_state_demand" in capsys.readouterr().out
