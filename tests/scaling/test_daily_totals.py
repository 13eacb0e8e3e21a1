from datetime import date

from tests.comparing import collect_sorted_rows
from wattledger.streaming.emissions import READING_LOG, aggregate_daily_totals


def test_reading_log_is_shuffled_once_before_any_sort(frame, capsys):
    reading_key = {
        "monitor_plant_id": 1,
        "op_date": date(2020, 1, 1),
        "stack_id": "1",
        "op_hour": 0,
    }
    totals_df = aggregate_daily_totals(
        frame(
            READING_LOG.columns,
            [{**reading_key, "row_id": n, "co2_tons": float(n)} for n in (1, 2)],
        )
    )
    totals_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan
    assert collect_sorted_rows(totals_df.select("readings", "co2_tons")) == [(1, 2.0)]
