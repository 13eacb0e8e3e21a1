import re

from wattledger.operators import gathering
from wattledger.plans.economics.performance import generator_calendar


def test_partition_count_scales_with_calendar_size(spark, made_up, monkeypatch, capsys):
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 12)
    num_plants = spark.sparkContext.defaultParallelism + 20
    generators = [
        {"plant_id": plant_id, "generator_id": "1", "report_year": 2020}
        for plant_id in range(num_plants)
    ]
    calendar_df = generator_calendar(
        spark, made_up(load_generators=generators, load_generator_output=[])
    )
    calendar_df.explain()
    assert re.search(
        rf"hashpartitioning\(plant_id#\w+, {num_plants}\)", capsys.readouterr().out
    )
    assert calendar_df.count() == 12 * num_plants
