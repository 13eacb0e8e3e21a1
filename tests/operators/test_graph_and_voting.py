import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, reference_connected_components
from wattledger.operators import voting
from wattledger.operators.graph import connected_components, number_linked_groups
from wattledger.operators.harvesting import harvest_table


def test_connected_components_with_long_chain_hub_and_cycles(frame):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(300, 400)),
        (600, 601),
        (601, 600),
    ]
    actual = connected_components(
        frame("a int, b int", [*edges, (700, 700), (800, None)]), "a", "b"
    )
    assert dict(collect_sorted_rows(actual)) == reference_connected_components(edges)


@pytest.mark.parametrize("links_per_row", [256, 12])
def test_linked_group_numbering_is_independent_of_scope_size(frame, links_per_row):
    rng = random.Random(1)
    links = [
        (plant, str(rng.randrange(size)), str(rng.randrange(size)))
        for plant, size in enumerate([6, 10, 80])
        for _ in range(size)
    ]
    root_by_node = reference_connected_components(
        [
            ((plant, 0, generator), (plant, 1, boiler))
            for plant, generator, boiler in links
        ]
    )
    roots = sorted(set(root_by_node.values()))
    expected = {
        (
            plant,
            generator,
            [root for root in roots if root[0] == plant].index(
                root_by_node[plant, 0, generator]
            )
            + 1,
        )
        for plant, generator, _ in links
    }
    df = frame("plant int, generator string, boiler string", links)
    units = number_linked_groups(
        df, ["plant"], "generator", "boiler", "unit", links_per_row
    )
    assert collect_sorted_rows(units) == sorted(expected)


def test_voting_rules(frame):
    values_by_key = {
        "clear": "aaaaaaaabb",
        "borderline": "aaaaaaabbb",
        "tied": "bbaa",
        "silent": [None],
    }
    df = frame(
        "k string, v string",
        [
            (key, value)
            for key, values in values_by_key.items()
            for value in [*values, None]
        ],
    )
    actual = voting.aggregate_votes(
        df,
        ["k"],
        ["v"],
        mode=voting.most_frequent("v"),
        untied=voting.sole_most_frequent("v"),
        above=voting.majority("v"),
        at_least=voting.majority("v", inclusive=True),
        votes=voting.total_votes("v"),
    )
    assert collect_sorted_rows(actual) == [
        ("borderline", "a", "a", None, "a", 10),
        ("clear", "a", "a", "a", "a", 10),
        ("silent", None, None, None, None, 0),
        ("tied", "a", None, None, None, 4),
    ]
    consistent = voting.value_consistency(df, ["k"], "v").filter("is_consistent")
    assert collect_sorted_rows(consistent) == [("clear", "a", 8, 0.8, True)]


def test_harvest_reports_conflicts_and_accepts_custom_rules(frame):
    tables = {
        "sales": frame(
            "id int, state string, size int", [(1, "XA", 3), (2, "XA", None)]
        ),
        "plants": frame(
            "id int, state string, size int", [(1, "XB", 5), (None, "XC", 1)]
        ),
        "keyless": frame("state string", [("XD",)]),
    }
    rules = {"state": voting.UNIQUE, "size": voting.FieldRule(F.max, "never")}
    assert collect_sorted_rows(harvest_table(tables, ["id"], rules)) == [
        (1, "size", "5", 2, None, None),
        (1, "state", None, 2, "not_unique", "plants=XB|sales=XA"),
        (2, "state", "XA", 1, None, None),
    ]
