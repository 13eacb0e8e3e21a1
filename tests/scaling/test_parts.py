from wattledger import Source
from wattledger.plans.parts.hierarchy import described_parts
from wattledger.plans.parts.ownership import part_totals


def test_generators_are_shuffled_before_exploding_into_parts(spark, small, shuffles):
    source = Source(small.folder)
    assert [
        shuffles(build_parts(spark, source), "part_id")
        for build_parts in (described_parts, part_totals)
    ] == [0, 0]
