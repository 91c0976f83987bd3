import random

from tests.builders import make_df, rows
from tillstream.operators.containment import find_covered_sets
from tillstream.schema import struct_of


def test_covered_sets_match_pairwise_comparison(spark):
    rng = random.Random(4)
    elements = ["", *map(str, range(14))]
    sets = {
        f"set-{i}": {"in every set", *rng.sample(elements, rng.randint(0, 5))}
        for i in range(150)
    }
    sets["alone"] = {"in every set", "only here"}
    expected = []
    for name, members in sets.items():
        superset_names = [
            other
            for other in sets
            if members < sets[other] or (members == sets[other] and other < name)
        ]
        expected += (
            [(name, len(members), min(superset_names))] if superset_names else []
        )

    member_rows = [
        (name, element) for name, members in sets.items() for element in members
    ] * 2
    assert rows(
        find_covered_sets(
            make_df(spark, struct_of(name="string", element="string"), member_rows)
        )
    ) == sorted(expected)
