"""Test market basket analysis against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.builders import make_event, make_df, rows
from tests.sql_check import sql_rows
from tillstream.operators import components, cooccurrence, orders
from tillstream.operators.baskets import Baskets
from tillstream.plans.reports.queries import frequent_item_sets
from tillstream.schema import ORDER_EVENT_SCHEMA, struct_of


def make_baskets(spark, transactions):
    events = [
        make_event("08:00:00", user_id=f"u-{user}", item_id=item)
        for user, items in enumerate(transactions)
        for item in items
    ]
    return Baskets.of(
        orders.filter_valid(make_df(spark, ORDER_EVENT_SCHEMA, events * 2))
    )


def count_subsets(transactions, sizes):
    return Counter(
        subset
        for items in transactions
        for size in sizes
        for subset in combinations(sorted(items), size)
    )


def test_pairs_match_brute_force_with_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_BLOCK", 16)
    rng = random.Random(5)
    item_ids = ["", "～", "\U0001f35c", *[f"i-{number}" for number in range(70)]]
    transactions = [rng.sample(item_ids, size) for size in [32, 33, 40, 50, 60, 70]]
    transactions += [rng.sample(item_ids[:25], rng.randint(1, 4)) for _ in range(300)]
    item_counts = count_subsets(transactions, [1])
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[(a,)],
            item_counts[(b,)],
            pair_count * len(transactions) / (item_counts[(a,)] * item_counts[(b,)]),
        )
        for (a, b), pair_count in count_subsets(transactions, [2]).items()
        if pair_count >= 3
    ]
    assert rows(make_baskets(spark, transactions).pairs()) == sorted(expected)


def test_affinity_groups_match_brute_force_with_small_and_large_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_BLOCK", 16)
    rng = random.Random(6)
    item_ids = [f"i-{number}" for number in range(120)]
    transactions = [
        rng.sample(item_ids[start : start + 60], 36)
        for start in (0, 60)
        for _ in range(4)
    ]
    transactions += [rng.sample(item_ids[:20], rng.randint(1, 4)) for _ in range(40)]
    item_counts, groups, degrees = (
        count_subsets(transactions, [1]),
        {item: {item} for item in item_ids},
        Counter(),
    )
    for (a, b), pair_count in count_subsets(transactions, [2]).items():
        if (
            pair_count >= 3
            and pair_count * len(transactions)
            >= 2 * item_counts[(a,)] * item_counts[(b,)]
        ):
            degrees.update([a, b])
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (item, min(groups[item]), len(groups[item]), degrees[item])
        for (item,) in item_counts
    ]
    assert rows(make_baskets(spark, transactions).affinity_groups()) == sorted(expected)


def test_linked_items_avoids_materializing_all_pairs_for_large_baskets(spark):
    baskets = make_baskets(
        spark, [[f"i-{number}" for number in range(1000)]] * 3 + [["other"]] * 3
    )
    link_rows = cooccurrence.linked_items(
        baskets.members, baskets.items, baskets.sizes, baskets.count, 3, 2
    ).collect()
    assert sum(row.links for row in link_rows) == 1000 * 999
    assert len(link_rows) <= 2000


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_finds_frequent_itemsets_of_every_size(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = "SELECT list(item_id) FROM {{basket_members}} GROUP BY user_id, day"
    transactions = [items for (items,) in sql_rows(statement, data_dir)]
    counts = count_subsets(
        transactions, range(2, max(map(len, transactions), default=0) + 1)
    )
    frequent_itemsets = {items: count for items, count in counts.items() if count >= 3}
    expected = [
        (list(items), len(items), count, count / len(transactions))
        for items, count in frequent_itemsets.items()
    ]
    assert rows(frequent_item_sets(spark, data_dir)) == sorted(expected)


def test_single_item_baskets_raise_min_support_count(spark):
    transactions = [["a", "b"]] * 5 + [["a", "c"]] * 4 + [["d"]] * 32
    assert rows(make_baskets(spark, transactions).frequent_sets(one_in=10)) == [
        (["a", "b"], 2, 5, 5 / 41)
    ]


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [sorted(edge) for edge in zip(chain, chain[1:])] + [[100, 102], [101, 102]]
    roots_df = components.connected_components(
        make_df(spark, struct_of(low="long", high="long"), edges)
    )
    assert rows(roots_df) == [(node, 0) for node in range(1, 60)] + [
        (101, 100),
        (102, 100),
    ]
