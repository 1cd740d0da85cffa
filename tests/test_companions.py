"""Items with common owners, against plain counting on small made-up rows."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from rowtide.operators.companions import companions


def counted(rows, most, least):
    held = defaultdict(set)
    for owner, item in rows:
        if owner is not None and item is not None:
            held[owner].add(item)
    common = Counter(pair for items in held.values() for pair in permutations(items, 2))
    partners = defaultdict(list)
    for (item, other), n in common.items():
        if n >= least:
            partners[item].append((-n, other))
    return {(item, rank, other, -n) for item, found in partners.items() for rank, (n, other) in enumerate(sorted(found)[:most], 1)}


def made_up_orders():
    """Small baskets, three customers who ordered nearly everything, repeated rows and nulls."""
    rng = np.random.default_rng(7)
    rows = [(int(c), int(p)) for c, p in zip(rng.integers(0, 150, 500), rng.zipf(1.3, 500) % 90 - 5)]
    rows += [(1000 + c, p) for c in range(3) for p in range(-5, 85) if (p + c) % 7]
    return rows + rows[:40] + [(None, 1), (1, None), (None, None)]


@pytest.mark.parametrize("many", [1000, 20, 0])
def test_same_partners_however_owners_are_counted(spark, many):
    rows = made_up_orders()
    df = spark.createDataFrame(rows, "customer_id long, product_id int")
    found = companions(df, "customer_id", "product_id", many=many, block_items=4)
    assert {tuple(r) for r in found.collect()} == counted(rows, 5, 2)


def test_many_owners_of_many_items(spark):
    rows = [(c, p) for c in range(1100) for p in range(4) if c % (p + 2)]  # more owners than one matrix product covers
    found = companions(spark.createDataFrame(rows, "c long, p long"), "c", "p", most=2, many=1)
    assert {tuple(r) for r in found.collect()} == counted(rows, 2, 2)


def test_no_rows(spark):
    assert companions(spark.createDataFrame([], "c long, p long"), "c", "p").collect() == []
