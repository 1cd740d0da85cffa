"""Order book, restored rows and product demand against plain Python over all decoded changes."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.operators import state
from rowtide.plans import state_jobs
from rowtide.plans.common import records, registry, topic
from tests.conftest import data_dir

WARSAW = ZoneInfo("Europe/Warsaw")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request):
    return data_dir(request.param)


def histories(spark, root, table):
    """Each key's good changes by log position."""
    events = state.keyed_events(cl.decode_topic(records(spark, root), registry(spark, root), topic(table)))
    out = defaultdict(list)
    for e in events.collect():
        out[e.row_key].append(e)
    return {k: sorted(v, key=lambda e: (e.lsn, e.offset)) for k, v in out.items()}


def local_day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, WARSAW).date()


def test_order_book_of_every_day(spark, root):
    orders = histories(spark, root, "orders")
    days = [local_day(e.ts_ms) for h in orders.values() for e in h]
    found = sorted(tuple(r) for r in state_jobs.open_orders_daily(spark, root).collect())
    assert [r[0] for r in found] == [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    for day, n, units, customers in found[::17] + found[-1:]:
        last = [([e for e in h if local_day(e.ts_ms) <= day] or [None])[-1] for h in orders.values()]
        rows = [e.after for e in last if e is not None and e.op != "d"]
        assert (n, units, customers) == (len(rows), sum(r.quantity or 0 for r in rows), len({r.customer_id for r in rows} - {None}))


def test_restored_rows(spark, root):
    since = dt.datetime(2025, 6, 1, tzinfo=WARSAW).timestamp() * 1000
    known, expected = {}, {}
    for table in ("customers", "products", "orders"):
        changes = histories(spark, root, table)
        back = {k: [e.after for e in h if e.op != "d"][-1] for k, h in changes.items()
                if h[-1].op == "d" and h[-1].ts_ms >= since and any(e.op != "d" for e in h)}
        known[table] = set(back) | {k for k, h in changes.items() if h[-1].op != "d"}
        for k, row in back.items():
            missing = table == "orders" and not ({row.customer_id} - {None} <= known["customers"] and {row.product_id} - {None} <= known["products"])
            expected[topic(table), k] = (row.asDict(), changes[k][-1].ts_ms, missing)
    found = {(r.topic, r.id): r for r in state_jobs.restore_deleted_rows(spark, root).withColumn("ms", F.unix_millis("deleted_at")).collect()}
    assert found.keys() == expected.keys() and found
    for key, (row, ms, missing) in expected.items():
        assert (found[key].ms, found[key].missing_parent) == (ms, missing)
        assert {c: found[key][c] for c in row} == row
