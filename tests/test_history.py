import os

from rowtide.plans.state_jobs import current_state_orders, orders_history_scd2


def test_open_versions_of_orders_are_the_current_orders(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history = orders_history_scd2(spark, root).cache()
    current = current_state_orders(spark, root)
    assert sorted(history.where("is_current").select(*current.columns).collect(), key=repr) == sorted(current.collect(), key=repr)
    assert history.where("is_current <> (valid_to is null)").count() == 0 and history.count() > current.count()
