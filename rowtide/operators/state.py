"""Table state rebuilt from decoded change events.

Change events of a row are ordered by the log position ``lsn`` (ties broken
by the larger record offset), never by broker offset or timestamp.  Picking
the last event per key is an aggregation with ``max_by``, which combines
map-side, so a key that holds a large share of all changes costs one partial
row per task rather than one huge group.  Comparing an event with the key's
previous or next one scans blocks of a range partitioning, which also cuts
through the events of a single key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.changelog import distinct_records, event_key, good
from rowtide.operators.sequence import next_in_order, previous_in_order, range_blocks


def keyed_events(decoded: DataFrame) -> DataFrame:
    """Good events, copies once, with ``row_key``."""
    return distinct_records(good(decoded)).withColumn("row_key", event_key())


def last_per_key(events: DataFrame, key: str = "row_key", order=("lsn", "offset"), carry=("op", "after")) -> DataFrame:
    """The event with the greatest ``order`` per ``key``; columns ``carry``."""
    win = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    return events.groupBy(key).agg(win.alias("_last")).select(key, "_last.*")


def current_state(decoded: DataFrame, before_ms: int | None = None) -> DataFrame:
    """Rows whose last event is not a delete, in the latest row schema.

    With ``before_ms``, only events committed (``ts_ms``) before that epoch
    millisecond count: the table as it stood at that instant.
    """
    events = good(decoded).withColumn("row_key", event_key())  # copies of the last event don't change it
    if before_ms is not None:
        events = events.where(F.col("ts_ms") < F.lit(before_ms))
    last = last_per_key(events.select("row_key", "lsn", "offset", "op", "after"))
    return last.where(F.col("op") != "d").select("after.*")


def with_snapshot(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """Current rows from a snapshot read in chunks and the changes logged meanwhile, as keyed last entries.

    ``events`` are good keyed events (``row_key``, ``lsn``, ``offset``, ``op``,
    ``after``).  ``chunks`` holds ``row_key``, ``after`` and ``read_lsn``, the
    log position that the row was read at and whose changes it shows.  The
    newest entry of a key wins, whatever the order in which chunks and changes
    arrive and however often.  An entry that was in the log when its chunk was
    read counts as the log's.  Returns ``row_key``, ``op``, ``after`` and
    ``origin``, log or snapshot; deleted rows stay with op d.
    """
    logged = events.select("row_key", "lsn", "offset", "op", "after", F.lit(True).alias("logged"))
    read = chunks.select("row_key", F.col("read_lsn").alias("lsn"), F.lit(None).cast("long").alias("offset"), F.lit("r").alias("op"), "after",
                         F.lit(False).alias("logged"))
    newest = F.max_by(F.struct("op", "after"), F.struct("lsn", "offset"))
    return (logged.unionByName(read).where(F.col("row_key").isNotNull()).groupBy("row_key")
            .agg(newest.alias("_last"), F.bool_or("logged").alias("_logged"))
            .select("row_key", "_last.*", F.when(F.col("_logged"), "log").otherwise("snapshot").alias("origin")))


def validity_history(decoded: DataFrame) -> DataFrame:
    """One row per non-delete version with ``valid_from``/``valid_to``.

    ``valid_to`` is the commit time of the key's next event of any kind, so a
    delete closes the version before it and gives no row of its own.
    """
    events = keyed_events(decoded).select("row_key", "lsn", "offset", "op", "ts_ms", "after")
    nxt = next_in_order(events, ["row_key"], ["lsn", "offset"], F.struct("ts_ms"), "_next")
    return (nxt.where(F.col("op") != "d")
            .select("after.*",
                    F.timestamp_millis("ts_ms").alias("valid_from"),
                    F.timestamp_millis(F.col("_next.ts_ms")).alias("valid_to"),
                    F.col("_next").isNull().alias("is_current"),
                    "lsn"))


def daily_states(events: DataFrame, day: Column) -> DataFrame:
    """From which day on each key has which state: ``row_key``, ``day``, ``until`` (null: to this day), ``op``, ``after``.

    The state at a day's end is the key's event with the highest log position
    among those committed by then; ``day`` is an event's local day of commit.
    Events are first reduced to the last of each key and day, so a hot key has
    as many rows as there are days.
    """
    order = F.struct("lsn", "offset")
    days = (events.withColumn("day", day).groupBy("row_key", "day")
            .agg(F.max(order).alias("at"), F.max_by(F.struct("op", "after"), order).alias("state")))
    by_day = Window.partitionBy("row_key").orderBy("day")
    before = F.max("at").over(by_day.rowsBetween(Window.unboundedPreceding, -1))  # a later log position may be committed on an earlier day
    return (days.withColumn("before", before).where(F.col("before").isNull() | (F.col("at") > F.col("before")))
            .select("row_key", "day", F.lead("day").over(by_day).alias("until"), "state.*"))


def running_totals(states: DataFrame, customer: str, amount: str) -> DataFrame:
    """Existing rows, their summed ``amount`` and their distinct ``customer`` values at the end of every day.

    Each state adds its share on its first day and takes it back on the day
    that ends it, so days are summed up once, whatever the number of rows.
    """
    live = states.where(F.col("op") != "d").select("day", "until", F.col("after").getField(customer).alias("customer"),
                                                   F.coalesce(F.col("after").getField(amount), F.lit(0)).cast("long").alias("amount"))
    change = lambda at, sign: live.where(F.col(at).isNotNull()).select(F.col(at).alias("day"), "customer", F.lit(sign).alias("rows"),
                                                                      (F.col("amount") * sign).alias("amount"))
    changes = (change("day", 1).unionByName(change("until", -1)).groupBy("customer", "day")
               .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount")))
    own = Window.partitionBy("customer").orderBy("day")
    held = F.sum("rows").over(own)
    present = F.when(F.col("customer").isNull(), 0).otherwise((F.col("held") > 0).cast("int"))
    steps = (changes.withColumn("held", held).withColumn("present", present)
             .withColumn("arrived", F.col("present") - F.coalesce(F.lag("present").over(own), F.lit(0))))
    daily = steps.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("rows", "amount", "arrived")])
    every = states.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row for each day
    return every.join(daily, "day", "left").select("day", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("rows", "amount", "arrived")])


def deleted_since(events: DataFrame, since_ms: int) -> DataFrame:
    """Each key's last change and last row: ``row_key``, ``exists``, ``restorable``, ``deleted_ms``, ``after``.

    A key is restorable if its last change is a delete committed at or after
    ``since_ms`` and an earlier change tells its row.
    """
    order, is_row = F.struct("lsn", "offset"), F.col("op") != "d"
    last = events.groupBy("row_key").agg(F.max_by(F.struct("op", "ts_ms"), order).alias("last"),
                                         F.max_by(F.when(is_row, F.col("after")), F.when(is_row, order)).alias("after"))
    gone = F.col("last.op") == "d"
    return last.select("row_key", (~gone).alias("exists"), (gone & (F.col("last.ts_ms") >= since_ms) & F.col("after").isNotNull()).alias("restorable"),
                       F.col("last.ts_ms").alias("deleted_ms"), "after")


def value_changes(decoded: DataFrame, value: str) -> DataFrame:
    """Non-delete events where ``after.<value>`` differs from the key's previous one.

    Deletes are skipped, so a row recreated after a delete compares with its
    last value before the delete.  Nulls compare equal to nulls.
    """
    events = (keyed_events(decoded).where(F.col("op") != "d")
              .select("row_key", "lsn", "offset", "ts_ms", F.col("after").getField(value).alias(value)))
    prev = previous_in_order(events, ["row_key"], ["lsn", "offset"], F.struct(value), "_prev")
    return (prev.where(F.col("_prev").isNull() | ~F.col(value).eqNullSafe(F.col("_prev").getField(value)))
            .select(F.col("row_key").alias("id"), "lsn", "ts_ms", value,
                    F.col("_prev").getField(value).alias(f"previous_{value}")))


def as_of_lookup(facts: DataFrame, fact_key: str, fact_lsn: str, dims: DataFrame, dim_value: Column,
                 out: str, partitions: int | None = None) -> DataFrame:
    """Attach to each fact the state of the dimension row it references at its ``lsn``.

    ``dims`` are keyed events (``row_key``, ``lsn``, ``offset``, ``op``); the
    state is the latest of them with the same key and ``lsn`` not above the
    fact's.  Facts and dimension events are merged into one sequence per key,
    dimension events first on equal ``lsn``, and the last dimension state is
    carried forward, so no pairs are formed.  A delete gives null, and so does
    a null reference or a key with no earlier event.
    """
    fact_type = facts.schema
    d = dims.where(F.col("row_key").isNotNull()).select(F.col("row_key").alias("_k"), F.col("lsn").alias("_lsn"), F.lit(0).alias("_kind"), F.col("offset").alias("_off"),
                    F.struct(F.when(F.col("op") != "d", dim_value).alias("v")).alias("_state"))
    d = d.withColumn("_fact", F.lit(None).cast(fact_type))
    probe = facts.select(F.col(fact_key).alias("_k"), F.col(fact_lsn).alias("_lsn"), F.lit(1).alias("_kind"),
                         F.lit(None).cast("long").alias("_off"),
                         F.lit(None).cast(d.schema["_state"].dataType).alias("_state"),
                         F.struct(*[F.col(c) for c in facts.columns]).alias("_fact"))
    # A hot key's sequence spans several blocks; one row for each block and
    # key carries the last state on.  Null references have no dimension events.
    rows = range_blocks(d.unionByName(probe), ["_k", "_lsn", "_kind", "_off"],
                        partitions=partitions)
    is_dim = F.col("_kind") == 0
    per_block = rows.groupBy("_k", "_block").agg(
        F.max_by(F.when(is_dim, F.col("_state")), F.when(is_dim, F.struct("_lsn", "_off"))).alias("_blast"))
    earlier = Window.partitionBy("_k").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_k", "_block", F.last("_blast", ignorenulls=True).over(earlier).alias("_carry"))
    within = (Window.partitionBy("_k", "_block").orderBy("_lsn", "_kind", "_off")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_in", F.last("_state", ignorenulls=True).over(within))
             .where(F.col("_kind") == 1)
             .join(carry, ["_k", "_block"], "left")
             .select("_fact.*", F.coalesce("_in", "_carry").getField("v").alias(out)))
