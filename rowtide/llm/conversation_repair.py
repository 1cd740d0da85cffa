"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty, or has turns of user and assistant by turns,
after at most one system turn.  Turns are kept, given another role, deleted or
inserted, each at a price; a Viterbi search finds the cheapest edits.

Its states are the roles that a conversation can have ended with so far, and
its costs run backwards: what the rest of the conversation costs from each
state on.  A conversation of ordinary length is searched at once.  A very long
one is cut into chunks that are searched in parallel, each from a guess of the
costs at its end.  A chunk is searched again where its successor has found
other costs, until no costs differ by more than a constant.  The edits that
are then read off the costs are the same as without chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.operators.sequence import range_blocks
from rowtide.session import materialize

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with the given role initial, or none if it may not follow.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that a turn can be given, or an inserted turn has, after each state.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (USER, USER, ASSISTANT, USER)
#: What is still to pay at a conversation's end: it may not end after a system or a user turn.
END = (0, 2 * INSERT, INSERT, 0)

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
#: Edits that a task hands on at once.
BATCH_ROWS = 8192
EDITS = "conversation {type}, block int, place int, edit string, cost int, fault string, broken boolean, turn long, role string, text string"


class Turn(NamedTuple):
    """A turn's role and text, its fault, and its number."""

    role: str
    text: str
    fault: str | None
    number: int | None


class Edge(NamedTuple):
    """What a chunk of a long conversation learns from its neighbours."""

    costs: tuple[int, ...] = END
    state: int = START
    last_role: str | None = None
    is_last: bool = True


def fault_of(role: str, text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, a duplicate of an earlier one, or truncated before its sentence ends."""
    said = text.rstrip(WHITE_SPACE)
    return "blank" if not said else "duplicate" if seen else None if said[-1] in ".!?" else "truncated"


def _choices(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of each way to treat a turn, in the order of the edits' letters."""
    yield "D", DELETE, state
    if turn.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if turn.fault else 0
    if (after := FOLLOWS[state].get(turn.role[:1])) is not None:
        yield "K", KEEP + extra, after
    yield "R", REROLE + extra, NEXT_STATE[state]


def costs_before(turns: list[Turn], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """What the rest costs from each state before each turn, given the costs ``end`` after the last."""
    costs = [end]
    for turn in reversed(turns):
        own = [min(cost + costs[-1][after] for _, cost, after in _choices(turn, s)) for s in range(4)]
        user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
        costs.append((min(own[START], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant))
    return costs[::-1]


def normal(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the smallest of them: equal for costs that differ only by a constant."""
    return tuple(c - min(costs) for c in costs)


def trace(turns: list[Turn], costs: list[tuple[int, ...]], state: int, is_last: bool = True) -> tuple[list[tuple[str, int, str, Turn | None]], int]:
    """The cheapest edits (letter, cost, role, turn) from ``state`` on, and the state after them; of equally cheap ones the first in ASCII order."""
    edits = []
    for i, turn in enumerate(turns):
        while True:
            ways = [(edit, cost, after, costs[i + 1][after]) for edit, cost, after in _choices(turn, state)]
            ways.append(("I", INSERT, NEXT_STATE[state], costs[i][NEXT_STATE[state]]))
            edit, cost, after, _ = min(w for w in ways if w[1] + w[3] == costs[i][state])
            edits.append((edit, cost, turn.role if edit in "DK" else NEXT_ROLE[state], None if edit == "I" else turn))
            state = after
            if edit != "I":
                break
    while is_last and END[state]:
        edits.append(("I", INSERT, NEXT_ROLE[state], None))
        state = NEXT_STATE[state]
    return edits, state


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list[Turn]]]:
    """(conversation, block, turns) from rows that are sorted by them."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for (name, block), chunk in groupby(rows, lambda r: r[:2]):
        turns, said = [], set()
        for _, _, number, role, text, seen in chunk:
            turns.append(Turn(role, text, fault_of(role, text, seen or (role, text) in said), number))
            said.add((role, text))
        yield name, block, turns


def _stitched(chunks: DataFrame, kind: str) -> dict[tuple[object, int], Edge]:
    """What each chunk of the long conversations needs to know from its neighbours.

    A boundary between blocks cuts one conversation at most, so there are at
    most two chunks for each block and the driver can hold their costs.
    """
    schema = f"conversation {kind}, block int, costs array<int>, ends array<int>, last_role string"
    arrow = pa.list_(pa.int32())

    def searched(guesses: dict) -> dict:
        """Search the chunks with the guessed costs at their ends: costs before them, state after them by state before, last role."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name, block, turns in _chunks(batches):
                if (name, block) in guesses:
                    costs = costs_before(turns, guesses[name, block])
                    ends = [trace(turns, costs, s, False)[1] for s in range(4)]
                    yield pa.record_batch([pa.array([name]), pa.array([block], pa.int32()), pa.array([costs[0]], arrow), pa.array([ends], arrow),
                                           pa.array([turns[-1].role])], names=["conversation", "block", "costs", "ends", "last_role"])
        return {(r.conversation, r.block): (normal(r.costs), r.ends, r.last_role) for r in chunks.mapInArrow(run, schema).collect()}

    keys = sorted((r.conversation, r.block) for r in chunks.select("conversation", "block").distinct().collect())
    successor = {a: b for a, b in zip(keys, keys[1:]) if a[0] == b[0]}
    used = {k: END for k in keys}
    found = searched(used) if keys else {}
    while changed := {k: found[after][0] for k, after in successor.items() if found[after][0] != used[k]}:
        used |= changed
        found |= searched(changed)
    edges, state, role = {}, START, None
    for before, key in zip([None, *keys], keys):
        if before is None or before[0] != key[0]:
            state, role = START, None
        edges[key] = Edge(used[key], state, role, key not in successor)
        _, ends, role = found[key]
        state = ends[state]
    return edges


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           blocks: int | None = None) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row for each edit.

    Turns are taken by number (nulls first), then role and text.  Returns
    ``conversation``, ``block`` and ``place``, which order the edits of a
    conversation; ``edit``, K (kept), R (given another role), D (deleted) or I
    (inserted); its ``cost``; the turn's ``fault``: blank, duplicate (same role
    and text as an earlier turn) or truncated; ``broken``, whether the turn's
    role could not follow the one before it; ``turn``; and ``role`` and ``text``
    as repaired.  A blank or duplicate turn is always deleted, and a truncated
    one costs extra unless it is.  An inserted turn has no text.  A null role or
    text counts as empty.  Rows without conversation are left out.  Of equally
    cheap repairs the one whose edits come first in ASCII order is taken.
    ``blocks`` is the number of tasks that the rows are dealt to.
    """
    spark = df.sparkSession
    rows = df.select(df[conversation].alias("conversation"), df[turn].cast("long").alias("turn"),
                     F.coalesce(df[role], F.lit("")).alias("role"), F.coalesce(df[text], F.lit("")).alias("text"))
    kind = df.schema[conversation].dataType
    dealt = range_blocks(rows.where("conversation is not null"), ["conversation", "turn", "role", "text"], "block", blocks)
    columns = ["conversation", "block", "turn", "role", "text"]
    cut = dealt.groupBy("conversation").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select("conversation")
    cut = F.broadcast(materialize(cut, spark, "long-conversations"))  # at most one for each block
    short = dealt.join(cut, "conversation", "left_anti").select(*columns, F.lit(False).alias("seen"))
    long = materialize(dealt.join(cut, "conversation", "left_semi"), spark, "long-turns")
    earlier = materialize(long.groupBy("conversation", "role", "text").agg(F.min("block").alias("first")), spark, "first-blocks")
    long = materialize(long.join(earlier, ["conversation", "role", "text"]).select(*columns, (F.col("first") < F.col("block")).alias("seen")),
                       spark, "long-turns")

    def sorted_chunks(turns: DataFrame) -> DataFrame:
        return turns.repartition("conversation", "block").sortWithinPartitions(*columns)

    edges = _stitched(sorted_chunks(long), kind.simpleString())
    names = ["conversation", "block", "place", "edit", "cost", "fault", "broken", "turn", "role", "text"]
    kinds = [to_arrow_type(kind), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.string()]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for name, block, turns in _chunks(batches):
            edge = edges.get((name, block), Edge())
            before = edge.last_role
            for place, (edit, cost, role, old) in enumerate(trace(turns, costs_before(turns, edge.costs), edge.state, edge.is_last)[0]):
                if old is None:
                    out.append((name, block, place, edit, cost, None, False, None, role, ""))
                    continue
                broken = before is not None and before[:1] + old.role[:1] not in ("su", "ua", "au")
                before = old.role
                out.append((name, block, place, edit, cost, old.fault, broken, old.number, role, old.text))
            if len(out) >= BATCH_ROWS:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
                out = []
        if out:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return sorted_chunks(short.unionByName(long)).mapInArrow(edited, EDITS.format(type=kind.simpleString()))


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults of each kind, broken role changes, cost, and the edits' letters.

    ``edits`` is what ``repair`` returns.  Turns without number leave no gap.
    """
    fault = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    counts = edits.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        fault("blank"), fault("duplicate"), fault("truncated"), F.count_if("broken").alias("illegal"), F.sum("cost").alias("cost"))

    def joined(rows: DataFrame, keys: list[str], order: str, letters: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(order, letters)))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda x: x[letters]), "").alias("audit"))

    # A long conversation's letters are joined in each block first.
    audits = joined(joined(edits, ["conversation", "block"], "place", "edit"), ["conversation"], "block", "audit")
    return counts.join(audits, "conversation")


def transcript_digests(edits: DataFrame) -> DataFrame:
    """The SHA-256 of every repaired conversation, written as one role:text after the other with a newline between.

    The hash has to see a conversation from its start to its end, so one task
    reads each; it holds a single batch at a time.  A conversation of which
    nothing is left has no row.
    """
    kind = edits.schema["conversation"].dataType

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digests, digest = [], [], None
        for batch in batches:
            for name, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text"))):
                line = f"{role}:{text}".encode()
                if names and names[-1] == name:
                    digest.update(b"\n" + line)
                    continue
                if names:
                    digests.append(digest.hexdigest())
                names.append(name)
                digest = sha256(line)
        if names:
            yield pa.record_batch([pa.array(names, to_arrow_type(kind)), pa.array([*digests, digest.hexdigest()])], names=["conversation", "sha256"])

    ordered = (edits.where("edit <> 'D'").select("conversation", "block", "place", "role", "text")
               .repartition("conversation").sortWithinPartitions("conversation", "block", "place"))
    return ordered.mapInArrow(hashed, f"conversation {kind.simpleString()}, sha256 string")
