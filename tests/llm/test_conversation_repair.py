"""Conversation repair against a search of all edits; the turns are made up."""

import heapq
import random
from hashlib import sha256

import pytest

from rowtide.llm.conversation_repair import repair, report, transcript_digests

ROWS = "conv_id long, turn long, role string, text string"


def faults(turns):
    out = []
    for i, (_, role, text) in enumerate(turns):
        said = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not said else "duplicate" if (role, text) in [t[1:] for t in turns[:i]] else None if said[-1] in ".!?" else "truncated")
    return out


def cheapest(turns):
    """(cost, letters, lines) of the best repair, by Dijkstra's algorithm over (turns done, roles so far)."""
    found, best = faults(turns), [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, letters, i, roles, lines = heapq.heappop(best)
        if (i, roles) in done:
            continue
        done.add((i, roles))
        if i == len(turns) and roles in ("", "a"):
            return cost, letters, lines
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[roles]
        for role in ("user", "assistant"):
            if role[0] in follows:
                heapq.heappush(best, (cost + 3, letters + "I", i, role[0], (*lines, f"{role}:")))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(best, (cost + 4, letters + "D", i + 1, roles, lines))
        if found[i] not in ("blank", "duplicate"):
            extra = 3 * (found[i] == "truncated")
            if own[:1] and own[0] in follows:
                heapq.heappush(best, (cost + extra, letters + "K", i + 1, own[0], (*lines, f"{own}:{text}")))
            for role in ("user", "assistant"):
                if role[0] in follows:
                    heapq.heappush(best, (cost + 3 + extra, letters + "R", i + 1, role[0], (*lines, f"{role}:{text}")))


def expected(rows):
    out = {}
    for name in {r[0] for r in rows if r[0] is not None}:
        turns = sorted(((t, r or "", x or "") for n, t, r, x in rows if n == name), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        found, numbers = faults(turns), {t[0] for t in turns} - {None}
        cost, letters, lines = cheapest(turns)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[name] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(found.count, ("blank", "duplicate", "truncated")),
                     illegal, cost, letters, sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


def made_up_turns(rng, name, n):
    for turn in range(n):
        role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
        text = rng.choice(["Yes.", "No!", "Why?\n", "", " ", "cut off", None, f"{turn}.", f"{turn}.", f"{turn}"])
        yield name, rng.choice([turn, turn, turn, turn + 2, None]) if rng.random() < 0.3 else turn, role, text


@pytest.mark.parametrize("blocks", [None, 6])
def test_repairs_are_the_cheapest(spark, blocks):
    rng = random.Random(9)
    rows = [r for name in range(150) for r in made_up_turns(rng, name, rng.randrange(1, 9))]
    rows += [r for name in (500, 501) for r in made_up_turns(rng, name, 400)]  # cut into several blocks
    rows += [(600, i, "user", f"{i}.") for i in range(200)]  # many equally cheap repairs
    rows += [(None, 1, "user", "x"), *rows[:5]]
    rng.shuffle(rows)
    edits = repair(spark.createDataFrame(rows, ROWS), blocks=blocks).cache()
    if blocks:
        assert edits.select("conversation", "block").distinct().count() > 153
    found = report(edits).join(transcript_digests(edits), "conversation", "left")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_empty_table(spark):
    assert report(repair(spark.createDataFrame([], ROWS))).count() == 0
