"""Conversation repair against a search over all edits, on made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from castellan.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost double"


def turns(spark, conversations):
    rows = [(i, turn, role, text, "p", 0.5) for i, own in conversations.items() for turn, role, text in own]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def plainly(own):
    """All columns of the summary, by trying every path without pruning."""
    own = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in own if (t, r, x) != (None,) * 3]
    own.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults = []
    for i, (_, role, text) in enumerate(own):
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in [r[1:] for r in own[:i]]
                      else "truncated" if end[0] not in ".!?" else None)
    best = {"": (0, "", [])}  # by the initials written so far
    inserts = [list(c) for n in range(3) for c in itertools.product(["user", "assistant"], repeat=n)]

    def added(paths):
        more = {}
        for initials, (cost, audit, out) in paths.items():
            for extra in inserts:
                written = initials + "".join(r[0] for r in extra)
                if re.fullmatch("s?(ua)*u?", written):
                    way = (cost + 5 * len(extra), audit + "I" * len(extra), out + [(r, "") for r in extra])
                    more[written] = min(more.get(written, way), way)
        return more

    for (_, role, text), fault in zip(own, faults):
        after = {}
        for initials, (cost, audit, out) in added(best).items():
            ways = [(initials, cost + 2, audit + "D", out)]
            if fault in (None, "truncated"):
                more = 5 * (fault == "truncated")
                ways += [(initials + r[0], cost + 1 + more, audit + "R", out + [(r, text)]) for r in ("user", "assistant")]
                if role:
                    ways.append((initials + role[0], cost + more, audit + "K", out + [(role, text)]))
            for written, *way in ways:
                if re.fullmatch("s?(ua)*u?", written):
                    after[written] = min(after.get(written, tuple(way)), tuple(way))
        best = after
    cost, audit, out = min(way for written, way in added(best).items() if re.fullmatch("(s?(ua)+)?", written))
    numbers = {t for t, _, _ in own if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    lines = "\n".join(f"{role}:{text}" for role, text in out)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest()), out


def made_up(rng, n):
    roles = rng.choice([["user", "assistant"], ["user"], ["assistant", "assistant", "user"],
                        ["system", "user", "assistant"], ["user", "assistant", None, "", "tool"]])
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Good. \t", "é", "x.\x0b"]
    own = []
    for k in range(n):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {k}{rng.choice('....,')}"
        own.append((None if rng.random() < 0.05 else k + rng.choice([0, 0, 0, 1]),
                    roles[k % len(roles)] if rng.random() < 0.8 else rng.choice(roles), text))
    return own


def test_edits_are_the_cheapest_and_least(spark):
    rng = random.Random(8)
    given = {i: made_up(rng, rng.randint(1, 9)) for i in range(600)}
    given[900] = [(None, None, None)]
    given[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    given[901] = [(k, "user", f"{k}.") for k in range(11)]
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_summary(turns(spark, given)).collect()}
    assert got.keys() == given.keys()
    expected = {i: plainly(own) for i, own in given.items()}
    for i in given:
        assert got[i] == expected[i][0], given[i]
    left = {i: [] for i in given}
    edits = turn_repair.repair_turns(turns(spark, given)).where("edit <> 'D'").collect()
    for row in sorted(edits, key=lambda r: r["place"]):
        left[row["conv_id"]].append((row["role"], row["text"]))
    assert left == {i: out for i, (_, out) in expected.items()}


def test_shared_edits_leave_early():
    """In a long sound conversation only the last turns are held back."""
    search, given, final = turn_repair.Search(), 0, 0
    for k in range(20_000):
        final += len(search.add(("user", "assistant")[k % 2], f"{k}.", None))
        assert k - final < 4
    assert final + len(search.end()) == 20_000 and search.cost == 0


@pytest.mark.parametrize("role", ["user", "tool"])
def test_long_run_of_one_role(role):
    search = turn_repair.Search()
    edits = [e for k in range(20_001) for e in search.add(role, f"{k}.", None)] + search.end()
    assert len(edits) == 20_001
    assert "".join(e[0] for e in edits[:3]) == {"user": "DKR", "tool": "DRR"}[role]


def test_empty_table(spark):
    assert turn_repair.repair_summary(turns(spark, {0: [(1, "user", "A.")]}).limit(0)).count() == 0
