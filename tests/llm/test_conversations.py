"""Conversation repair against every possible plan. All messages are made up for the tests."""

import hashlib
import random

from linescope.llm import conversations
from linescope.llm.conversations import EditLattice

SCHEMA = "conv_id long, turn long, role string, text string, message boolean, audit string"


def _every_plan(roles, faults):
    """The least (cost, audit) by trying all edits, with at most one insertion before each message."""
    best = None
    todo = [(0, "", "", 0, False)]
    while todo:
        cost, audit, out, i, inserted = todo.pop()
        if best and cost > best[0]:
            continue
        if i == len(roles):
            rest = out[1:] if out[:1] == "s" else out
            if rest == "ua" * (len(rest) // 2) and (rest or not out):
                best = min(best or (cost, audit), (cost, audit))
        if not inserted:
            todo += [(cost + 2, audit + "I", out + r, i, True) for r in "ua"]
        if i < len(roles):
            todo.append((cost + 3, audit + "D", out, i + 1, False))
            if faults[i] != "x":
                extra = faults[i] == "t"
                todo.append((cost + extra, audit + "K", out + roles[i], i + 1, False))
                todo += [(cost + 2 + extra, audit + "R", out + r, i + 1, False) for r in "ua"]
    return best


def test_search_equals_every_plan():
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randrange(6)
        roles, faults = ("".join(rng.choice(c) for _ in range(n)) for c in ("ssuuaa ", "xt  "))
        assert EditLattice(roles, faults).cheapest() == _every_plan(roles, faults), (roles, faults)


def test_long_conversation():
    cost, audit = EditLattice("ua" * 20000, "  x " * 10000).cheapest()
    assert (cost, len(audit)) == (50000, 50000)


def _repaired(df):
    plans = conversations.repair_plans(df)
    rows = conversations.repaired_messages(df, plans)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(rows).collect()}
    lines: dict = {}
    for r in sorted(rows.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    for conv_id, messages in lines.items():
        assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in messages).encode()).hexdigest()
    return {r.conv_id: tuple(r)[1:] for r in plans.collect()}, lines


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", " \t"), (2, 5, "assistant", "Yes"),
        (3, None, "tool", "x."), (3, 4, "user", "Why?"),
        (4, 0, "assistant", ""), (4, 1, None, None),
        (None, None, "user", "Alone?"),
    ]
    df = spark.createDataFrame([(*r, True, "") for r in rows], SCHEMA).repartition(4)
    plans, lines = _repaired(df)
    assert plans == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 7, "KDDK"),
        3: (0, 0, 0, 0, 1, 4, "RR"),
        4: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert lines[2] == [("K", "user", "Hi!"), ("K", "assistant", "Yes")]
    assert lines[None] == [("K", "user", "Alone?"), ("I", "assistant", "")]
    assert 4 not in lines


def test_one_conversation_with_most_messages_and_none(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.", True, "") for i in range(5000)]
    plans, lines = _repaired(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert plans == {7: (0, 0, 0, 0, 0, 0, "K" * 5000)} and [t for _, _, t in lines[7]] == [f"Message {i}." for i in range(5000)]
    assert _repaired(spark.createDataFrame([], SCHEMA)) == ({}, {})
