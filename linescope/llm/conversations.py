"""Repair of conversation structure: the cheapest edits that leave well-formed turns.

A conversation is well-formed when its roles are an optional system message, then pairs of a user
and an assistant message; nothing at all is fine too. Faulty messages are removed, given another
role or completed by empty ones, at the least total cost.

The messages of a conversation stream through one task in order. Planning holds a role, a digest and
a few nodes for each, but never texts; applying a plan and digesting the result hold one batch.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cost of each edit by its initial; a message with a cut-off end that is not deleted costs 1 more.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF_COST = 1
PLAN_ROWS = 1024
PLAN_TYPES = pa.schema([*((n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
REPAIRED_TYPES = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), *((n, pa.string()) for n in ("edit", "role", "text"))])
PLAN_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED_SCHEMA = "conv_id long, position long, edit string, role string, text string"

# Where a well-formed conversation can stand: at its start, or after a system, user or assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The message that may be put or made next, by its initial, and the initials that may be kept.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}
ENDS = (START, ASSISTANT)

Node = tuple[int, int]


class EditLattice:
    """All ways to edit one conversation; a node is the messages used up and where the result stands.

    `roles` has one initial a message, `faults` says which must go (`x`) or are cut off (`t`).
    """

    def __init__(self, roles: str, faults: str) -> None:
        self.roles, self.faults = roles, faults
        self.goals = [(len(roles), s) for s in ENDS]

    def forward(self, node: Node) -> list[tuple[str, int, Node]]:
        """Edits that leave `node`, in the order of their initials: initial, cost and next node."""
        i, state = node
        made = AFTER[NEXT[state]]
        insert = ("I", COSTS["I"], (i, made))
        if i == len(self.roles):
            return [insert]
        edits = [("D", COSTS["D"], (i + 1, state)), insert]
        if self.faults[i] != "x":
            extra = CUT_OFF_COST if self.faults[i] == "t" else 0
            role = self.roles[i]
            if role == NEXT[state] or (role == "s" and state == START):
                edits.append(("K", COSTS["K"] + extra, (i + 1, AFTER[role])))
            edits.append(("R", COSTS["R"] + extra, (i + 1, made)))
        return edits

    def backward(self, node: Node) -> list[tuple[str, int, Node]]:
        """Edits that lead to `node`: initial, cost and the node before."""
        i, state = node
        before = [(i, s) for s in range(4)] + ([(i - 1, s) for s in range(4)] if i else [])
        return [(edit, cost, b) for b in before for edit, cost, to in self.forward(b) if to == node]

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and the least string of edit initials among all plans of that cost.

        Two Dijkstra searches start from both ends. They go on until their next nodes together
        cost more than the best plan found. By then every node of every cheapest plan is settled
        from one side at least, so all cheapest crossings are known.
        """
        costs: tuple[dict[Node, int], dict[Node, int]] = ({(0, START): 0}, dict.fromkeys(self.goals, 0))
        settled: tuple[set[Node], set[Node]] = (set(), set())
        heaps = ([(0, (0, START))], [(0, g) for g in self.goals])
        best = min((costs[0][n] for n in costs[0] if n in costs[1]), default=None)
        while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
            side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
            cost, node = heapq.heappop(heaps[side])
            if node in settled[side]:
                continue
            settled[side].add(node)
            for _, step, to in (self.forward, self.backward)[side](node):
                if cost + step < costs[side].get(to, cost + step + 1):
                    costs[side][to] = cost + step
                    heapq.heappush(heaps[side], (cost + step, to))
                    if to in costs[1 - side] and (best is None or cost + step + costs[1 - side][to] < best):
                        best = cost + step + costs[1 - side][to]
        return best, self._least(best, costs, settled)

    def _least(self, best: int, costs: tuple[dict[Node, int], dict[Node, int]], settled: tuple[set[Node], set[Node]]) -> str:
        """The least audit among the cheapest plans, read off from the start.

        The edits that leave a node have different initials, so the least one that still reaches
        the end at the least cost is always right.
        """
        rest = {n: costs[1][n] for n in settled[1].union(self.goals)}
        # Nodes settled from the start only: an edit uses up a message or costs more than nothing.
        for node in sorted(settled[0] - settled[1], key=lambda n: (n[0], costs[0][n]), reverse=True):
            left = best - costs[0][node]
            if any(rest.get(to) == left - step for _, step, to in self.forward(node)):
                rest[node] = left
        node, left, audit = (0, START), best, []
        while left or node not in self.goals:
            edit, step, node = next(e for e in self.forward(node) if rest.get(e[2]) == left - e[1])
            left -= step
            audit.append(edit)
        return "".join(audit)


def marked_messages(messages: DataFrame) -> DataFrame:
    """`messages` in a fixed order within each conversation, each with what planning needs to know.

    `ends` is the last character that is not white space, null when there is none. `same` is
    equal for messages with equal role and text. Null roles and texts count as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    return messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.when(last != "", last).alias("ends"), F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text))).alias("same"),
    )


def _in_order(messages: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, in order of turn, without a turn first."""
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "same")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _plan(conv_id: int | None, messages: Iterator[tuple]) -> tuple:
    """One row of `repair_plans`, from the conversation's turn, role initial, end and identity."""
    seen: set[bytes] = set()
    roles, faults, turns = [], [], []
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, turn, role, ends, same in messages:
        fault = "blank" if ends is None else "duplicate" if same in seen else "truncated" if ends not in ".!?" else None
        seen.add(same)
        if fault:
            counts[fault] += 1
        roles.append(role or " ")
        faults.append("t" if fault == "truncated" else "x" if fault else " ")
        if turn is not None and (not turns or turns[-1] != turn):
            turns.append(turn)
    order = "".join(roles)
    illegal = sum(order[i : i + 2] not in ("su", "ua", "au") for i in range(len(order) - 1))
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    return conv_id, gaps, *counts.values(), illegal, *EditLattice(order, "".join(faults)).cheapest()


def repair_plans(messages: DataFrame) -> DataFrame:
    """The faults of every conversation, and the cheapest edits that mend it.

    `messages` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Messages are
    taken by turn, those without one first; of equal turns by a digest of role and text.
    A message is `blank`, or a `duplicate` of an earlier one, or `truncated` (it does not end in
    `.`, `!` or `?`), whichever comes first. `gaps` counts missing turn numbers and `illegal`
    neighbours whose roles do not follow each other. `audit` has one letter an edit: K keeps a
    message, R makes it the user's or assistant's, D deletes it (blank ones and duplicates always
    go) and I inserts an empty one. Equal costs are settled by the least audit.

    Null roles and texts count as empty; a message without a role can't be kept as it is. Rows
    without a conv_id form one conversation. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = []
        for conv_id, conversation in groupby(_rows(batches), key=lambda r: r[0]):
            plans.append(_plan(conv_id, conversation))
            if len(plans) == PLAN_ROWS:
                yield _batch(plans, PLAN_TYPES)
                plans = []
        yield _batch(plans, PLAN_TYPES)

    light = _in_order(marked_messages(messages).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "ends", "same"))
    return light.mapInArrow(run, PLAN_SCHEMA)


def _batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], schema=types)


def _edited(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The messages of one conversation after its edits; its first row holds the audit."""
    audit = next(rows)[3]
    state, position = START, 0
    for edit in audit:
        _, _, role, text = (None, None, None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = NAMES[NEXT[state]]
        state = AFTER[role[0]]
        yield conv_id, position, edit, role, text
        position += 1


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of every conversation after the edits of `plans`, made by `repair_plans`.

    `position` counts from 0 and `edit` is the letter of the edit behind the message. The rows of
    a conversation lie together in one partition, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            for message in _edited(conv_id, rows):
                out.append(message)
                size += len(message[4]) + 64
                if size > 1 << 20:
                    yield _batch(out, REPAIRED_TYPES)
                    out, size = [], 0
        yield _batch(out, REPAIRED_TYPES)

    audits = plans.select("conv_id", F.lit(False).alias("message"), F.col("audit").alias("text"))
    rows = marked_messages(messages).drop("ends").withColumn("message", F.lit(True))
    together = _in_order(rows.unionByName(audits, allowMissingColumns=True), "message")
    return together.select("conv_id", "message", "role", "text").mapInArrow(run, REPAIRED_SCHEMA)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's `role:text` lines, from the rows of `repaired_messages` as they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = []
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            digest = hashlib.sha256()
            for _, position, role, text in rows:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            digests.append((conv_id, digest.hexdigest()))
        yield _batch(digests, pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, "conv_id long, repaired_sha256 string")
