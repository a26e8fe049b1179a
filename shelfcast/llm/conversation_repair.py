"""Repairing conversations whose turns are missing, doubled or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn.  The cheapest repair aligns the turns with that
pattern: keep a turn (0), give it the role user or assistant (2), delete it (3), or
insert an empty turn (2).  Blank turns and repetitions must go; a turn that stays
although its text is cut off costs 1 more.  An audit lists the edits by their
initials; of equally cheap repairs the one with the least audit is taken.

Turns are sorted over the cluster, so that a conversation of any length is spread
over tasks, and cut into blocks.  A block is aligned, by the Wagner-Fischer
recurrence, with every length of the alternating string that can lead from
one state to another.  Only a band around the diagonal is filled: how far
it reaches follows from the cost of one repair that is known to work.  The best
audits of the blocks are then joined, block by block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.columns import add_column
from shelfcast.session import shared_root

#: Most turns of one block.
BLOCK_TURNS = 256
DELETE, INSERT, RELABEL, CUT_OFF = 3, 2, 2, 1

#: What a conversation has reached: nothing, its system turn, a user's or an assistant's.
STATES = "-sua"
ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 40
_LEGAL = {"su", "ua", "au"}
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_FOUND = "conv_id {0}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, low bigint, high bigint, turns bigint, "
_BLOCK = _FOUND + "place bigint, first string, last string, costs array<bigint>, audits array<string>, roles array<string>, texts array<string>"
_PLAN = _FOUND + "cost bigint, audit string, parts array<struct<place:bigint,state:string,edits:string>>"


class _Alignment:
    """Costs of aligning the last turns of a block with the last letters of an
    alternating string that ends in ``last``.  ``costs[i, k]`` is for the turns
    from i on and k letters."""

    def __init__(self, initials: list[str], fixed: np.ndarray, last: str):
        n = len(initials)
        self.initials, self.fixed, self.last = initials, fixed, last
        self.other = "a" if last == "u" else "u"
        match = np.array([[0 if x == letter else RELABEL for x in initials] for letter in (self.other, last)], np.int64).reshape(2, n) + fixed
        diagonal = match[(n - np.arange(n)) % 2, np.arange(n)]
        known = INSERT + int(np.minimum(diagonal, DELETE + INSERT).sum())
        width = n + known // INSERT + 1
        letters = np.arange(width)
        self.costs = np.full((n + 1, width), _FAR)
        self.costs[n] = INSERT * letters
        for i in range(n - 1, -1, -1):
            low, high = max(0, n - i - known // DELETE), min(width, n - i + known // INSERT + 1)
            below = self.costs[i + 1]
            row = DELETE + below[low:high]
            pairs = slice(max(low, 1), high)
            row[pairs.start - low :] = np.minimum(row[pairs.start - low :], match[letters[pairs] % 2, i] + below[pairs.start - 1 : high - 1])
            ramp = INSERT * letters[low:high]
            self.costs[i, low:high] = np.minimum.accumulate(row - ramp) + ramp

    def letter(self, k: int) -> str:
        return self.last if k % 2 else self.other

    def audit(self, i: int, k: int) -> str:
        """The least audit among the cheapest ones from turn i and letter k on."""
        costs, n, out = self.costs, len(self.initials), []
        while i < n or k:
            here = costs[i, k]
            if i < n and here == DELETE + costs[i + 1, k]:
                out.append("D")
                i += 1
            elif k and here == INSERT + costs[i, k - 1]:
                out.append("I")
                k -= 1
            else:
                out.append("K" if self.initials[i] == self.letter(k) else "R")
                i, k = i + 1, k - 1
        return "".join(out)


def align(initials: list[str], fixed: list[int]) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest (cost, audit) from each state to each state that turns with
    these role initials can lead to.  ``fixed`` is what it costs to have a turn
    stay, whatever its role."""
    n, fixed = len(initials), np.array(fixed, np.int64)
    found: dict[tuple[str, str], tuple[int, str]] = {(x, x): (DELETE * n, "D" * n) for x in STATES}
    heads = [i for i, x in enumerate(initials) if x == "s" and fixed[i] < _FAR]
    if heads:
        cost, i = min((fixed[i], -i) for i in heads)
        found["-", "s"] = (int(DELETE * (n - 1) + cost), "D" * -i + "K" + "D" * (n - 1 + i))

    def keep_best(key: tuple[str, str], cost: int, audits) -> None:
        if cost < _FAR and cost <= found.get(key, (_FAR,))[0]:
            found[key] = min([(int(cost), x) for x in audits()] + [found[x] for x in [key] if x in found])

    for last in "ua":
        table = _Alignment(initials, fixed, last)
        for first, starts in (("u", "-sa"), ("a", "u")):
            lengths = np.arange(1 if first == last else 2, table.costs.shape[1], 2)
            costs = table.costs[0, lengths]
            best = costs.min(initial=_FAR)
            audits = [table.audit(0, k) for k in lengths[costs == best]] if best < _FAR else []
            for state in starts:
                keep_best((state, last), best, lambda: audits)
            if first == "u" and heads:
                after = np.array([DELETE * i + fixed[i] + table.costs[i + 1, lengths] for i in heads])
                best = after.min(initial=_FAR)
                keep_best(("-", last), best, lambda: ["D" * heads[i] + "K" + table.audit(heads[i] + 1, lengths[k]) for i, k in np.argwhere(after == best)])
    return found


def _map(rows: DataFrame, compute, columns: str) -> DataFrame:
    """The dictionaries that ``compute`` makes of each partition's rows, in lists."""
    kind = T.StructType.fromDDL(columns)
    schema = to_arrow_schema(kind)

    def run(batches):
        for found in compute(batches):
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return rows.mapInArrow(run, kind)


def _blocks(batches, size: int):
    """Aligned blocks of the turns of a partition, which come in order."""
    place = TaskContext.get().partitionId() << 32
    held: list[dict] = []
    out: list[dict] = []
    before = None

    def close() -> None:
        nonlocal place
        turns = sorted({x["turn"] for x in held if x["turn"] is not None})
        initials = [x["role"][:1] for x in held]
        faults = [x["fault"] for x in held]
        found = align(initials, [_FAR if x in ("blank", "duplicate") else CUT_OFF * (x == "truncated") for x in faults])
        ways = [found.get((a, b), (None, None)) for a in STATES for b in STATES]
        out.append(
            {"place": place, "conv_id": held[0]["conv_id"], "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))}
            | {x: faults.count(x) for x in ("blank", "duplicate", "truncated")}
            | {"first": initials[0], "last": initials[-1], "low": turns[0] if turns else None, "high": turns[-1] if turns else None, "turns": len(turns)}
            | {"costs": [x for x, _ in ways], "audits": [x for _, x in ways], "roles": [x["role"] for x in held], "texts": [x["text"] for x in held]}
        )
        place += 1
        held.clear()

    for batch in batches:
        for row in batch.to_pylist():
            key = row["conv_id"], row["turn"], row["role"], row["said"]
            if row["fault"] != "blank" and (row["later"] or key == before):
                row["fault"] = "duplicate"
            if held and (row["conv_id"] != held[0]["conv_id"] or len(held) == size):
                close()
            held.append(row)
            before = key
        if out:
            yield out
            out = []
    if held:
        close()
        yield out


def aligned_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns of every conversation in blocks, in order of ``place``, with their
    faults and the cheapest edits from each state to each."""
    shared_root(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumns({"said": F.xxhash64("role", "text"), "key": F.struct("conv_id"), "at": F.struct("turn")})
    first = rows.groupBy("key", "said").agg(F.min("at").alias("first"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    rows = rows.join(first, ["key", "said"]).select("conv_id", "turn", "role", "text", "said", (F.col("at") > F.col("first")).alias("later"), fault.alias("fault"))
    order = ["conv_id", "turn", "role", "said"]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _map(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order), lambda x: _blocks(x, block_turns), _BLOCK.format(_id_type(turns))).checkpoint()


def _id_type(rows: DataFrame) -> str:
    return rows.schema["conv_id"].dataType.simpleString()


def _joined(batches):
    """One row for each conversation from its blocks, which come in order."""
    now, ways, before, out = None, {}, None, []

    def close() -> None:
        """Parts are chained to those before them; the end decides which count."""
        cost, audit, chain = min((ways[x] for x in "-a" if x in ways), key=lambda w: w[:2])
        parts = []
        while chain:
            chain, part = chain
            parts.append(part)
        out.append(now | {"cost": cost, "audit": audit, "parts": parts[::-1]})

    for batch in batches:
        for row in batch.to_pylist():
            if before is None or row["conv_id"] != now["conv_id"]:
                if before:
                    close()
                now = {x: row[x] for x in ("conv_id", *_COUNTS)} | {x: row[x] for x in ("low", "high", "turns")}
                ways = {"-": (0, "", None)}
            else:
                for x in _COUNTS:
                    now[x] += row[x]
                now["illegal"] += before["last"] + row["first"] not in _LEGAL
                now["turns"] += row["turns"] - (row["low"] is not None and row["low"] == now["high"])
                now["low"] = row["low"] if now["low"] is None else now["low"]
                now["high"] = now["high"] if row["high"] is None else row["high"]
            after = {}
            for i, (cost, audit) in enumerate(zip(row["costs"], row["audits"])):
                a, b = STATES[i // 4], STATES[i % 4]
                if cost is not None and a in ways:
                    way = (ways[a][0] + cost, ways[a][1] + audit, (ways[a][2], {"place": row["place"], "state": a, "edits": audit}))
                    after[b] = min(after.get(b, way), way, key=lambda w: w[:2])
            ways, before = after, row
        if out:
            yield out
            out = []
    if before:
        close()
        yield out


def repair_plans(blocks: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and audit of its repair,
    and the edits of each block.  Only counts and audits are moved."""
    blocks = blocks.drop("roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return _map(blocks, _joined, _PLAN.format(_id_type(blocks))).checkpoint()


def repaired_turns(blocks: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, turns): the turns of each block after repair, as an array
    of (role, text)."""
    parts = plans.select(F.explode("parts").alias("part")).select("part.*")

    def edit(batch: pa.RecordBatch) -> pa.Array:
        out = []
        for row in batch.to_pylist():
            turns, last, at = [], row["state"], 0
            for x in row["edits"]:
                role, text = (row["roles"][at], row["texts"][at]) if x != "I" else ("", "")
                at += x != "I"
                if x in "IR":
                    role = ROLES["a" if last == "u" else "u"]
                if x != "D":
                    turns.append({"role": role, "text": text})
                    last = role[:1]
            out.append(turns)
        return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    rows = blocks.select("conv_id", "place", "roles", "texts").join(parts, "place")
    return add_column(rows, "turns", "array<struct<role:string,text:string>>", edit, ("roles", "texts", "state", "edits"))


def _digests(batches):
    """SHA-256 of each conversation's lines, read one block at a time."""
    now, digest, empty = None, None, True
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != now:
                if digest:
                    out.append({"conv_id": now, "repaired_sha256": digest.hexdigest()})
                now, digest, empty = row["conv_id"], hashlib.sha256(), True
            if row["lines"]:
                digest.update(("" if empty else "\n").encode() + "\n".join(row["lines"]).encode())
                empty = False
        yield out
    if digest:
        yield [{"conv_id": now, "repaired_sha256": digest.hexdigest()}]


def repair_report(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """What is wrong with each conversation and what its repair costs and gives.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    ``conversations`` lists in ``conv_id`` those to report; one without turns has
    no faults and an empty repair.  Turns are taken in order of ``turn``, nulls first,
    and those of equal number by role and by a hash of role and text.  A
    null role or text counts as one space, and rows without conv_id make up a
    conversation of their own.

    ``gaps`` counts the numbers missing between the first and last turn.  Each turn
    counts once: as ``blank``, or else as ``duplicate`` if an earlier turn has
    its role and text, or else as ``truncated`` if it doesn't end a sentence.
    ``illegal`` counts neighbours whose roles can't follow each other.
    ``repaired_sha256`` is a hash of the repaired ``role:text`` lines."""
    blocks = aligned_blocks(turns, block_turns)
    plans = repair_plans(blocks)
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])).alias("lines")
    repaired = repaired_turns(blocks, plans).select("conv_id", "place", lines).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    digests = _map(repaired, _digests, f"conv_id {_id_type(turns)}, repaired_sha256 string")
    key = F.struct("conv_id").alias("key")
    found = plans.select(key, F.expr("coalesce(high - low + 1 - turns, 0)").alias("gaps"), *_COUNTS, "cost", "audit").join(digests.select(key, "repaired_sha256"), "key")
    every = conversations.select("conv_id").distinct().select("conv_id", key).join(found, "key", "left").drop("key")
    return every.fillna(0, ["gaps", *_COUNTS, "cost"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
