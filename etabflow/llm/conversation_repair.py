"""Repair conversations whose turns are out of order, repeated or broken off.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns can be kept, given another role, deleted or inserted,
each at a cost. The turns are aligned to the alternating string of every length
that can still win: one table of edit costs serves all lengths, because they
end alike. A quick repair gives a first cost, and cells that cannot beat it are
left out, which keeps the table to a narrow band. Of the cheapest repairs of
all lengths, the first in ASCII order wins.

An audit is the text of edits in order: K keep, R change role, D delete, I insert.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow.llm.words import WHITE_SPACE

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
ROLE_NAMES = {"u": "user", "a": "assistant"}
#: A turn that must go, in the text that describes a conversation.
FAULTY = "-"
TIE_CHARS = 40

_AUDITS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _wanted(left: int) -> str:
    """The role that comes next when ``left`` turns of alternation are left."""
    return "a" if left % 2 else "u"


def _keep_cost(turn: str, role: str) -> int:
    return (turn.lower() != role) * REROLE + turn.isupper() * BROKEN_OFF


def _quick_repair_cost(turns: str) -> int:
    """The cost of a repair that looks only one turn ahead."""
    sound = [t for t in turns if t.islower()]
    cost, role = DELETE * (len(turns) - len(sound)), "u"
    system = sound[:1] == ["s"] and len(sound) > 2
    if system:
        del sound[0]
    for turn, after in zip(sound, [*sound[1:], None]):
        other = "a" if role == "u" else "u"
        if turn != role and after not in (other, None):
            cost += DELETE
        else:
            cost, role = cost + (turn != role) * REROLE, other
    return cost + (role == "a") * (INSERT if system else DELETE)


@lru_cache(maxsize=100_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair.

    ``turns`` has a letter for each turn: its role's initial (s, u, a, or x for
    any other), in upper case if its text is broken off, or "-" if it must go.
    """
    count, limit = len(turns), _quick_repair_cost(turns)
    # What the turns before each one cost at least: those with a fault.
    before = [0]
    for turn in turns:
        before.append(before[-1] + (not turn.islower()) * DELETE)

    # costs[i][m]: the last m turns of the alternation made from turns i onwards.
    costs: list[dict[int, int]] = [{} for _ in range(count + 1)]
    m = 0
    while INSERT * m + before[count] <= limit:
        costs[count][m] = INSERT * m
        m += 1
    for i in range(count - 1, -1, -1):
        row, below, turn, most = costs[i], costs[i + 1], turns[i], limit - before[i]
        m, end = min(below, default=0), max(below, default=-1) + 1
        while m <= end or m - 1 in row:
            options = [below[m] + DELETE] if m in below else []
            if m - 1 in row:
                options.append(row[m - 1] + INSERT)
            if turn != FAULTY and m - 1 in below:
                options.append(below[m - 1] + _keep_cost(turn, _wanted(m)))
            if options and min(options) <= most:
                row[m] = min(options)
            m += 1

    def audit(i: int, m: int) -> str:
        """The first audit in ASCII order: D before I before K before R."""
        edits = []
        while i < count or m:
            cost = costs[i][m]
            if i < count and costs[i + 1].get(m, cost) + DELETE == cost:
                edits.append("D")
                i += 1
            elif costs[i].get(m - 1, cost) + INSERT == cost:
                edits.append("I")
                m -= 1
            else:
                edits.append("K" if turns[i].lower() == _wanted(m) else "R")
                i, m = i + 1, m - 1
        return "".join(edits)

    # Repairs by length, without and with a system turn in front. With equal
    # costs, the later system turn comes first in order: it follows more D's.
    repairs = [(cost, 0, m) for m, cost in costs[0].items() if m % 2 == 0]
    for i, turn in enumerate(turns):
        if turn in "sS":
            own = DELETE * i + _keep_cost(turn, "s")
            repairs += [(own + cost, i + 1, m) for m, cost in costs[i + 1].items() if m % 2 == 0 and m]
    best = min(cost for cost, *_ in repairs)
    latest = max(i for cost, i, _ in repairs if cost == best)
    audits = [
        "D" * (i - 1) + "K" * (i > 0) + audit(i, m) for cost, i, m in repairs if cost == best and i in (0, latest)
    ]
    return best, min(audits)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their text and what orders them: the turn's number, nulls
    first, then role and text. Null roles and texts count as empty."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    return turns.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("start"),
        F.unhex(F.md5(content)).alias("digest"), text.alias("text"),
    )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _AUDITS.split(", ")]
    types = [pa.string() if name == "audit" else pa.int64() for name in names]
    for batch in batches:
        out = []
        for conv_id, gaps, turns in zip(*(column.to_pylist() for column in batch.columns)):
            seen: set[bytes] = set()
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            letters = []
            for turn in turns:
                letter = turn["initial"] if turn["initial"] in ("s", "u", "a") else "x"
                if not turn["last"]:
                    faults["blank"] += 1
                    letter = FAULTY
                elif turn["digest"] in seen:
                    faults["duplicate"] += 1
                    letter = FAULTY
                elif turn["last"] not in (".", "!", "?"):
                    faults["truncated"] += 1
                    letter = letter.upper()
                letters.append(letter)
                seen.add(turn["digest"])
            initials = [turn["initial"] for turn in turns]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            out.append((conv_id, gaps, *faults.values(), illegal, *cheapest_repair("".join(letters))))
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.record_batch([pa.array(v, t) for v, t in zip(columns, types)], names=names)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Per ``conv_id``: ``gaps``, turn numbers missing between the
    first and the last one; ``blank``, ``duplicate`` and ``truncated`` turns (the
    first fault of each counts; a truncated text does not end with ``.``, ``!``
    or ``?``); ``illegal`` pairs of neighbouring roles; ``cost`` and ``audit``.

    Turns are ordered by number, nulls first, then by role and text. Repeated
    rows are duplicates. Texts of any length stay out of the repair: a turn takes
    about 100 bytes, and all turns of one conversation must fit into a task. An
    empty table has no audits.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    turn = F.struct("turn", "role", "start", "digest", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    grouped = _ordered(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    slim = F.transform("turns", lambda t: F.struct(t.initial, t.last, t.digest))
    return grouped.select("conv_id", gaps.cast("long").alias("gaps"), slim.alias("turns")).mapInArrow(_audit_batches, _AUDITS)


def _apply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation comes as its audit and then its turns in order."""
    types = {"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}
    edits, step, place, left, now = "", 0, 0, 0, None
    out: list[tuple] = []

    def insert() -> None:
        nonlocal step, place, left
        while edits[step : step + 1] == "I":
            out.append((now, place, ROLE_NAMES[_wanted(left)], ""))
            step, place, left = step + 1, place + 1, left - 1

    def ready() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 4
        batch = pa.record_batch([pa.array(v, t) for v, t in zip(columns, types.values())], names=list(types))
        out.clear()
        return batch

    for batch in batches:
        for conv_id, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            insert()
            if audit is not None:
                edits, step, place, left, now = audit, 0, 0, len(audit) - audit.count("D"), conv_id
                continue
            edit = edits[step]
            step += 1
            if edit != "D":
                out.append((now, place, role if edit == "K" else ROLE_NAMES[_wanted(left)], text))
                place, left = place + 1, left - 1
        yield ready()
    insert()
    yield ready()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations with their audits applied: ``conv_id``, ``place`` (from
    0), ``role`` and ``text``.

    Each conversation's turns lie in one partition, in order, and pass through
    the task one by one, so memory does not grow with them. Inserted turns have
    an empty text. A conversation that loses all its turns has no rows.
    """
    order = ["turn", "role", "start", "digest"]
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_apply_batches, "conv_id long, place long, role string, text string")


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"conv_id": pa.int64(), "sha256": pa.string()}
    now, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if now is not None:
                    out.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        columns = zip(*out) if out else [[]] * 2
        yield pa.record_batch([pa.array(v, t) for v, t in zip(columns, types.values())], names=list(types))
    if now is not None:
        yield pa.record_batch([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], names=list(types))


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)``: the hash of each transcript, written as a line
    ``role:text`` per turn. ``repaired`` must come straight from
    :func:`repaired_turns`, whose partitions hold whole conversations in order."""
    return repaired.mapInArrow(_hash_batches, "conv_id long, sha256 string")
