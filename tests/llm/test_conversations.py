"""The conversation trie and repair against plain versions, on made-up chats."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from etabflow.llm import conversation_repair, conversation_trie
from tests.llm import brute_force as plain

DRAW = random.Random(7)
SCHEMA = "conv_id long, turn long, role string, text string, path string, audit int"
TEXTS = ["Hello.", "How are you?", "Fine!", "And then", "É… 😀.", "", " \t", None]


def _chats(count: int) -> list[tuple]:
    """Chats that often start alike, with null, repeated and missing turns."""
    rows = []
    for conv_id in range(count):
        for turn in range(DRAW.randrange(1, 7)):
            text = DRAW.choice(TEXTS[:2]) if turn < 3 else DRAW.choice(TEXTS)
            role = DRAW.choice(["user", "assistant"][turn % 2 :] + ["system"] * (turn == 0) + [None] * (turn > 3))
            row = (conv_id, None if DRAW.random() < 0.05 else turn, role, text, "x", 1)
            rows += [row] * (1 + (DRAW.random() < 0.05))
    return rows + [(900 + i, 0, "user", "The same.", "x", 1) for i in range(80)]


@pytest.fixture(scope="module")
def chats(spark):
    rows = _chats(300)
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


def test_closing_parentheses():
    for _ in range(300):
        open_, text = 0, []
        for _ in range(DRAW.randrange(1, 60)):
            step = 1 if open_ < 2 or DRAW.random() < 0.5 else -1
            open_ += step
            text.append(step)
        text += [-1] * open_
        stack, wanted = [], {}
        for i, step in enumerate(text):
            if step == 1:
                stack.append(i)
            else:
                wanted[stack.pop()] = i
        opens = np.array(sorted(wanted))
        assert conversation_trie.find_close(np.array(text), opens).tolist() == [wanted[i] for i in opens.tolist()]


@pytest.mark.parametrize("run_ids", [3, 50_000])
def test_trie(spark, chats, monkeypatch, run_ids):
    monkeypatch.setattr(conversation_trie, "RUN_IDS", run_ids)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep several shards
    rows, table = chats
    turns = conversation_trie.turn_digests(table)
    nowhere = spark.createDataFrame([(5000,), (5001,)], "conv_id long").withColumn("turns", F.lit(None).cast(turns.schema["turns"].dataType))
    turnless = nowhere.withColumn("turns", F.coalesce("turns", F.array().cast(turns.schema["turns"].dataType)))
    got = conversation_trie.trie_nodes(turns.unionByName(turnless)).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(map(tuple, got)) == Counter(plain.trie_nodes(plain.in_order([r[:4] for r in rows]) | {5000: [], 5001: []}))


def test_cheapest_repairs():
    kinds = [(role, fault) for role in "suax" for fault in ("", "", "truncated", "blank")]
    for _ in range(3000):
        turns = DRAW.choices([*kinds, *[("u", ""), ("a", "")] * 6], k=DRAW.randrange(9))
        letters = [conversation_repair.FAULTY if f == "blank" else r.upper() if f else r for r, f in turns]
        assert conversation_repair.cheapest_repair("".join(letters)) == plain.cheapest_repair(turns)


def test_repairs(chats):
    rows, table = chats
    audits = conversation_repair.audit_conversations(table).checkpoint()
    repaired = conversation_repair.repaired_turns(table, audits)
    hashes = dict(map(tuple, conversation_repair.transcript_hashes(repaired).collect()))
    got = {r.conv_id: (*r[1:], hashes.get(r.conv_id, plain.sha(""))) for r in audits.collect()}
    wanted = {}
    for conv_id in {r[0] for r in rows}:
        own = [(r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        wanted[conv_id] = plain.repair(sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])))
    assert got == wanted
    sound = {conv_id: "" for conv_id in wanted}
    for r in repaired.orderBy("conv_id", "place").collect():
        sound[r.conv_id] += r.role[0]
    assert all(s.removeprefix("s").replace("ua", "") == "" and s != "s" for s in sound.values())


def test_long_conversations(spark):
    rows = [(1, i, "user" if i % 2 == (i > 900) else "assistant", f"Turn {i}" + "é" * 100_000 * (i == 7) + ".") for i in range(2000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audit = conversation_repair.audit_conversations(table)
    assert (audit.first().cost, len(audit.first().audit)) == (4, 2000)  # two turns of the same role follow each other, and the last one has no answer
    assert conversation_trie.trie_nodes(conversation_trie.turn_digests(table)).count() == 2001


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    audits = conversation_repair.audit_conversations(none)
    assert conversation_trie.trie_nodes(conversation_trie.turn_digests(none)).count() == 0
    assert audits.count() == 0 and conversation_repair.repaired_turns(none, audits).count() == 0
