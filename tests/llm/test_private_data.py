"""Private data in texts. All names, numbers and addresses are made up."""

import random

import numpy as np
import pytest

from etabflow.llm import private_data, queries
from etabflow.llm.private_data import KINDS, ChainModel, find_private_data, pattern_spans
from tests.llm import brute_force as plain

DRAW = random.Random(3)
PARTS = ["a@b.c", "@", "x.y_z%", "@mail-1.example.com", ".", "-", " ", "+1 (212) 555-0147", "4111 1111 1111 1111", "4111", "1", "77.88.99.1", "256", "+", "(", "é", "\n"]


@pytest.fixture(scope="module")
def model():
    return ChainModel()


def test_patterns():
    for _ in range(20_000):
        text = "".join(DRAW.choices(PARTS, k=DRAW.randrange(12)))
        got = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in pattern_spans(text))
        assert got == plain.private_data(text), text


def test_patterns_take_long_runs():
    for run in ("a" * 2_000_000, "1" * 2_000_000 + "x", "1." * 500_000, "+1" + " " * 1_000_000, "@" * 500_000):
        pattern_spans(run)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Please ring (646) 555-0133 soon.", "phone:(646) 555-0133"),
        ("Rufen Sie 0151 22334455 an!", "phone:0151 22334455"),
        ("Le 06 11 22 33 44 est à moi", "phone:06 11 22 33 44"),
        ("Ask peter.pan (at) never.example.com, please", "email:peter.pan (at) never.example.com"),
        ("The host 2001:db8::aa:bb failed", "ip:2001:db8::aa:bb"),
        ("Pay with 4000.0566.5566.5556 now", "card:4000.0566.5566.5556"),
        ("In 2015 about 300 of 512 people left at 10:45.", ""),
        ("Order 83920174 of 2023-11-05 cost 1,499.00", ""),
        ("ISBN 978-0-306-40615-7 has 320 pages", ""),
        ("values 10 20 30 40 50 60 70 80 90", ""),
        ("", ""),
    ],
)
def test_model_on_unseen_sentences(model, text, wanted):
    assert ",".join(f"{KINDS[k]}:{text[a:b]}" for a, k, b in model.spans(text)) == wanted


def test_stretches_decode_like_the_whole_chain(model):
    words = [w.encode() for sentence, _ in private_data.labelled_words(private_data.EXAMPLES) for w in sentence]
    for _ in range(300):
        text = DRAW.choices(words, k=DRAW.randrange(1, 40))
        rows = model._numbers(text)
        own, before, behind = model._tables
        scores = own[rows].astype(float)
        scores[1:] += before[rows[:-1]]
        scores[:-1] += behind[rows[1:]]
        best, came = scores[0], []
        for score in scores[1:]:
            ways = best[:, None] + model.moves
            came.append(ways.argmax(0))
            best = ways.max(0) + score
        labels = [int(best.argmax())]
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        assert model.labels(text).tolist() == labels[::-1]


def test_long_texts_are_whole(model, monkeypatch):
    text = " ".join(DRAW.choice(["word", "Ring (646) 555-0133 now", "12", "a\nb"]) for _ in range(4000))
    whole = model.spans(text)
    monkeypatch.setattr(private_data, "PIECE_CHARS", 700)
    assert model.spans(text) == whole and len(whole) > 500


def test_find_private_data(spark):
    texts = [None, "", "Mail a@b.example or (646) 555-0133.", "+1 (212) 555-0147 " * 3, "é" * 100_000 + " x@y.example", "+1 (212) 555-0147 " * 3]
    rows = [(i, t, "x", [i]) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string, found array<int>")
    for row in find_private_data(table).collect():
        found = ",".join(f"{s.kind}:{s.start}:{s.end}" for s in row.found)
        assert found == plain.private_data(row.document.text)
        assert set(row.found) <= set(row.spans) and len(row.spans) == len(row.found) + (row.document.doc_id == 2)
    assert find_private_data(table.limit(0)).count() == 0


def test_digests(spark, tmp_path):
    text = "Mail a@b.example, 10.0.0.1 or (646) 555-0133."
    spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.private_data(spark, str(tmp_path)).collect()}
    assert got == {
        7: (1, 1, 0, 0, plain.sha("email:5:16,ip:18:26"), "email:5:16,ip:18:26,phone:30:44"),
        8: (0, 0, 0, 0, plain.sha(""), ""),
    }
