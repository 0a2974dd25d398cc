"""Corpus operators against plain versions, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from etabflow.llm import ngrams as ng
from etabflow.llm import line_dedup, mixing, quality_rules, queries, sharding, simhash, substring_dedup, tokens, top_k, toxicity, weak_labels
from tests.llm import brute_force as plain

DRAW = random.Random(5)
WORDS = ["alpha", "Beta", "gamma", "délta", "ε", "don't", "x1", "###", "sum,", "end."]
PASSAGE = " ".join(DRAW.choice(WORDS) for _ in range(40))


def _text(words: int) -> str:
    return " ".join(DRAW.choice(WORDS) + str(DRAW.randrange(50)) for _ in range(words))


ODD = [
    None, "", " \t\n ", "one", "One\n one \nONE\x0b", "a\x1cb c\x85d　e", "<|endoftext|> Σς İ é", "😀 日本語 ½²",
    PASSAGE, PASSAGE, _text(30) + "\n" + PASSAGE + "\n" + _text(30), PASSAGE.upper(), "a b c d e " * 30, _text(20_000),
]
TEXTS = ODD + [_text(DRAW.randrange(1, 200)) + "\nShared Line" * (i % 2) for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", 0) for i, t in enumerate(TEXTS)]
    rows += [(None, PASSAGE, "en", "s1", "y", 1), rows[20], rows[20]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, slot int").checkpoint()


def _pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def _same(got, wanted):
    assert Counter(map(tuple, got)) == Counter(wanted)


def test_shards_hold_every_row_once(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "in"))
    rows = sharding.shuffle_into_shards(spark, str(tmp_path / "in"), str(tmp_path / "out"), 7, bucket_bytes=5_000).collect()
    _same([(r.record.doc_id, r.record.text) for r in rows], _pairs(docs))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_text_counts(docs):
    got = quality_rules.judge_quality(docs).drop("base_failed", "kept").collect()
    _same(got, [(i, *plain.text_counts(t)) for i, t in _pairs(docs)])


def test_tokens_match_the_library(docs):
    path = queries.tokenizer_path()
    whole = Tokenizer.from_file(path)
    for row in tokens.encode_texts(docs, path, decode=True).collect():
        ids = whole.encode(row.document.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_other_white_space_leaves_the_neighbours_ids_alone():
    path = queries.tokenizer_path()
    whole = Tokenizer.from_file(path)
    draw = random.Random(11)
    spaces = ["\xa0", "\u3000", "\x85", "\u2028", "\x1c", "\u200b"]
    words = ["mer", "une", "gare", "Été", "l'eau", "x1", *spaces, *(a + "mot" for a in spaces), *("mot" + a for a in spaces), *("un" + a + "mot" for a in spaces)]
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    codec = tokens.ForcedBoundaryCodec(definition)
    for _ in range(3000):
        if draw.random() < 0.05:
            codec._known.clear()
        text = " ".join(draw.choices(words, k=draw.randrange(1, 12)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_highest_inner_products(spark):
    vectors = {i: [round(DRAW.gauss(0, 1), 2) for _ in range(40)] for i in range(120)}
    vectors |= {i: vectors[3] for i in range(120, 130)}  # ties
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 40), (503, [float("inf")] * 40), (None, [9.0] * 40), (3, vectors[3])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = top_k.highest_inner_products(table, F.col("vec_id") % 10 == 0, 5).collect()
    _same(got, plain.highest_inner_products(vectors, 10, 5))


def test_repeated_passages(docs):
    got = substring_dedup.remove_repeated_passages(docs).collect()
    pairs = _pairs(docs)
    _same(got, [(i, *rest) for (i, _), rest in zip(pairs, plain.without_repeated_passages(pairs, 13))])


def test_near_duplicate_groups(docs):
    pairs = _pairs(docs)
    prints = [plain.simhash(t) for _, t in pairs]
    got = simhash.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    groups = plain.components(prints, [i for i, _ in pairs], 4)
    _same([(r[0], r[1] % 2**64, r[2]) for r in got], [(i, p, g) for (i, _), p, g in zip(pairs, prints, groups)])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    _same(kept.select("doc_id").collect(), [(g,) for g in set(groups)])


def test_links_within_the_radius_are_found(spark):
    centre = DRAW.getrandbits(64)
    values = {centre, *(centre ^ sum(1 << b for b in DRAW.sample(range(64), DRAW.randrange(9))) for _ in range(200))}
    table = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    links = simhash.link_components(simhash.near_fingerprints(table, 4)).collect()
    found = {r.node % 2**64: r.component for r in links}
    groups = dict(zip(values, plain.components(list(values), list(range(len(values))), 4)))
    sizes = Counter(groups.values())
    assert set(found) == {v for v in values if sizes[groups[v]] > 1}
    assert len(set(found.values())) == len({groups[v] for v in found})


def test_many_fingerprints_a_few_bits_apart():
    centre = DRAW.getrandbits(64)
    for flips, size in ((4, 1500), (9, 400)):
        values = sorted({centre ^ sum(1 << b for b in DRAW.sample(range(64), flips)) for _ in range(size)})
        groups = {v: v for v in values}
        for a, b in simhash._links(values, 4):
            assert (a ^ b).bit_count() <= 4 and groups[a] != groups[b]
            groups = {v: groups[b] if g == groups[a] else g for v, g in groups.items()}
        wanted = plain.components(values, list(range(len(values))), 4)
        assert len(set(zip(groups.values(), wanted))) == len(set(wanted)) == len(set(groups.values()))


def test_ngrams_of_long_texts_in_pieces(monkeypatch):
    texts = [None, "", "Aé b", _text(300), "x" * 500, " \t", "a  b\n"]
    weights = np.random.default_rng(1).random(1 << 18)
    whole = ng.mean_weights(texts, weights, (1, 2, 3, 6), 18), [ng.bag(t, (2, 3), 14) for t in texts]
    monkeypatch.setattr(ng, "PIECE", 37)
    pieces = ng.mean_weights(texts, weights, (1, 2, 3, 6), 18), [ng.bag(t, (2, 3), 14) for t in texts]
    np.testing.assert_allclose(whole[0], pieces[0])
    for a, b in zip(whole[1], pieces[1]):
        np.testing.assert_array_equal(a, b)
    words = _text(300).encode().lower()
    padded = b" " + words + b" "
    spelled = {padded[i : i + 3] for i in range(len(padded) - 2) if padded[i + 1] != 32}
    assert len(ng.bag(words.decode(), (3,), 30)[0]) == len(spelled)


def test_common_lines(docs):
    got = line_dedup.drop_common_lines(docs, min_documents=10).select("document.doc_id", "n_lines", "n_dropped", "kept").collect()
    pairs = _pairs(docs)
    _same(got, [(i, *rest) for (i, _), rest in zip(pairs, plain.without_common_lines([t for _, t in pairs], 10))])


def test_mix_meets_its_targets(docs):
    rows = mixing.place_documents(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.document.source] += r.size
    targets = plain.mix_targets(dict(sizes), (3, 1, 2), 1.5, 2)
    for source, target in targets.items():
        own = [r for r in rows if r.document.source == source]
        assert all(r.target == pytest.approx(target) and len(r.moments) <= 2 for r in own)
        assert abs(sum(r.size * len(r.moments) for r in own) - target) <= max(r.size for r in own)
    moments = [r.moment for r in mixing.training_order(mixing.place_documents(docs)).collect()]
    assert moments == sorted(moments) and 0 <= moments[0] and moments[-1] <= 1


def test_toxicity_finds_misspelt_words(spark):
    # Made up: "badword" stands for an insult.
    texts = [(i, _text(40) + (" you badword" * 2 if i % 3 == 0 else " you friend" * 2), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    fresh = [(0, _text(40) + " you baddword" * 2), (1, _text(40)), (2, None), (3, "")]
    scores = {r.document.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()}
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] == scores[3] <= 1


def test_weak_labels_find_broken_texts(spark):
    good = [(i, _text(60).replace("###", "word")) for i in range(150)]
    bad = [(i, " ".join(w + "$$$" for w in _text(60).split()) if i % 2 else "again and again " * 40) for i in range(150, 200)]
    rows = weak_labels.classify_quality(spark.createDataFrame([*good, *bad, (None, None)], "doc_id long, text string")).collect()
    right = sum(r.kept == (r.doc_id < 150) for r in rows if r.doc_id is not None)
    assert len(rows) == 201 and right >= 190


def test_toxicity_keeps_the_base_rate_of_all_labels(spark, monkeypatch):
    # Made up: "badword" is in four of five toxic texts and in one of five others.
    monkeypatch.setattr(toxicity, "TRAINING_ROWS", {1: 100, 0: 100})
    rows = [(i, "the same words" + " badword" * ((i // 10 % 5 == 0) != (i % 10 == 0)), int(i % 10 == 0)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    assert model.scores([text for _, text, _ in rows]).mean() == pytest.approx(0.1, abs=0.04)


def test_huge_tables_give_a_training_sample(spark):
    # A hundredth of ten billion documents holds about a hundredth of the sample.
    part = spark.range(100_000_000).where(weak_labels.drawn(F.xxhash64("id"), 10_000_000_000))
    assert 10 <= part.count() <= 60
    assert spark.range(1000).where(weak_labels.drawn(F.xxhash64("id"), 1000)).count() == 1000


def _clean_text(words: int) -> str:
    return _text(words).replace("###", "word")


def test_junk_does_not_lift_its_own_cutoff(spark):
    # Made up: 40 % of the source are texts full of symbols.
    texts = [(i, " ".join(w + "$$$" * (i % 5 < 2) for w in _clean_text(40).split()), "en", "forum") for i in range(400)]
    rows = quality_rules.judge_quality(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if r.kept} == {i for i in range(400) if i % 5 >= 2}


def test_small_unusual_sources_keep_their_clean_texts(spark):
    # Made up: every tenth word of the small source is made of symbols.
    texts = [(i, _clean_text(40), "en", "news") for i in range(400)]
    texts += [(i, " ".join(_clean_text(9) + " $$$$" for _ in range(4)), "en", "code") for i in range(400, 500)]
    rows = quality_rules.judge_quality(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert len(rows) == 500 and all(r.kept for r in rows)


def test_cutoffs_follow_a_source_that_is_rich_in_symbols(spark):
    # Made up: two in five clean texts hold symbols in one word of ten, one in five texts is junk.
    def text(i):
        words = _clean_text(100).split()
        return " ".join(w + "$$$$$$" * (i % 5 == 0) + "$$$$" * (i % 5 < 3 and k % 10 == 0) for k, w in enumerate(words))

    rows = [(i, text(i), "en", source) for source in ("code", "news") for i in range(500)]
    rows = [(k, t if source == "code" or i % 5 == 0 else _clean_text(100), lang, source) for k, (i, t, lang, source) in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge_quality(table).collect() if r.kept} == {i for i in range(1000) if i % 5}
    counts = quality_rules.text_counts(table).checkpoint()
    cutoffs = {r.source: r.symbol_share for r in quality_rules.adaptive_cutoffs(counts).collect()}
    assert cutoffs["code"] > cutoffs["news"]


def test_verdicts_follow_from_the_counts(spark, docs):
    got = quality_rules.judge_quality(docs).collect()
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    none.write.parquet(str(tmp_path / "in"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        sharding.shuffle_into_shards(spark, str(tmp_path / "in"), str(tmp_path / "out"), 3),
        quality_rules.judge_quality(none),
        tokens.encode_texts(none, queries.tokenizer_path()),
        top_k.highest_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 5),
        substring_dedup.remove_repeated_passages(none),
        simhash.near_duplicate_groups(none),
        line_dedup.drop_common_lines(none),
        toxicity.score_texts(none, toxicity.train(none, labels)),
        weak_labels.classify_quality(none),
        mixing.place_documents(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_ends_with_decoded_texts(spark, docs):
    import corpus_pipeline

    whole = Tokenizer.from_file(queries.tokenizer_path())
    for row in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect():
        assert row.decoded == whole.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False)


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    base = os.path.join(data_root, "sf0.001")
    docs = queries.documents(spark, base)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    row = corpus_pipeline.STAGES[-1][1](spark, docs, base).first()
    assert hashlib.sha256(row.ids).hexdigest() and row.document.text
