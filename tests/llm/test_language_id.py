"""Languages: the forward pass against listing all segmentations, and
held-out accuracy."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelframe.llm import language_id
from rows import DOCS


def all_cuts(word):
    for marks in product([0, 1], repeat=len(word) - 1):
        cuts = [0, *(i + 1 for i, m in enumerate(marks) if m), len(word)]
        yield [word[a:b] for a, b in zip(cuts, cuts[1:])]


def test_forward_sums_all_segmentations():
    random.seed(1)
    strings = {b"a", b"b", b" ", b"ab", b" a", b"ba", b"aba", b" ab", b"bbb", b"abababbbab"}
    pieces = language_id.piece_codes(strings)
    strings = [p for codes in pieces for c in codes for p in strings if int(c) in language_id.piece_codes({p})[-1]]
    chances = np.append(np.random.default_rng(1).random((len(strings), 2)), [[0, 0]], axis=0)
    chance = dict(zip(strings, chances))
    words = ["".join(random.choice("ab") for _ in range(random.randrange(1, 9))) for _ in range(40)] + ["babababbbaba"]
    raw = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    segmenter = language_id.Segmenter(pieces, *language_id.word_matrix(raw, np.append(0, ends[:-1]), ends))
    found = segmenter.word_chances(chances)
    for word, got in zip(words, found):
        wanted = sum(np.prod([chance.get(p, np.zeros(2)) for p in cut], axis=0) for cut in all_cuts(b" " + word.encode()))
        assert got == pytest.approx(wanted)
    model = language_id.LanguageModel(["x", "y"], pieces, chances)
    assert np.exp(language_id.long_word_logs(raw, np.append(0, ends[:-1]), ends, model)) == pytest.approx(found)
    used = segmenter.expected_pieces(chances, np.ones((len(words), 1)))
    lengths = np.array([len(p) for p in strings])
    assert lengths @ used[:-1] == pytest.approx([len(raw) + len(words)] * 2)  # every byte is in one piece


def test_long_words_count_all_segmentations():
    """Words longer than the view, against a sum over the last piece."""
    strings = {b" ", b"a", b"b", b"ab", b"bab", b"aabbaabbaabb"}
    pieces = language_id.piece_codes(strings)
    chances = np.append(np.random.default_rng(2).random((len(strings), 1)) / 4, [[0]], axis=0)
    order = [p for codes in pieces for c in codes for p in strings if int(c) in language_id.piece_codes({p})[-1]]
    chance = dict(zip(order, chances[:, 0]))
    random.seed(5)
    words = [bytes(random.choice(b"ab") for _ in range(n)) for n in (1, 32, 33, 200, 900)] + [b"aabb" * 100]
    wanted = []
    for word in words:
        text, logs = b" " + word, [0.0]
        for end in range(1, len(text) + 1):
            ways = [logs[end - len(p)] + np.log(c) for p, c in chance.items() if text[:end].endswith(p)]
            logs.append(np.logaddexp.reduce(ways))
        wanted.append(logs[-1])
    ends = np.cumsum([len(w) for w in words])
    model = language_id.LanguageModel(["x"], pieces, chances)
    found = language_id.long_word_logs(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends, model)
    assert found[:, 0] == pytest.approx(wanted)


def test_equal_languages_go_by_name(spark):
    rows = [(i, "same words here", lang, None, None) for i, lang in enumerate(["b", "a", "b", "a"])]
    docs = spark.createDataFrame(rows, DOCS)
    found = language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()
    assert {(r.lang_pred, round(r.lang_score, 6)) for r in found} == {("a", 0.5)}


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    found = language_id.run_document_languages(spark, data_dir("sf0.01"))
    held = found.filter("held_out").join(docs, "doc_id")
    assert held.count() > 100
    assert held.filter("lang_pred = lang").count() >= 0.97 * held.count()
    assert found.filter("score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    learn = [(i, "the and of with " * 9, "en", None, None) for i in range(5)] + [
        (i, "der und die mit " * 9, "de", None, None) for i in range(5, 10)] + [(20, None, "en", None, None), (21, "x", None, None, None)]
    model = language_id.fit_languages(spark.createDataFrame(learn, DOCS))
    assert model.languages == ["de", "en"]
    rows = [(1, None, "fr"), (1, None, "fr"), (2, "", "en"), (3, "12 -- !?", "en"), (None, "THE AND", None), (4, "–🙂", None),
            (5, "日本", None), (6, "der und " * 40_000, None), (7, "z" * 5000, None)]
    df = spark.createDataFrame([(i, t, l, None, None) for i, t, l in rows], DOCS).withColumn("lang_pred", F.lit(1))
    found = language_id.identify_languages(df, model).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 4
    assert by_id[None].lang_pred == "en" and by_id[6].lang_pred == "de"
    assert by_id[5].lang_pred in ("de", "en") and by_id[7].lang_pred in ("de", "en")


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], DOCS)
    model = language_id.fit_languages(empty)
    assert language_id.identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "word", None, None, None)], DOCS)
    assert language_id.identify_languages(one, model).first().lang_pred == "und"
