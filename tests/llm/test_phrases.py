"""Phrases against counting all of them in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from conftest import data_dir
from reelframe.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n long"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_brute_force(rows, least=100, top=2000):
    """Rows as (text, lang)."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    scored = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inside:
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, (left, right) = min((1000 * a * totals[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
        scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for lang, found in scored.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


def made_up_texts():
    random.seed(6)
    words = ["a", "B", "b", "été", "C'", "über", "　", "x" * 40, "ß"]
    fixed = ["in the long run of it", "once upon a time", "once upon a time there"]
    rows = []
    for i in range(400):
        text = [random.choice(words + fixed) for _ in range(random.randrange(40))]
        rows.append(("".join(w + random.choice([" ", "  ", "\t", ", ", "\n", " "]) for w in text),
                     random.choice(["en", None, "de"])))
    return rows + [(None, "en"), ("", None), (" . ,", "xx"), ("und so weiter " * 30, "und")] + [rows[7]] * 60


def test_odd_texts(spark):
    rows = made_up_texts()
    table = spark.createDataFrame([(i, *r, "own", 0) for i, r in enumerate(rows)], DOCS).repartition(5)
    found = phrases.collocations(table, least=20, top=50)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, 20, 50)


def test_words_that_name_languages(spark):
    rows = [("jours de fête en or", "de"), ("made en bloc de luxe", "en"), ("en de", "de"), ("de de en", "en")] * 9
    table = spark.createDataFrame([(i, *r, "own", 0) for i, r in enumerate(rows)], DOCS).coalesce(1)
    found = phrases.collocations(table, least=5)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, 5)


def test_a_phrase_is_counted_from_when_all_its_parts_are():
    """Slots can be shared, so that of a phrase may be reached before those of its words."""
    reached = np.full(1 << phrases.SLOT_BITS, phrases.NEVER, dtype=np.uint8)
    _, words = next(phrases._words(pa.array(["one two three"]), 4))
    for length, scan in ((1, 3), (2, 1)):
        own = [hashes for n, _, hashes, _ in phrases._phrases(0, words, np.zeros(1, np.uint64), reached, 3) if n == length]
        reached[phrases._slots(own[0])] = scan
    since = {n: s.tolist() for n, _, _, s in phrases._phrases(0, words, np.zeros(1, np.uint64), reached, 3)}
    assert since == {1: [0, 0, 0], 2: [3, 3], 3: [3]}


def test_phrases_cross_parts_of_a_long_text():
    long_text = "one two three four five six " * 80_000
    reached = np.zeros(1 << phrases.SLOT_BITS, dtype=np.uint8)
    counts = Counter()
    for old, words in phrases._words(pa.array([long_text, "one two"]), 4):
        for length, at, _, _ in phrases._phrases(old, words, np.zeros(2, np.uint64), reached, 5):
            counts[length] += len(at)
    assert counts == {k: 480_000 - k + 1 + max(3 - k, 0) for k in range(1, 6)}


def test_table(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = [tuple(r) for r in table.select("text", "lang").collect()]
    found = phrases.run_collocations(spark, data_dir("sf0.01"))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    made = [("en", "", 0, 4 * 10**12), ("en", "a", 1, 3 * 10**12), ("en", "b", 1, 10**12 + 1), ("en", "a b", 2, 10**12)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(made, phrases.FOUND))
    (row,) = phrases.collocations(None).collect()
    assert row.score == 1000 * 10**12 * 4 * 10**12 // (3 * 10**12 * (10**12 + 1))
