"""Near duplicates against comparing all pairs in plain Python."""

import random
import re

import numpy as np
import pytest

from conftest import data_dir
from reelframe.llm import minhash
from rows import docs_table


def shingles(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def by_brute_force(rows, percent=85):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    by_shingle = {}
    for i, own in enumerate(sets):
        for shingle in own:
            by_shingle.setdefault(shingle, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for shingle in own for j in by_shingle[shingle] if j > i}:
            if group[i] != group[j] and 100 * len(own & sets[j]) >= percent * len(own | sets[j]):
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    return sorted(((i, len(s), least.get(g), i == least.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def chains(seed):
    """Texts that change step by step, so that links run through many of them."""
    random.seed(seed)
    rows = []
    for family in range(8):
        words = [f"w{random.randrange(300)}" for _ in range(random.choice([2, 40, 150]))]
        for _ in range(random.choice([1, 12, 60])):
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
            words = list(words)
            for _ in range(random.randrange(3)):
                words[random.randrange(len(words))] = f"X{random.randrange(1000)}"
    return rows


@pytest.mark.parametrize("blocks", [(256, 20_000), (3, 5)])
def test_chains_and_odd_texts(spark, monkeypatch, blocks):
    monkeypatch.setattr(minhash, "OUTER_TEXTS", blocks[0])
    monkeypatch.setattr(minhash, "INNER_TEXTS", blocks[1])
    rows = chains(3) + [(2000, None), (2001, ""), (2002, " \n"), (2003, "One two"), (2004, "one\ttwo"), (2005, "two"),
                        (2006, "long " * 30_000), (None, "one two"), (None, "alone here now"), (2003, "One two")]
    table = docs_table(spark, rows, extra={"row": 1, "cell": 2, "minima": 3, "component": 4})
    assert found(minhash.near_duplicates(table)) == by_brute_force(rows)


def test_table(spark):
    table = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
    result = minhash.run_near_duplicates(spark, data_dir("sf0.001"))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert found(result) == by_brute_force(rows)


def test_no_documents(spark):
    assert minhash.near_duplicates(docs_table(spark, [])).count() == 0


def test_minima_estimate_the_similarity():
    common, size = np.arange(1, 1001, dtype=np.uint64), 2000
    sets = np.concatenate([np.append(common, np.arange(10_000, 10_200)), np.append(common, np.arange(20_000, 20_200))])
    both = minhash.signatures(minhash.mix(sets.astype(np.uint64)), np.array([0, 1200, 2400]), size)
    assert abs((both[0] == both[1]).mean() - 1000 / 1400) < 0.05
