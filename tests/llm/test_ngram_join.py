"""Near copies against comparing all pairs in plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelframe.llm import ngram_join
from rows import docs_table


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """(groups as sets of ids, links of each id) from all pairs."""
    sets = {i: frozenset(shingles(t)) for i, t in rows}
    group = {i: i for i in sets}
    links = {i: set() for i in sets}
    for a in sets:
        for b in sets:
            near = sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
            if a < b and near:
                if sets[a] != sets[b]:
                    links[a].add(sets[b])
                    links[b].add(sets[a])
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group, {i: len(x) for i, x in links.items()}


def varied_texts(seed=1):
    random.seed(seed)
    rows, next_id = [], 0
    for family in range(12):
        base = [f"w{random.randrange(400)}" for _ in range(random.choice([3, 30, 120, 300]))]
        for _ in range(random.choice([1, 2, 25])):
            words = list(base)
            for _ in range(random.randrange(4)):
                words[random.randrange(len(words))] = f"x{random.randrange(1000)}"
            rows.append((next_id, " ".join(words)))
            next_id += 1
    return rows


@pytest.mark.parametrize("block", [2000, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    rows = varied_texts() + [(900, None), (901, ""), (902, "one two"), (903, "one  two"), (904, "long " * 30_000)]
    found = ngram_join.near_groups(docs_table(spark, rows), recall=0.99999).collect()
    group, links = expected(rows)
    assert {r.doc_id: r.group_id for r in found} == group
    assert {r.doc_id: r.n_links for r in found} == links
    assert sum(r.kept for r in found) == len(set(group.values()))


def test_one_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (5, text), (4, text + " 50"), (None, text), (7, "other"), (7, "other"), (None, None)]
    df = docs_table(spark, rows, extra={"row": 1, "cell": "c", "bands": 0, "_id": 1, "_key": 2, "_text_key": 3, "_row": 4})
    kept = ngram_join.drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (4, text + " 50"), (7, "other")]
    assert ngram_join.drop_near_copies(df.limit(0)).count() == 0


def test_bands_reach_the_target():
    bands, rows = ngram_join.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= ngram_join.MOST_MINHASHES
    random.seed(2)
    met = 0
    for trial in range(300):
        common = [f"c{trial}-{i}" for i in range(160)]
        both = [" ".join(common + [f"{side}{trial}-{i}" for i in range(20)]) for side in "ab"]
        sets, offsets = ngram_join.shingle_sets(pa.array(both), words=1)
        hashes = ngram_join.band_hashes(sets, offsets, bands, rows)
        met += bool((hashes[0] == hashes[1]).any())
    assert met >= 294 and np.diff(offsets).tolist() == [180, 180]
