"""Repeated passages against looking up every 50-byte string."""

import random

import numpy as np
import pytest

from conftest import data_dir
from reelframe.llm import passage_dedup
from rows import docs_table


def expected(rows):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    order = {i: i if i is not None else 1 << 62 for i, _ in rows}
    for i, text in data:
        for at in range(len(text) - 49):
            key = text[at:at + 50]
            first[key] = min(first.get(key, 1 << 63), order[i])
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < order[i]:
                gone[at:at + 50] = b"\1" * 50
        spans = sum(1 for a, b in zip(b"\0" + bytes(gone), gone) if b and not a)
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def check(spark, rows, **extra):
    df = docs_table(spark, rows, extra=extra)
    found = passage_dedup.remove_passages(df)
    assert set(found.columns) == {*df.columns, "kept_bytes", "n_bytes", "n_removed", "n_spans"}
    got = sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found.collect()], key=repr)
    assert got == expected(rows)


def passages(seed):
    random.seed(seed)
    stock = ["".join(random.choice("ab é") for _ in range(random.choice([20, 49, 50, 51, 80, 300]))) for _ in range(12)]
    rows = []
    for i in range(80):
        own = "".join(random.choice("abcdefg ") for _ in range(random.randrange(60)))
        rows.append((i // 2 * 2 if i % 10 == 1 else i, own + "".join(random.choices(stock, k=random.randrange(4)))))
    return rows + [(500, None), (501, ""), (None, stock[5] + stock[6]), (None, stock[5]), (502, "x" * 400), (503, "x" * 300),
                   (504, "\0" * 60), (505, "\0" * 70), (0, stock[5])]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_looking_up_every_string(spark, seed):
    check(spark, passages(seed), at=1, anchor="x", n_spans="old")


def test_small_blocks_joined_anchors_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "SHARED_ANCHORS", 0)
    check(spark, passages(3))


def test_long_texts_are_read_in_parts(monkeypatch):
    text = np.frombuffer("".join(random.choice("abc ") for _ in range(3000)).encode(), np.uint8)
    whole = strings(text, [(0, len(text))])
    monkeypatch.setattr(passage_dedup, "PIECE_BYTES", 200)
    parts = list(passage_dedup.pieces(np.array([0, len(text)])))
    assert len(parts) > 10 and strings(text, parts) == whole
    assert len(whole) == len(text) - 49


def strings(text, parts):
    """Every string's place with its anchor's place."""
    out = []
    for low, high in parts:
        for start, count, place, _ in zip(*passage_dedup.find_runs(text[low:high], np.array([high - low]))):
            out += [(low + start + i, low + place) for i in range(count)]
    return out


def test_real_texts(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    check(spark, rows)


def test_empty_table(spark):
    assert passage_dedup.remove_passages(docs_table(spark, [])).count() == 0
