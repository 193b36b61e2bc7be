"""Exact copies against grouping in plain Python."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from reelframe.llm import exact_dedup
from rows import docs_table

ODD = [(3, "a b"), (1, "a  b"), (2, "ab"), (4, None), (5, ""), (6, " \n"), (7, "é b"), (7, "é b"), (None, "a\tb "),
       (None, "x"), (8, "x"), (9, "A b"), (10, "word " * 5000), (11, "word" * 5000), (12, " ab")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for solid, members in groups.items():
        first = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        digest = hashlib.sha256(solid.encode()).hexdigest()
        out += [(i, first[0], len(members), digest) for i, _ in members]
    return sorted(out, key=repr), len(groups)


def check(spark, rows):
    found = exact_dedup.exact_groups(docs_table(spark, rows)).collect()
    wanted, groups = expected(rows)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=repr) == wanted
    kept = [r for r in found if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_groups_match_plain_python(spark):
    check(spark, ODD)


def test_colliding_fingerprints_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_prints", colliding_prints(exact_dedup._prints))
    check(spark, ODD)


def colliding_prints(prints):
    def weak(batches):
        for batch in prints(batches):
            at = batch.schema.get_field_index("fingerprint")
            yield batch.set_column(at, "fingerprint", pa.array([7] * batch.num_rows, pa.int64()))
    return weak


def test_kept_documents_keep_their_columns(spark):
    df = docs_table(spark, ODD, extra={"fingerprint": 1, "row": "r"})
    kept = exact_dedup.drop_exact_copies(df)
    assert kept.columns == df.columns
    assert kept.count() == expected(ODD)[1]


def test_empty_table(spark):
    assert exact_dedup.exact_groups(docs_table(spark, [])).count() == 0
    assert exact_dedup.drop_exact_copies(docs_table(spark, [])).count() == 0


def test_fingerprints_compose():
    random.seed(4)
    for size in (0, 1, 511, 512, 513, 3_000_000):
        data = np.frombuffer(random.randbytes(size), np.uint8)
        whole = [sum((int(b) + 1) * pow(base, i, prime) for i, b in enumerate(data)) % prime if size < 600 else None
                 for base, prime in zip(exact_dedup.BASES, exact_dedup.PRIMES)]
        found = exact_dedup.fingerprint(data)
        if size < 600:
            assert found == whole[0] << 31 | whole[1]
        cut = size // 3
        parts = [exact_dedup.fingerprint(x) for x in (data[:cut], data[cut:])]
        first, second = [(p >> 31, p & (1 << 31) - 1) for p in parts]
        joined = exact_dedup.join_hashes(first, cut, second)
        assert found == joined[0] << 31 | joined[1]
