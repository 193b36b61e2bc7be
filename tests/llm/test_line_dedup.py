"""Repeated line passages against plain Python."""

import random

from reelframe.llm import line_dedup
from rows import docs_table


def expected(rows):
    """Texts after removal, for rows with distinct ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        solid = [(i, line.strip(" \t\r")) for i, line in enumerate(lines) if line.strip(" \t\r")]
        covered = set()
        for k in range(len(solid) - 2):
            window = tuple(line for _, line in solid[k:k + 3])
            if window in seen:
                covered |= {i for i, _ in solid[k:k + 3]}
            seen.add(window)
        kept = "\n".join(line for i, line in enumerate(lines) if i not in covered)
        out[doc_id] = (kept if text is not None else None, len(covered))
    return out


def check(spark, rows):
    found = line_dedup.drop_repeated_lines(docs_table(spark, rows)).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == expected(rows)


def test_random_lines(spark):
    random.seed(3)
    rows = [(i, "\n".join(random.choice(["a", "b ", "c", "", " "]) for _ in range(random.randrange(9))))
            for i in range(60)]
    check(spark, rows + [(None, "a\nb\nc"), (100, None), (101, "x\n" * 3000)])


def test_repeated_rows_and_clashing_columns(spark):
    text = "one\ntwo\nthree"
    df = docs_table(spark, [(1, text), (1, text), (2, "0\n" + text)], extra={"hash": 1, "n_lines": "x", "at": 2, "_id": 3, "_key": 4, "_removed": 5})
    found = line_dedup.drop_repeated_lines(df)
    assert {*df.columns, "n_removed"} == set(found.columns)
    assert sorted((r.doc_id, r.text, r.n_lines) for r in found.collect()) == [
        (1, text, 3), (1, text, 3), (2, "0", 4)]


def test_white_space_inside_lines_counts(spark):
    check(spark, [(1, "a\tb\nc\nd"), (2, "a b\nc\nd"), (3, "\ta b \r\nc\nd")])


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(docs_table(spark, [])).count() == 0


def test_no_python_in_the_plan(spark):
    found = line_dedup.drop_repeated_lines(docs_table(spark, ["a\nb\nc"]))
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
