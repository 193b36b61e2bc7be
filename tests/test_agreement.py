"""Adjusted scores against solving the equations directly."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelframe.plans import agreement, history
from reelframe.sources.tables import read_table

RATINGS = "user_id string, movie_id string, rating int, rated_at timestamp, ingested_at timestamp"


def solved_directly(rows, shrink=10.0):
    """Scores by one dense system over all offsets."""
    users, movies = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    design = np.zeros((len(rows), len(users) + len(movies)))
    for i, (user, movie, _) in enumerate(rows):
        design[i, [users[user], len(users) + movies[movie]]] = 1
    stars = np.array([r[2] for r in rows], float)
    offsets = np.linalg.solve(design.T @ design + shrink * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    return {m: stars.mean() + offsets[len(users) + i] for m, i in movies.items()}


def assert_solved(found, rows, shrink=10.0):
    wanted = solved_directly(rows, shrink)
    found = {r.movie_id: r for r in found.collect()}
    assert set(found) == set(wanted)
    assert max(abs(found[m].score - wanted[m]) for m in wanted) <= 1e-5
    assert sum(r.rating_count for r in found.values()) == len(rows)


def test_scores_of_the_table(spark):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    rows = [(r.user_id, r.movie_id, r.rating) for r in history.current_ratings(ratings).collect() if 1 <= r.rating <= 5]
    assert_solved(agreement.run_rater_adjusted_movie_scores(spark, data_dir("sf0.001")), rows)


@pytest.mark.parametrize("shrink", [0.01, 200.0])
def test_harsh_raters_dont_lower_a_movie(spark, shrink):
    rows = [(f"kind{u}", f"m{m}", 4 + (u + m) % 2) for u in range(30) for m in range(8)]
    rows += [(f"harsh{u}", f"m{m}", 1 + (u + m) % 2) for u in range(30) for m in range(6, 14)]
    rows += [("all", f"m{m}", 3) for m in range(14)] + [("alone", "apart", 5)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], RATINGS)
    assert_solved(agreement.rater_adjusted_movie_scores(table, shrink), rows, shrink)


def test_no_ratings_and_no_shrinking(spark):
    empty = spark.createDataFrame([], RATINGS)
    assert agreement.rater_adjusted_movie_scores(empty).count() == 0
    with pytest.raises(ValueError):
        agreement.rater_adjusted_movie_scores(empty, shrink=0)


def test_agreement_needs_variation(spark):
    rows = [("same", str(m), 3) for m in range(25)] + [("follows", str(m), 1 + m % 5) for m in range(25)]
    rows += [("other", str(m), 1 + m % 5) for m in range(25)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], RATINGS)
    found = {r.user_id: r.agreement for r in agreement.rater_consensus_agreement(table).collect()}
    assert found["same"] is None and found["follows"] == pytest.approx(1)
    assert agreement.rater_consensus_agreement(table.where(F.col("user_id") == "same")).count() == 0
