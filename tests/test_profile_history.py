"""Profile histories: the rules for odd changes, and agreement with the merged users."""

from datetime import datetime, timedelta

from conftest import data_dir
from reelframe.plans import profile_history as ph
from reelframe.plans import profiles
from reelframe.sources.tables import read_table

NOON = datetime(2022, 3, 1, 12)
USERS = "user_id string, gender string, age string, occupation string, zip_code string"
UPDATES = ("user_id string, op string, gender string, age string, occupation string, zip_code string, "
           "changed_at timestamp, change_seq long")
RATINGS = "user_id string, movie_id string, rating int, rated_at timestamp, ingested_at timestamp"


def at(hours):
    return NOON + timedelta(hours=hours)


def tables(spark):
    users = spark.createDataFrame([("1", "F", "20", None, None), ("1", "F", "21", None, None)] + [("2", "M", "9", None, None)] * 2, USERS)
    changes = [("1", "u", "F", "30", at(40), 9), ("1", "U", "F", "31", at(40), 3), ("1", "D", None, None, at(2), 5),
               ("1", "D", None, None, at(2), 5), ("1", "I", "F", "32", at(3), 1), ("3", "I", None, "5", at(0), 7)]
    return users, spark.createDataFrame([(u, op, g, a, None, None, t, n) for u, op, g, a, t, n in changes], UPDATES)


def test_periods(spark):
    found = ph.user_profile_history(*tables(spark)).collect()
    assert sorted([(r.user_id, r.age, r.valid_from, r.valid_to) for r in found], key=str) == sorted([
        ("1", "20", None, at(2)), ("1", "21", None, at(2)), ("1", "32", at(3), at(40)), ("1", "30", at(40), None),
        ("2", "9", None, None), ("3", "5", at(0), None)], key=str)


def test_ratings_meet_the_profile_of_their_time(spark):
    times = {"1": [at(1), at(2), at(2.5), at(3), at(39), at(40), at(1000), None], "2": [at(5)], "3": [at(-1), at(0)], "4": [at(0)]}
    rows = [(u, str(i), 3, t, None) for u, moments in times.items() for i, t in enumerate(moments)]
    found = ph.ratings_with_profile_at_time(spark.createDataFrame(rows, RATINGS), *tables(spark)).collect()
    ages = {}
    for r in found:
        ages.setdefault((r.user_id, int(r.movie_id)), []).append(r.age)
    assert sorted(ages.pop(("1", 0))) == ["20", "21"]
    assert ages == {("1", 1): [None], ("1", 2): [None], ("1", 3): ["32"], ("1", 4): ["32"], ("1", 5): ["30"],
                    ("1", 6): ["30"], ("1", 7): [None], ("2", 0): ["9"], ("3", 0): [None], ("3", 1): ["5"], ("4", 0): [None]}


def test_open_periods_are_the_merged_users(spark, scratch):
    users, updates = (read_table(spark, data_dir("sf0.01"), t) for t in ("users", "user_updates"))
    history = ph.write_profile_history(spark, users, updates, f"{scratch}/history")
    now = history.where("valid_to is null").select(*profiles.USER_COLUMNS)
    merged = profiles.apply_user_updates(users, updates).distinct()
    assert sorted(now.collect(), key=str) == sorted(merged.collect(), key=str)
