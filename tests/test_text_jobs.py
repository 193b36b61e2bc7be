"""The original jobs from text files to text output, on a small hand-made
dataset with hand-derived expected lines, plus one test per edge case."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelframe.plans import core, text_jobs
from reelframe.sources.delimited import scan_movies, scan_ratings, scan_users

# Made-up users, movies and ratings for these tests; extra fields are
# ignored by the readers.
USERS = """1::F::1::extra::extra
2::M::7::extra::extra
3::m::1
4::M::8
5::f::25
6::F::18
7::F::18
10::M::18
"""
MOVIES = """1::Amber Road (1995)::Animation|Fantasy
2::Blue Hour (1996)::Drama
3::Cold Harbor, The (1997)::Action|Sci-Fi
4::Dust: A Story (1998)::FANTASY|Drama
5::Echo "One" (1999)::Comedy
6::Far Shore (2000)::Film-Noir
7::Glass Key (2001)::Dark Fantasy
"""
RATINGS = """1::1::5::extra
5::1::4
6::1::4
2::1::4
2::1::5
10::1::5
4::1::3
99::1::5
1::2::5
1::3::4
6::3::5
5::4::3
6::5::3
7::6::1
7::6::2
2::7::5
"""

TOP = ["Blue Hour (1996)\t5.0", "Cold Harbor, The (1997)\t4.5",
       "Amber Road (1995)\t4.333333333333333", "Dust: A Story (1998)\t3.0",
       'Echo "One" (1999)\t3.0']
TOP_TRUNCATED = ["Blue Hour (1996)\t5", "Amber Road (1995)\t4", "Cold Harbor, The (1997)\t4",
                 "Dust: A Story (1998)\t3", 'Echo "One" (1999)\t3']


def write(folder, name, text):
    path = Path(folder) / name
    path.write_text(text)
    return str(path)


def read_lines(folder):
    parts = sorted(Path(folder).glob("part-*"))
    return [line for p in parts for line in p.read_text().splitlines()]


@pytest.fixture
def files(scratch):
    return {"users": write(scratch, "users.dat", USERS),
            "movies": write(scratch, "movies.dat", MOVIES),
            "ratings": write(scratch, "ratings.dat", RATINGS),
            "dir": scratch}


def out(files, name):
    return str(Path(files["dir"]) / name)


def test_young_male_users(spark, files):
    text_jobs.young_male_users_job(spark, files["users"], out(files, "q1"))
    assert sorted(read_lines(out(files, "q1"))) == ["2", "3"]


def test_users_by_gender_age(spark, files):
    text_jobs.users_by_gender_age_job(spark, files["users"], out(files, "q2"))
    assert read_lines(out(files, "q2")) == [
        "F\t1\t1", "F\t18\t2", "M\t18\t1", "M\t7\t1", "M\t8\t1", "f\t25\t1", "m\t1\t1"]


def test_movies_by_genre(spark, files):
    text_jobs.movies_by_genre_job(spark, files["movies"], out(files, "q3"), "fantasy")
    assert sorted(read_lines(out(files, "q3"))) == [
        "Amber Road (1995)", "Dust: A Story (1998)", "Glass Key (2001)"]


def test_movie_fans(spark, files):
    text_jobs.movie_fans_job(spark, files["users"], files["ratings"], out(files, "q4"), "1")
    assert read_lines(out(files, "q4")) == ["1\tF 1", "10\tM 18", "2\tM 7", "5\tf 25", "6\tF 18"]


def test_top_movies(spark, files):
    stage = out(files, "stage")
    text_jobs.top_movies_job(spark, files["users"], files["ratings"], files["movies"],
                             out(files, "q5"), stage_path=stage)
    assert read_lines(out(files, "q5")) == TOP
    staged = sorted(read_lines(stage))
    assert "1\t::5" in staged and len(staged) == 10


def test_top_movies_truncated(spark, files):
    text_jobs.top_movies_truncated_job(spark, files["users"], files["ratings"], files["movies"],
                                       out(files, "q6"))
    assert read_lines(out(files, "q6")) == TOP_TRUNCATED


def frames(spark, files, users=USERS, movies=MOVIES, ratings=RATINGS):
    d = files["dir"]
    return (scan_users(spark, write(d, "u2.dat", users)),
            scan_ratings(spark, write(d, "r2.dat", ratings)),
            scan_movies(spark, write(d, "m2.dat", movies)))


def lines_of(df):
    return [f"{r[0]}\t{r[1]}" for r in df.collect()]


def test_reversed_and_repartitioned_inputs_change_nothing(spark, files):
    u, r, m = frames(spark, files)
    result = core.top_movies(u.repartition(5), r.orderBy(F.desc("user_id")).repartition(7),
                             m.repartition(3))
    assert lines_of(result) == TOP


def test_rating_of_unknown_movie_is_dropped(spark, files):
    u, r, m = frames(spark, files, ratings=RATINGS + "1::404::5\n")
    assert lines_of(core.top_movies(u, r, m)) == TOP


def test_shared_titles_stay_apart_unless_collapsed(spark, files):
    u, r, m = frames(spark, files, movies=MOVIES + "10::Blue Hour (1996)::Drama\n",
                     ratings=RATINGS + "1::10::4\n")
    assert lines_of(core.top_movies(u, r, m)) == [
        "Blue Hour (1996)\t5.0", "Cold Harbor, The (1997)\t4.5",
        "Amber Road (1995)\t4.333333333333333", "Blue Hour (1996)\t4.0",
        "Dust: A Story (1998)\t3.0"]
    collapsed = lines_of(core.top_movies(u, r, m, collapse_titles=True))
    assert collapsed[0] == "Blue Hour (1996)\t5.0"
    assert sum(line.startswith("Blue Hour") for line in collapsed) == 1
    truncated = lines_of(core.top_movies_truncated(u, r, m, collapse_titles=True))
    assert truncated[0] == "Blue Hour (1996)\t5"
    assert sum(line.startswith("Blue Hour") for line in truncated) == 1


def test_titles_with_hash_stay_whole(spark, files):
    u, r, m = frames(spark, files, movies=MOVIES.replace("Blue Hour (1996)", "Blue #2 (1996)"))
    assert lines_of(core.top_movies(u, r, m))[0] == "Blue #2 (1996)\t5.0"


def test_k_limits_and_ties(spark, files):
    u, r, m = frames(spark, files)
    assert lines_of(core.top_movies(u, r, m, k=4))[-1] == "Dust: A Story (1998)\t3.0"
    assert lines_of(core.top_movies(u, r, m, k=2))[1].startswith("Cold Harbor")
    assert lines_of(core.top_movies_truncated(u, r, m, k=2))[1].startswith("Amber Road")


def test_repeated_user_rows(spark, files):
    u, r, m = frames(spark, files, users=USERS + "1::F::1\n")
    assert lines_of(core.top_movies(u, r, m)) == TOP
    fans = [row.user_id for row in core.movie_fans(u, r, "1").collect()]
    assert fans.count("1") == 2


def test_padded_age_counts_as_its_number_but_groups_apart(spark, files):
    u, r, m = frames(spark, files, users=USERS + "11::M::07\n")
    assert "11" in [row.user_id for row in core.young_male_users(u).collect()]
    groups = {(row.gender, row.age) for row in core.users_by_gender_age(u).collect()}
    assert ("M", "07") in groups and ("M", "7") in groups


def test_genre_is_a_literal_substring(spark, files):
    u, r, m = frames(spark, files)
    assert sorted(row.title for row in core.movies_by_genre(m, "fi").collect()) == [
        "Cold Harbor, The (1997)", "Far Shore (2000)"]
    assert core.movies_by_genre(m, "%").count() == 0


def test_ids_are_text(spark, files):
    u, r, m = frames(spark, files, ratings=RATINGS + "01::2::1\n6:: 2 ::4\n")
    top = lines_of(core.top_movies(u, r, m))
    assert "Blue Hour (1996)\t4.5" in top


def test_empty_and_separator_lines_are_skipped(spark, files):
    extra = "\n::::\n"
    u, r, m = frames(spark, files, users=USERS + extra, movies=MOVIES + extra,
                     ratings=RATINGS + extra)
    assert lines_of(core.top_movies(u, r, m)) == TOP
    assert core.young_male_users(u).count() == 2


def test_malformed_values_fail_the_job(spark, files):
    u, r, m = frames(spark, files, ratings=RATINGS + "1::1::4.5\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        core.top_movies(u, r, m).collect()
    u, r, m = frames(spark, files, users=USERS + "12::M\n")
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        core.young_male_users(u).collect()


def test_repeated_movie_line_changes_nothing(spark, files):
    u, r, m = frames(spark, files, movies=MOVIES + "2::Blue Hour (1996)::Drama\n")
    assert lines_of(core.top_movies(u, r, m)) == TOP


def test_counts_and_truncated_means_are_64_bit(spark, files):
    u, r, m = frames(spark, files)
    assert dict(core.users_by_gender_age(u).dtypes)["user_count"] == "bigint"
    assert dict(core.top_movies_truncated(u, r, m).dtypes)["avg_rating"] == "bigint"


def test_existing_output_folder_fails(spark, files):
    target = out(files, "exists")
    Path(target).mkdir()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        text_jobs.young_male_users_job(spark, files["users"], target)


def test_text_job_matches_the_table_job(spark, scratch):
    from conftest import data_dir
    from reelframe.functions.text import concat_fields
    from reelframe.sources.tables import read_table
    folder = data_dir("sf0.001")
    users, ratings, movies = (read_table(spark, folder, t) for t in ("users", "ratings", "movies"))
    paths = {}
    for name, df, cols in (("users", users, ("user_id", "gender", "age")),
                           ("ratings", ratings, ("user_id", "movie_id", "rating")),
                           ("movies", movies, ("movie_id", "title", "genres"))):
        paths[name] = f"{scratch}/{name}"
        df.select(concat_fields("::", *cols).alias("value")).write.text(paths[name])
    text_jobs.top_movies_job(spark, paths["users"], paths["ratings"], paths["movies"],
                             f"{scratch}/out")
    expected = [f"{r.title}\t{r.avg_rating}" for r in core.top_movies(users, ratings, movies).collect()]
    assert read_lines(f"{scratch}/out") == expected
