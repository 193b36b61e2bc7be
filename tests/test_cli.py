"""The command line runs jobs by name and the original text jobs."""

from pathlib import Path

from conftest import data_dir
from reelframe.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_movies" in names and "stream_apply_user_updates" in names


def test_run_writes_parquet(spark, scratch):
    out = f"{scratch}/top"
    assert main(["run", "top_movies", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_text_job(spark, scratch):
    # Made-up movie records.
    movies = Path(scratch) / "movies.dat"
    movies.write_text("1::Amber Road (1995)::Animation|Fantasy\n2::Blue Hour (1996)::Drama\n")
    out = f"{scratch}/q3"
    assert main(["text", "movies_by_genre", str(movies), out, "fantasy"]) == 0
    lines = [line for p in sorted(Path(out).glob("part-*")) for line in p.read_text().splitlines()]
    assert lines == ["Amber Road (1995)"]
