"""Command line.

    python -m reelframe list
    python -m reelframe run JOB TABLES_DIR [--show N] [--output PARQUET_DIR]
    python -m reelframe text young_male_users USERS OUT [--gender M] [--max-age 7]
    python -m reelframe text users_by_gender_age USERS OUT
    python -m reelframe text movies_by_genre MOVIES OUT GENRE
    python -m reelframe text movie_fans USERS RATINGS OUT MOVIE_ID [--min-rating 4]
    python -m reelframe text top_movies USERS RATINGS MOVIES OUT [--gender F] [--k 5] [--stage DIR]
    python -m reelframe text top_movies_truncated USERS RATINGS MOVIES OUT [--gender F] [--k 5]

``run`` applies a job to a folder of parquet tables (users, movies, ratings,
feed_lines, user_updates); ``text`` runs one of the original jobs from
``::``-delimited files to a new output folder.  Under ``spark-submit`` the
cluster's settings apply; only UTC dates and ANSI number parsing are enforced.
"""

from __future__ import annotations

import argparse
import sys

from reelframe.catalog import JOBS
from reelframe.plans import text_jobs
from reelframe.session import cluster_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    text = sub.add_parser("text")
    text.add_argument("job")
    text.add_argument("paths", nargs="+")
    text.add_argument("--gender")
    text.add_argument("--max-age", type=int, default=7)
    text.add_argument("--min-rating", type=int, default=4)
    text.add_argument("--k", type=int, default=5)
    text.add_argument("--stage")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = cluster_session()
    if args.command == "run":
        df = JOBS[args.job].run(spark, args.tables_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0

    p = args.paths
    if args.job == "young_male_users":
        text_jobs.young_male_users_job(spark, p[0], p[1], args.gender or "M", args.max_age)
    elif args.job == "users_by_gender_age":
        text_jobs.users_by_gender_age_job(spark, p[0], p[1])
    elif args.job == "movies_by_genre":
        text_jobs.movies_by_genre_job(spark, p[0], p[1], p[2])
    elif args.job == "movie_fans":
        text_jobs.movie_fans_job(spark, p[0], p[1], p[2], p[3], args.min_rating)
    elif args.job == "top_movies":
        text_jobs.top_movies_job(spark, p[0], p[1], p[2], p[3], args.gender or "F", args.k,
                                 args.stage)
    elif args.job == "top_movies_truncated":
        text_jobs.top_movies_truncated_job(spark, p[0], p[1], p[2], p[3], args.gender or "F",
                                           args.k)
    else:
        parser.error(f"unknown text job {args.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
