"""Graph analyses of who likes what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import trim_text
from reelframe.operators.graph import co_liking_pagerank, connected_components
from reelframe.sources.tables import read_table

# Node names put users before movies in byte order, so a component's least
# node is always a user (every component has one).
USER_NODE, MOVIE_NODE = "0", "1"


def liked_edges(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Distinct (exact user_id, trimmed movie_id) with a rating >= ``min_rating``."""
    return (ratings.where(F.col("rating") >= F.lit(min_rating))
            .select("user_id", trim_text("movie_id").alias("movie_id")).distinct())


def user_movie_components(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Connected components of the user-movie graph of favourable ratings:
    per user, the least user id of its component and the component's users."""
    likes = liked_edges(ratings, min_rating)
    edges = likes.select(F.concat(F.lit(USER_NODE), "user_id").alias("src"),
                         F.concat(F.lit(MOVIE_NODE), "movie_id").alias("dst"))
    labels = connected_components(edges)
    users = (labels.where(F.col("node").startswith(USER_NODE))
             .select(F.expr("substring(node, 2)").alias("user_id"),
                     F.expr("substring(component, 2)").alias("component")))
    sizes = users.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return users.join(sizes, "component").select("user_id", "component", "component_size")


def movie_pagerank(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """PageRank of movies linked by users who liked both (weight = shared users)."""
    return co_liking_pagerank(liked_edges(ratings, min_rating))


def run_user_movie_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_movie_components(read_table(spark, tables_dir, "ratings"))


def run_movie_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_pagerank(read_table(spark, tables_dir, "ratings"))
