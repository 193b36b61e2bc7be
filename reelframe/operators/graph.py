"""Iterative graph algorithms on edge DataFrames.

Both algorithms run a short driver loop of DataFrame rounds.  The loop only
reads one scalar per round (a convergence measure); the graph itself never
leaves the executors.  Each round refers to the previous round's result more
than once, so the result of every round is written with ``checkpoint()`` to
the shared checkpoint folder: that cuts the lineage, so neither the plan nor
a recomputation after a lost executor grows with the number of rounds.  So is
the side with one row per node before it meets the edges, since Spark can split
the edges of a hot node only if no aggregate stands between shuffle and join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest
    neighbour (itself included)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")).checkpoint()
    return (both.join(least, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    joined = down.join(least, "src")
    out = (joined.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
           .unionByName(least.select("src", F.col("m").alias("dst"))))
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of an undirected graph with the least node of its
    component (alternating large-star / small-star rounds, which converge in
    a logarithmic number of rounds).

    ``edges`` has string columns ``src`` and ``dst``.  Returns (node, component).
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
         .distinct())
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    e = e.checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    labels = e.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    # a component's least node is the centre of its star and has no edge of its own
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when the edges form stars around their least nodes -- no centre
    has an edge of its own and no node points at two centres -- i.e. the
    rounds have reached their fixed point."""
    centres = edges.select(F.col("dst").alias("src")).distinct()
    if not edges.join(centres, "src", "left_semi").isEmpty():
        return False
    return edges.groupBy("src").count().where(F.col("count") > 1).isEmpty()


def co_liking_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                       max_rounds: int = 200) -> DataFrame:
    """PageRank over the movie graph implied by (user_id, movie_id) edges,
    where w(a, b) (a != b) is the number of users linked to both.

    The movie-movie graph is never built.  With A the user-by-movie 0/1
    matrix, the weights are A'A minus its diagonal, so one propagation step is
    ``z = A'(A x) - d * x`` for ``x = rank / outweight``, with d(b) the users
    of b and outweight(a) the sum over a's users u of (|movies of u| - 1).
    Each round is two edge-list joins with partial aggregates; the cost is
    linear in the number of edges, however many pairs the users imply.
    Iterates until the largest change of a rank is below ``tol`` times that
    rank; since each round shrinks the error by at least ``damping``, the
    remaining relative error is below tol * damping / (1 - damping) (about
    6e-6 for the defaults).  Returns (movie_id, pagerank), summing to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select("user_id", "movie_id").distinct()
    per_user = e.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    e = e.join(per_user.where(F.col("deg") >= 2), "user_id").checkpoint()
    node_stats = (e.groupBy("movie_id")
                  .agg(F.sum(F.col("deg") - 1).alias("out_w"), F.count(F.lit(1)).alias("d")))
    node_stats = node_stats.checkpoint()
    n = node_stats.count()
    if n == 0:
        return node_stats.select("movie_id", F.lit(0.0).alias("pagerank"))
    links = e.select("user_id", "movie_id")
    rank = node_stats.select("movie_id", "out_w", "d", F.lit(1.0 / n).alias("pagerank"))
    for _ in range(max_rounds):
        x = rank.withColumn("x", F.col("pagerank") / F.col("out_w"))
        y = links.join(x.select("movie_id", "x"), "movie_id").groupBy("user_id").agg(F.sum("x").alias("y")).checkpoint()
        z = links.join(y, "user_id").groupBy("movie_id").agg(F.sum("y").alias("z"))
        new = (x.join(z, "movie_id")
               .select("movie_id", "out_w", "d",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.col("z") - F.col("d") * F.col("x"))).alias("pagerank"),
                       F.col("pagerank").alias("_old"))
               .checkpoint())
        delta = new.agg(F.max(F.abs(F.col("pagerank") - F.col("_old")) / F.col("_old"))).first()[0]
        rank = new.drop("_old")
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return rank.select("movie_id", "pagerank")
