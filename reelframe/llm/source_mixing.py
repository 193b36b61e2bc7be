"""Mixing the sources of a corpus to target weights.

A source's weight is its share of all words raised to an exponent (the inverse
of a sampling temperature) and normalised.  The exponent is found by bisection:
the flattest mix in which no source repeats more often than allowed, or the one
with a wanted entropy.  The mix is then realised exactly: each source's
documents fall into pseudo-random blocks, each pass over the source takes its
blocks in another order, and the last pass ends where the source's word budget
is spent.  Only sums per source and per block are ever ordered, never the
documents of a source.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.texts import broadcast_if_small, own_prefix
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

DOCS_PER_BLOCK = 4096
MOST_PASSES = 2.0
STEEPEST = 64.0  # largest exponent; small shares vanish beyond


def count_words(text: Column) -> Column:
    """White-space separated words, at least one: no document is free."""
    words = F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+"))
    return F.greatest(F.coalesce(words, F.lit(0)), F.lit(1)).cast("long")


def find_exponent(shares: DataFrame, most_passes: float, entropy: float | None = None) -> float:
    """Bisect the exponent between 0 (equal weights) and 1 (natural weights),
    or more for an entropy below the natural one.

    ``shares`` has the column share.  A smaller exponent flattens the mix: its
    entropy rises, and so does the repetition of small sources against large
    ones.  Returned is the smallest exponent that stays within ``entropy`` (in
    bits), if given, or else within ``most_passes``.  Every step is one
    aggregate over the shares.
    """
    def too_flat(exponent: float) -> bool:
        weight = F.pow("share", F.lit(exponent))
        total, information, most, least = shares.agg(
            F.sum(weight), F.sum(weight * F.log2(weight)),
            F.max(weight / F.col("share")), F.min(weight / F.col("share"))).first()
        if entropy is None:
            return most / least > most_passes
        return log2(total) - information / total > entropy

    low, high = 0.0, 1.0
    while entropy is not None and too_flat(high):
        low, high = high, 2 * high
        if high > STEEPEST:
            raise ValueError(f"no mix of these sources has an entropy of {entropy} bits")
    for _ in range(16):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def plan_passes(blocks: DataFrame, most_passes: float, entropy: float | None,
                budget_words: int | None) -> DataFrame:
    """Per source (source, size) how many passes the mix takes over it."""
    sources = blocks.groupBy("source").agg(F.sum("words").alias("size"))
    total = sources.agg(F.sum("size")).first()[0] or 0
    shares = sources.withColumn("share", F.col("size") / F.lit(float(total or 1))).checkpoint()
    exponent = find_exponent(shares, most_passes, entropy) if total else 1.0
    scaled = F.pow("share", F.lit(exponent - 1))
    if budget_words is None:  # the least budget that reads every source wholly
        scale = 1 / (shares.agg(F.min(scaled)).first()[0] or 1)
    else:
        weights = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1
        scale = budget_words / (total or 1) / weights
    return shares.select("source", "size", F.round(scaled * F.lit(scale), 9).alias("passes"))


def plan_blocks(sizes: DataFrame, blocks: DataFrame, passes: DataFrame, seed: int) -> DataFrame:
    """Which blocks each pass over a source takes: source, block, pass,
    position (0 to 1, where the block starts in the whole mix), width (the part
    of the mix it covers) and last_key, up to which a block that the budget cuts
    is taken (null: all of it)."""
    per_pass = (blocks.join(passes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int")))))
    budget = F.least(F.col("passes") - F.col("pass") + 1, F.lit(1.0)) * F.col("size")
    order = (Window.partitionBy("source", "pass").orderBy("turn", "block")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (per_pass.withColumn("turn", F.xxhash64(F.lit(seed), "pass", "block"))
              .withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
              .withColumn("left", budget - F.col("before")).filter("left > 0")
              .withColumn("position", (F.col("pass") - 1 + F.col("before") / F.col("size")) / F.col("passes"))
              .withColumn("width", F.least("words", "left") / F.col("size") / F.col("passes"))
              .select("source", "block", "pass", "position", "width", "left", "words").checkpoint())
    # At most one block per source is cut: its documents are taken by key until the budget is spent.
    cut = placed.filter("words > left").select(
        F.col("source").alias("of"), F.col("block").alias("in_block"), F.col("pass").alias("in_pass"), "left")
    running = Window.partitionBy("of", "in_block", "in_pass").orderBy("key")
    last = (sizes.join(broadcast_if_small(cut), F.col("source").eqNullSafe(F.col("of"))
                       & (F.col("block") == F.col("in_block")))
            .withColumn("spent", F.sum("words").over(running))
            .groupBy("of", "in_block", "in_pass")
            .agg(F.max(F.when(F.col("spent") <= F.col("left"), F.col("key"))).alias("last_key")))
    joined = placed.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block"))
                         & (F.col("pass") == F.col("in_pass")), "left")
    return (joined.filter("words <= left or last_key is not null")
            .select("source", "block", "pass", "position", "width", "last_key"))


def mix_sources(docs: DataFrame, most_passes: float = MOST_PASSES, entropy: float | None = None,
                budget_words: int | None = None, seed: int = 1) -> DataFrame:
    """Repeat (and, under a budget, select) documents so that sources have
    their target weights.

    ``docs`` needs doc_id, text and source; a null source is a source of its
    own.  Without ``budget_words`` every document is read at least once and
    none more than ceil(``most_passes``) times.  Rows that repeat both id and
    text are taken alike.

    Returns the columns of ``docs``, one row per reading of a document, with
    mix_pass (from 1) and mix_position (0 to 1).  In the order of the latter
    every stretch of the mix has the target weights.
    """
    checkpoint_root(docs.sparkSession)
    own = own_prefix(docs)
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sizes = docs.select("source", key.alias("key"), count_words(F.col("text")).alias("words")).checkpoint()
    n_blocks = F.lit(max(1, ceil(sizes.count() / DOCS_PER_BLOCK)))
    sizes = sizes.withColumn("block", F.pmod("key", n_blocks))
    blocks = sizes.groupBy("source", "block").agg(F.sum("words").alias("words")).checkpoint()
    passes = plan_passes(blocks, most_passes, entropy, budget_words)
    plan = plan_blocks(sizes, blocks, passes, seed).checkpoint().select(
        *[F.col(name).alias(f"{own}{name}") for name in ("source", "block", "pass", "position", "width", "last_key")])
    taken = docs.withColumn(f"{own}key", key).join(
        broadcast_if_small(plan), F.col("source").eqNullSafe(F.col(f"{own}source"))
        & (F.pmod(f"{own}key", n_blocks) == F.col(f"{own}block"))
        & (F.col(f"{own}last_key").isNull() | (F.col(f"{own}key") <= F.col(f"{own}last_key"))))
    # The documents of a block spread over its part of the mix, in another order on each pass.
    spread = F.pmod(F.xxhash64(f"{own}pass", f"{own}key"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (taken.withColumn("mix_pass", F.col(f"{own}pass"))
            .withColumn("mix_position", F.col(f"{own}position") + spread * F.col(f"{own}width"))
            .drop(f"{own}key", *plan.columns))


def run_mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: which are read, how often and where."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", count_words(F.col("text")).alias("n_words"),
                                    "mix_pass", "mix_position")
