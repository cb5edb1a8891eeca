"""Misspelt free-text titles brought together under their most common spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.text import normalize_title
from riskforge.operators.order_stats import totals_before
from riskforge.session import run_dir


def _without_one(title: Column) -> Column:
    """Hashes of the title and of everything that dropping one character leaves."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(title)), lambda i: F.xxhash64(F.concat(F.substring(title, F.lit(1), i - 1), F.substring(title, i + 1, F.length(title)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(title)), shorter))


def standard_titles(df: DataFrame, title: str, shortest: int = 5) -> DataFrame:
    """``title`` (normal form), ``loans`` (rows with it) and its ``standard_title``.

    Titles of at least ``shortest`` characters are similar when one inserted,
    deleted or replaced character turns one into the other.  Each points to its
    commonest similar title if that is commoner than itself (ties by character
    order); the standard title is where the pointers end.

    Two titles so close are equal after dropping one character from either or both.
    Only titles that share such a rest are compared, so each meets a few others
    and not all of them.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "standard_titles")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The Unicode step runs once for each distinct spelling.
    raw = df.groupBy(F.col(title).alias("raw")).agg(F.count("*").alias("n"))
    titles = raw.select(normalize_title(F.col("raw")).alias("title"), "n").where("title is not null").groupBy("title").agg(F.sum("n").alias("loans"))
    ranked = totals_before(titles.select(F.lit(0).alias("all"), "title", "loans", F.lit(1).alias("titles")), ["all"], [F.desc("loans"), F.col("title")], ["titles"])
    ranked = store(ranked.select("title", "loans", F.col("titles_before").alias("rank")), "ranked")

    rests = ranked.where(F.length("title") >= shortest).select("title", "rank", F.explode(_without_one(F.col("title"))).alias("rest"))
    near = rests.alias("x").join(rests.alias("y"), F.expr("x.rest = y.rest and x.rank > y.rank"))
    near = near.select("x.rank", F.col("y.rank").alias("better"), F.col("x.title").alias("a"), F.col("y.title").alias("b")).where(F.levenshtein("a", "b", 1) == 1)
    best = near.groupBy("rank").agg(F.min("better").alias("to"))
    pointers = store(ranked.select("rank").join(best, "rank", "left").select("rank", F.coalesce("to", "rank").alias("to")), "pointers-0")
    step, moving = 0, True
    while moving:
        # Each turn doubles how far a pointer reaches; ranks fall along the way, so it ends.
        beyond = pointers.select(F.col("rank").alias("to"), F.col("to").alias("end"))
        step += 1
        longer = store(pointers.join(beyond, "to").select("rank", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")), f"pointers-{step}")
        moving = not longer.where("moved").isEmpty()
        pointers = longer.drop("moved")
    ends = ranked.select(F.col("rank").alias("to"), F.col("title").alias("standard_title"))
    return ranked.join(pointers, "rank").join(ends, "to").select("title", "loans", "standard_title")
