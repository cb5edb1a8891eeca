"""Mix sources to target weights through a tree such as domain, language, source.

A node's token budget goes to its children by weight.  A child that has too few
tokens takes what it has, and the rest goes to its siblings by weight; only what
a whole family can't use is left for the relatives above it.  A leaf fills its
budget from seeded epochs: whole passes over its documents, then the first ones
of one more shuffled pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.session import run_dir

# A shuffled pass is cut into this many slices; only the slice in which a budget ends is sorted.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text parted by white space; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"^\s+", "")
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(F.rtrim(trimmed), r"\s+"))).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    named = [F.lit(x) for pair in weights.items() for x in pair]
    return F.coalesce(F.create_map(*named)[F.col(level)], F.lit(1.0)) if named else F.lit(1.0)


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """Share ``total`` among ``leaves`` (the levels and ``capacity``): adds ``budget``, never above capacity."""
    given = leaves.groupBy().agg(F.lit(float(total)).alias("budget")).withColumn("_root", F.lit(0))
    parents = ["_root"]
    leaves = leaves.withColumn("_root", F.lit(0))
    for level in levels:
        nodes = leaves.groupBy(*parents, level).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level, {}))).join(given, parents)
        # Children in the order in which they run out as the common rate rises.
        runs_out = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
        order = Window.partitionBy(*parents).orderBy(runs_out, level)
        family = Window.partitionBy(*parents)
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (before + runs_out * left <= F.col("budget")))
        used = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0))
        others = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
        rate = F.when(others > 0, (F.col("budget") - used) / others).otherwise(0.0)
        nodes = nodes.withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(rate * F.col("weight")))
        parents = [*parents, level]
        given = nodes.select(*parents, F.least("share", "capacity").alias("budget"))
    return given.drop("_root")


def mix_sources(df: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0, max_epochs: int = 4, seed: int = 17, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``df`` in the wanted mixture, with ``n_tokens`` and ``epoch`` (from 1).

    ``levels`` names the tree's levels from the top and gives each row's place in
    them; ``weights`` has the weights of names within a level, 1 where it has
    none.  ``share`` is the budget as a part of all words of ``df``.  No row is
    taken more than ``max_epochs`` times.  Budgets are never exceeded: a leaf
    falls short by less than the next document.

    A null place counts as the name ``(none)``.  Texts without words (null ones
    too) cost nothing and come with their neighbours; a leaf without any words is
    left out.  Repeated rows count each.  Columns named ``n_tokens`` or ``epoch``
    are replaced; all others stay.  An empty table gives an empty result.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "mixture")
    names = [f"_level{i}" for i in range(len(levels))]
    placed = df.drop("n_tokens", "epoch").withColumns({n: F.coalesce(c.cast("string"), F.lit("(none)")) for n, c in zip(names, levels.values())})
    placed = placed.withColumn("n_tokens", word_count(text)).withColumn("_row", F.xxhash64(doc_id, text))

    leaves = placed.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    leaves.write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves").withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    by_level = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    plan = leaves.join(budgets(leaves, names, by_level, share * total), names)
    plan = plan.withColumn("_whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    plan = plan.withColumn("_rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("_whole") * F.col("tokens"))).select(*names, "_whole", "_rest")
    plan.write.parquet(f"{folder}/plan")
    # One row a leaf: Spark knows the size of the stored plan and sends it to the rows where it is small.
    plan = spark.read.parquet(f"{folder}/plan")

    turn = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("_row"))
    ordered = placed.join(plan, names).withColumn("_turn", turn).withColumn("_slice", F.pmod("_turn", F.lit(SLICES)).cast("int"))
    slices = ordered.groupBy(*names, "_slice", "_rest").agg(F.sum("n_tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_slice"))
    ends = slices.withColumn("upto", upto).where("upto > _rest")
    ends = ends.groupBy(*names).agg(F.min(F.struct("_slice", (F.col("_rest") - F.col("upto") + F.col("tokens")).alias("left"))).alias("end"))
    ends.select(*names, F.col("end._slice").alias("_end"), F.col("end.left").alias("_left")).write.parquet(f"{folder}/ends")
    # Every pass that isn't whole ends in one slice of its leaf.
    ordered = ordered.join(spark.read.parquet(f"{folder}/ends"), names, "left")

    certain = ordered.withColumn("_times", F.col("_whole") + F.when(F.col("_slice") < F.col("_end"), 1).otherwise(0))
    sure = certain.where("_slice <> _end or _end is null")
    running = F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("_turn", "_row").rowsBetween(Window.unboundedPreceding, 0))
    last = certain.where("_slice = _end").withColumn("_times", F.col("_whole") + F.when(running <= F.col("_left"), 1).otherwise(0))
    taken = sure.unionByName(last).where("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return taken.select(*[c for c in df.columns if c not in ("n_tokens", "epoch")], "n_tokens", "epoch")
