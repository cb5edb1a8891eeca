"""Test passages in training texts: where they stand, and the texts without them.

Every run of ten words of a test item is a window.  The windows are a small table
that all tasks get; its key is a hash of a window's first words.  Each place of a
training text looks its own next words up, and a hit counts only when the whole
window stands there.  All of it runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.session import run_dir

# Words are runs of ASCII letters and digits and of any character beyond ASCII.
SEPARATOR = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# So many of a window's first words make its key.
KEY_WORDS = 5
# Up to this many windows (about 200 bytes each) are sent to all tasks; more are joined by a shuffle.
SENT_WINDOWS = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), f"[{SEPARATOR}]+"), "")


def _lower(text: Column) -> Column:
    """``text`` with A-Z as a-z and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def _key(words: Column, start: Column, n: Column) -> Column:
    """Hash of the ``n`` words from ``start`` on, of which KEY_WORDS count at most."""
    return F.xxhash64(*[F.when(n > k, F.lower(F.get(words, start + k))) for k in range(KEY_WORDS)])


def item_windows(benchmark: DataFrame, size: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``window`` (its words), ``n`` (their number), ``key_size``, ``key`` and the ids of the ``items`` with it.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select(benchmark[item_id].cast("string").alias("item"), _words(benchmark[text]).alias("words"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - size)))
    runs = items.where(F.size("words") > 0).select("item", starts.alias("start"), "words")
    runs = runs.select("item", F.slice("words", F.col("start") + 1, size).alias("words"))
    runs = runs.withColumn("n", F.size("words")).withColumn("key_size", F.least("n", F.lit(KEY_WORDS)))
    runs = runs.select("item", "n", "key_size", _lower(F.array_join("words", " ")).alias("window"), _key(F.col("words"), F.lit(0), F.col("key_size")).alias("key"))
    return runs.groupBy("window", "n", "key_size", "key").agg(F.collect_set("item").alias("items"))


def find_passages(df: DataFrame, benchmark: DataFrame, size: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each row of ``df``: doc_id, ``text_key``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the runs of words inside test windows (``first`` and ``last``,
    words from 0), ``n_hit`` the number of their words and ``items`` the sorted
    ids, as text, of the items whose windows occur.  ``text_key`` tells texts
    under one id apart.

    A-Z count as a-z.  Null and empty texts have no words.  Repeated rows give a
    row each; items that repeat an id count as one, and those without an id mark
    words but aren't named.  Other columns are left out.  With an empty table on
    either side nothing is hit.
    """
    folder = run_dir(df.sparkSession, "decontamination")
    item_windows(benchmark, size, item_id, item_text).write.parquet(f"{folder}/windows")
    windows = df.sparkSession.read.parquet(f"{folder}/windows")
    # At most KEY_WORDS sizes, and one where all items are long enough.
    sizes = windows.groupBy("key_size").agg(F.count("*").alias("n")).collect()
    if sum(r["n"] for r in sizes) <= SENT_WINDOWS:
        windows = F.broadcast(windows)
    sizes = sorted(r["key_size"] for r in sizes) or [KEY_WORDS]

    texts = df.select(df[doc_id].alias("doc_id"), F.xxhash64(df[text]).alias("text_key"), _words(df[text]).alias("words"))
    # Place -1 stands for the text itself, so that texts without a hit stay.
    places = F.explode(F.sequence(F.lit(-1), F.size("words") * len(sizes) - 1, F.lit(1)))
    places = texts.select("doc_id", "text_key", "words", F.size("words").alias("n_words"), places.alias("place"))
    start = F.expr(f"place div {len(sizes)}").cast("int") if len(sizes) > 1 else F.col("place")
    n = F.get(F.array(*map(F.lit, sizes)), F.pmod("place", F.lit(len(sizes)))) if len(sizes) > 1 else F.lit(sizes[0])
    own = F.col("place") < 0
    places = places.withColumn("start", start).withColumn("key", F.when(own, F.col("text_key")).otherwise(_key(F.col("words"), start, n)))
    there = _lower(F.array_join(F.slice("words", F.col("start") + 1, F.col("n")), " ")) == F.col("window")
    met = places.join(windows, "key", "left").where(own | (F.col("window").isNotNull() & there))

    hit = F.when(~own, F.struct("start", (F.col("start") + F.col("n") - 1).alias("last")))
    found = met.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum(own.cast("int")).cast("int").alias("copies"),
        F.collect_set(hit).alias("hits"),
        F.collect_set(F.when(~own, F.col("items"))).alias("items"),
    )
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["last"])))))
    found = found.withColumn("covered", covered)
    edges = lambda step: F.filter("covered", lambda word, i: ~F.coalesce(F.get("covered", i + step) == word + step, F.lit(False)))
    spans = F.zip_with(edges(-1), edges(1), lambda first, last: F.named_struct(F.lit("first"), first, F.lit("last"), last))
    return found.select(
        "doc_id",
        "text_key",
        "n_words",
        F.size("covered").cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy")


def remove_passages(df: DataFrame, benchmark: DataFrame, size: int = 10, whole_documents: bool = False, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``df`` without the words inside test windows, or without the documents that hold any.

    A removed word takes the separators after it along; all else keeps its
    spelling.  Only texts with a hit change.  All columns stay.
    """
    hits = find_passages(df, benchmark, size, doc_id, text, item_id, item_text).where("n_hit > 0")
    hits = hits.select(F.struct("doc_id", "text_key", "spans").alias("_hit")).dropDuplicates()
    same = df[doc_id].eqNullSafe(F.col("_hit.doc_id")) & (F.xxhash64(df[text]) == F.col("_hit.text_key"))
    if whole_documents:
        return df.join(hits, same, "left_anti")
    pieces = F.regexp_extract_all(df[text], F.lit(f"[^{SEPARATOR}]+[{SEPARATOR}]*"), F.lit(0))
    lead = F.regexp_extract(df[text], f"^[{SEPARATOR}]*", 0)
    # What is kept stands between the end of a span and the start of the next.
    spans = F.col("_hit.spans")
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["last"] + 1))
    ends = F.concat(F.transform(spans, lambda s: s["first"]), F.array(F.size(pieces)))
    kept = F.zip_with(begins, ends, lambda a, b: F.array_join(F.slice(pieces, a + 1, b - a), ""))
    cleaned = F.when(F.col("_hit").isNull(), df[text]).otherwise(F.concat(lead, F.array_join(kept, "")))
    return df.join(hits, same, "left").select(*[cleaned.alias(c) if c == text else df[c] for c in df.columns])
