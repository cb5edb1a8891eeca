"""How the word use of sources differs, within each language.

Every source's term counts are the leaves of a segment tree over the term ids.
Trees are hash-consed: equal subtrees, such as the long runs of terms that a
source never uses, are one node.  Two sources are compared by walking both trees
from the root at once, level by level; a pair of nodes met in many places goes on
as one pair with a number of places, so its terms are priced once.

The ids of a language are cut into ranges, one subtree each, which separate tasks
compare for all its sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.words import Words, class_table, text_chunks
from riskforge.session import run_dir

# Words are runs of ASCII letters and of any character beyond ASCII.
LETTERS = class_table(bytes(b for b in range(128) if not chr(b).isalpha()))
# Shares are counted in parts of this.
UNIT = 1_000_000_000
# A range holds about so many terms times sources (4 bytes each).
CELLS = 1 << 20
# Terms are counted in this many bytes of text at a time; working memory is about 30 times as much.
COUNTED_BYTES = (1 << 21) - 1
# Leaf of the places behind the last term.
NO_TERM = -1


def _count_terms(batches):
    """Rows (lang, source, term, n, docs) for the texts of each batch; a group's row without a term is its sign of life."""
    for batch in batches:
        groups = [pc.fill_null(batch.column(i).cast(pa.string()), "") for i in (0, 1)]
        pairs = pa.table(groups, names=["lang", "source"]).append_column("row", pa.array(np.arange(batch.num_rows)))
        firsts = pairs.group_by(["lang", "source"]).aggregate([("row", "min")])
        number = pairs.join(firsts, ["lang", "source"]).sort_by("row")["row_min"].to_numpy()
        none = pa.nulls(len(firsts), pa.int64())
        yield pa.RecordBatch.from_arrays([*(firsts[c].combine_chunks() for c in ("lang", "source")), none.cast(pa.string()), none, none], names=["lang", "source", "term", "n", "docs"])
        for row, end, data, starts in text_chunks(batch.column(2), COUNTED_BYTES):
            words = Words(data, starts, LETTERS)
            if len(words.hashes) == 0:
                continue
            texts = words.text_ids()
            order = np.lexsort((texts, words.hashes, number[row:end][texts]))
            keys = np.stack([number[row:end][texts].astype(np.uint64), words.hashes])[:, order]
            new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
            text = texts[order]
            new_text = new | np.append(True, text[1:] != text[:-1])
            first = np.flatnonzero(new)
            docs = np.add.reduceat(new_text.astype(np.int64), first)
            at = order[first]
            # The bytes of each distinct word, one after another.
            sizes = words.ends[at] - words.starts[at]
            begins = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
            spelt = words.data[np.repeat(words.starts[at] - begins[:-1], sizes) + np.arange(begins[-1])]
            terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(begins), pa.py_buffer(spelt)).cast(pa.string())
            own = pa.array(keys[0][first].astype(np.int64))
            yield pa.RecordBatch.from_arrays([*(g.take(own) for g in groups), terms, pa.array(np.diff(np.append(first, len(order)))), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])


def count_terms(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (texts with it), and a row without a term for each group."""
    texts = df.select(*[df[c].cast("string").alias(n) for n, c in (("lang", lang), ("source", source), ("text", text))])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total) for each count, with UNIT taken in three steps so that 64 bits are enough."""
    rest, share = counts + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        share = share * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return share + 1


class SegmentTrees:
    """One hash-consed segment tree for each row of ``leaves``, whose width is a power of two.

    ``levels`` go from the leaves to the roots: (left, right) children of each
    distinct node, by its number on that level.  ``values`` are those of the
    distinct leaves and ``roots`` the node of each row.
    """

    def __init__(self, leaves: np.ndarray):
        self.values, nodes = np.unique(leaves, return_inverse=True)
        nodes = nodes.reshape(leaves.shape)
        self.levels = []
        while nodes.shape[1] > 1:
            pairs = nodes[:, ::2] * (nodes.max() + 1) + nodes[:, 1::2]
            known, above = np.unique(pairs, return_inverse=True)
            self.levels.append(np.stack(np.divmod(known, nodes.max() + 1)))
            nodes = above.reshape(pairs.shape)
        self.roots = nodes[:, 0]

    def matched_leaves(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (other, its leaf value, ``one``'s leaf value) at the same place, and the number of places."""
        other, times = np.arange(len(others)), np.ones(len(others), np.int64)
        a, b = np.full(len(others), self.roots[one]), self.roots[others]
        for left_right in self.levels[::-1]:
            a, b = left_right[:, a].ravel(), left_right[:, b].ravel()
            size = int(max(a.max(), b.max())) + 1
            met, first, place = np.unique((np.tile(other, 2) * size + a) * size + b, return_index=True, return_inverse=True)
            times = np.bincount(place, np.tile(times, 2), len(met)).astype(np.int64)
            other, a, b = np.tile(other, 2)[first], a[first], b[first]
        return other, self.values[b], self.values[a], times


def _compare_range(rows: pa.Table) -> pa.Table:
    """For all pairs of a language's sources, the sum of their terms' prices within one range of ids.

    Rows without a term name the sources and have their total in ``total``.
    """
    heads = rows.filter(pc.is_null(rows["term"])).sort_by("source")
    sources, totals = heads["source"].combine_chunks(), heads["total"].to_numpy()
    rows = rows.filter(pc.is_valid(rows["term"]))
    # Common terms first: those that few sources use stand together.
    ids = rows.select(["all", "term"]).group_by(["all", "term"]).aggregate([]).sort_by([("all", "descending"), ("term", "ascending")])
    width = 1 << max(0, len(ids) - 1).bit_length()
    leaves = np.zeros((len(sources), width), np.int64)
    leaves[:, len(ids) :] = NO_TERM
    column = pc.index_in(rows["term"], ids["term"].combine_chunks()).to_numpy()
    leaves[pc.index_in(rows["source"], sources).to_numpy(), column] = rows["n"].to_numpy()
    trees, out = SegmentTrees(leaves), []
    del leaves
    for one in range(len(sources)):
        others = np.delete(np.arange(len(sources)), one)
        value = np.zeros(len(sources), np.int64)
        if len(others) and len(ids):
            other, theirs, own, times = trees.matched_leaves(one, others)
            real = own != NO_TERM
            other, theirs, own, times = others[other[real]], theirs[real], own[real], times[real]
            p, q = shares(own, totals[one]), shares(theirs, totals[other])
            np.add.at(value, other, (p - q) * (p - q) // q * times)
        named = {"source": pa.array([sources[one].as_py()] * len(others), pa.string()), "item": sources.take(pa.array(others, pa.int64()))}
        out.append(pa.table({"lang": pa.array([heads["lang"][0].as_py()] * len(others), pa.string()), **named, "value": value[others]}))
    return pa.concat_tables(out)


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * (coalesce({n}, 0) + 1)) div {total}")


def audit(df: DataFrame, least_docs: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How far each source is from every other one of its language, and the terms that set it apart.

    A language keeps the terms found in ``least_docs`` of its texts.  A term's
    share p in a group is 1 + floor(10**9 * (count + 1) / (all counts + kept
    terms)); against a share q its price is floor((p - q)**2 / q).  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language, with the summed price of all kept terms;
    * part ``term``: the ``top_terms`` dearest terms that the source uses more than the language does.

    A-Z count as a-z.  Null languages, sources and texts count as empty text.
    Repeated rows count each.  Ties rank by item.  Other columns are left out; an
    empty table gives an empty result.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "divergence")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = store(count_terms(df, lang, source, text), "counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs"))
    kept = store(kept.where(F.col("docs") >= least_docs).drop("docs"), "kept")
    used = store(counts.where("term is not null").drop("docs").join(kept, ["lang", "term"]), "used")

    # One row a group: all its counts, the language's terms and counts.
    groups = counts.where("term is null").select("lang", "source").join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    languages = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_n")), "lang", "left")
    groups = groups.join(languages.na.fill(0), "lang").na.fill(0, ["n"])
    groups = groups.withColumn("ranges", F.ceil(F.greatest(F.lit(1), F.col("terms") * F.col("sources")) / CELLS).cast("int"))
    groups = store(groups.withColumn("total", F.col("n") + F.col("terms")), "groups")

    ranges = groups.groupBy("lang").agg(F.max("ranges").alias("ranges"))
    placed = used.join(ranges, "lang").withColumn("range", F.pmod(F.xxhash64("term"), F.col("ranges")).cast("int"))
    heads = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0), F.col("ranges") - 1)).alias("range"))
    rows = placed.select("lang", "source", "term", "n", "all", "range").unionByName(heads, allowMissingColumns=True)
    compared = rows.groupBy("lang", "range").applyInArrow(_compare_range, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = _share("n", "total"), _share("all", "(lang_n + terms)")
    terms = used.join(groups.select("lang", "source", "total", "lang_n", "terms"), ["lang", "source"])
    terms = terms.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank")).where(F.col("rank") <= top_terms)
    return pairs.union(terms)
