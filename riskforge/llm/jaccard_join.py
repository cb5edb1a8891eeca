"""Exact Jaccard join of documents on their word n-grams, as groups of linked documents.

All sets share one order of n-grams, rare ones first.  Two sets as similar as
asked for must then share something among the first few n-grams of both:

* small sets meet on fixed-size subsets (pairs) of these, which hardly ever
  collide by chance;
* large sets, whose subsets would be too many, meet on the inverted lists of
  single n-grams.

The boundary is where a set's subsets would outnumber what its lists make it
meet.  Along each list, every set meets the one before it in size and the smallest; it
is first compared with those that it meets most often, and in long lists with
two more at random.  That joins groups of near copies without comparing all
their pairs.  Then every pair that is still
in different groups and could be similar is compared too, so no link is lost.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.llm.components import connected_components
from riskforge.llm.words import NON_SPACE, Words, mix, shingle_sets, text_chunks
from riskforge.session import run_dir

# N-grams found this often among so many texts count as frequent; at most
# FREQUENT of them (8 bytes each) are sent to the workers, the commonest first.
# Which ones count only steers the cost: any common order finds the same links.
REPEATS = 3
COUNTED_ROWS = 4096
# Sets that each set is compared with first, and from what length on a list adds others.
PARTNERS = 2
LONG_LIST = 256
# Up to this many rows (about 50 bytes each) are sent to all tasks; more are joined by a shuffle.
SENT_ROWS = 1_000_000
FREQUENT = 1_000_000


def _sets(column: pa.Array, size: int):
    """(first row, end row, n-grams, offsets, keys) for runs of texts; a key names a set, 0 the empty one."""
    for row, end, data, starts in text_chunks(column):
        grams, offsets = shingle_sets(Words(data, starts, NON_SPACE), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
        keys = mix(sums[offsets[1:]] - sums[offsets[:-1]]) | np.uint64(1)
        yield row, end, grams, offsets, np.where(np.diff(offsets) > 0, keys, np.uint64(0)).view(np.int64)


def _first_seen(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    return np.array([k != 0 and k not in seen and not seen.add(k) for k in keys.tolist()], bool)


def _marks(grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each set, whether it has an odd number of n-grams of each remainder.

    The divisor is a power of two, at least twice the set's size, and a mark has a
    bit for each remainder.  Two marks of one length differ in no more bits than
    their sets differ in n-grams.
    """
    sizes = np.diff(offsets)
    longs = 1 << np.ceil(np.log2(np.maximum(1, sizes / 32))).astype(np.int64)
    begins = np.concatenate([np.zeros(1, np.int64), np.cumsum(longs)])
    bits = np.repeat((64 * longs - 1).astype(np.uint64), sizes)
    places = np.repeat(64 * begins[:-1], sizes) + (grams & bits).astype(np.int64)
    odd = np.bincount(places, minlength=64 * begins[-1]) & 1
    return pa.ListArray.from_arrays(begins.astype(np.int32), np.packbits(odd.astype(np.uint8)).view(np.int64))


def _short_marks(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks of 128 bits whatever a set's size, as two 64-bit columns."""
    places = np.repeat(128 * np.arange(len(offsets) - 1), np.diff(offsets)) + (grams & np.uint64(127)).astype(np.int64)
    odd = np.bincount(places, minlength=128 * (len(offsets) - 1)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 2)


def _unlike_bits(x: str, y: str) -> str:
    """In how many bits two marks differ, the longer one folded to the length of the other."""
    even = f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (s, n) -> s + n)"

    def folded(long: str, short: str) -> str:
        word = f"aggregate(sequence(i, size({long}) - 1, size({short})), {short}[i], (w, j) -> w ^ {long}[j])"
        return f"aggregate(sequence(0, size({short}) - 1), 0, (s, i) -> s + bit_count({word}))"

    return f"CASE WHEN size({x}) = size({y}) THEN {even} WHEN size({x}) > size({y}) THEN {folded(x, y)} ELSE {folded(y, x)} END"


def _scan(batches, size: int):
    """A row for each text (its set's key, size and mark), and for each n-gram that many neighbouring sets hold.

    A row with neither key nor id has the n-grams of up to COUNTED_ROWS texts in
    ``size``, and in ``n`` how often two of their sets share one.
    """
    names = ["id", "key", "size", "gram", "n", "mark"]
    for batch in (whole.slice(row, COUNTED_ROWS) for whole in batches for row in range(0, whole.num_rows, COUNTED_ROWS)):
        seen, parts = set(), [np.zeros(0, np.uint64)]
        for row, end, grams, offsets, keys in _sets(batch.column(1), size):
            parts.append(grams[np.repeat(_first_seen(keys, seen), np.diff(offsets))])
            none = pa.nulls(end - row, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(keys), pa.array(np.diff(offsets)), none, none, _marks(grams, offsets)], names=names)
        grams = np.concatenate(parts)
        del parts
        grams.sort()
        begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
        counts = np.diff(np.append(begins, len(grams)))
        often = counts >= REPEATS
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(grams[begins[often]].view(np.int64)), pa.array(counts[often]), pa.nulls(len(none), pa.list_(pa.int64()))], names=names)
        shared = int((counts * (counts - 1)).sum())
        last = [pa.array([v], pa.int64()) for v in (None, None, len(grams), None, shared)]
        yield pa.RecordBatch.from_arrays([*last, pa.nulls(1, pa.list_(pa.int64()))], names=names)


def subset_boundary(percent: int, met: float, largest: int = 64) -> int:
    """The largest set size for which pairs cost less than lists that hold ``met`` other sets on average."""
    boundary = 0
    for n in range(1, largest + 1):
        first = n - ceil(percent * n / 100) + 1
        if first * (first + 1) / 2 <= first * (1 + met):
            boundary = n
        else:
            break
    return boundary


def _signatures(grams: np.ndarray, offsets: np.ndarray, frequent: np.ndarray, percent: int, boundary: int):
    """(set, signature, place, most) of what each set can meet similar ones on.

    Similar sets also meet on the first n-gram that they share.  Where that is a
    frequent one they share no rare ones, so ``most``, what they can share at all,
    is the number of frequent ones.
    """
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.minimum(np.searchsorted(frequent, grams), max(0, len(frequent) - 1))
    common = frequent[at] == grams if len(frequent) else np.zeros(len(grams), bool)
    # Grams are in ascending order within each set: only the frequent ones move, to the end.
    order = np.lexsort((common, owner)) if common.any() else np.arange(len(grams))
    grams = grams[order]
    place = np.arange(len(grams)) - np.repeat(offsets[:-1], sizes)
    most = np.where(common[order], np.bincount(owner[common], minlength=len(sizes))[owner], sizes[owner])
    first = sizes + (-percent * sizes) // 100 + 1
    # Sets just under the boundary may be similar to some above it, so they join the lists too.
    listed = np.where(100 * sizes > percent * boundary, first, 0)[owner] > place
    out = [(owner[listed], grams[listed], place[listed], most[listed])]
    small = np.flatnonzero(((sizes <= boundary) & (sizes > 1))[owner] & (place <= first[owner]))
    owner, grams, place, most = owner[small], grams[small], place[small], most[small]
    for gap in range(1, int(place.max(initial=0)) + 1):
        left = np.flatnonzero(owner[:-gap] == owner[gap:])
        out.append((owner[left], mix(grams[left] * np.uint64(3) + grams[left + gap]), place[left], most[left]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _could_be_similar(percent: int) -> str:
    """Whether sizes, places of a shared n-gram and short marks leave room for a similar pair (x, y)."""
    shared = "least(least(x.place, y.place) + least(x.size - x.place, y.size - y.place), x.most, y.most)"
    unlike = "bit_count(x.low ^ y.low) + bit_count(x.high ^ y.high)"
    return f"100 * {shared} >= {percent} * (x.size + y.size - {shared}) and {100 + percent} * ({unlike}) <= {100 - percent} * (x.size + y.size)"


def linked_groups(df: DataFrame, percent: int = 80, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by 100 * shared n-grams >= ``percent`` * n-grams of either.

    A document's set holds its distinct runs of ``size`` words (lower-case A-Z,
    parted by white space), or all its words as one if it has fewer.  Returns
    one row for each row of ``df``: doc_id, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest doc_id reachable by links, itself included).

    Null texts and texts without words have no n-grams and link with nothing.
    Equal sets are compared once.  Rows without an id join groups but never name
    one.  Other columns are left out; an empty table gives an empty result.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "jaccard_join")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = df.select(df[doc_id].cast("long").alias("id"), df[text].cast("string").alias("text"))
    scan = store(texts.mapInArrow(lambda b: _scan(b, size), "id long, key long, size long, gram long, n long, mark array<long>"), "scan")
    sets = scan.where("key is not null").select("id", "key", "size")
    often = scan.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT)
    frequent = spark.sparkContext.broadcast(np.sort(often.select("gram").toArrow()["gram"].to_numpy().view(np.uint64)))
    total = scan.where("key is null and gram is null").agg(F.sum("n"), F.sum("size")).first()
    # Pairs are sure to be shared only where similar sets share two n-grams at least.
    boundary = subset_boundary(percent, (total[0] or 0) / max(1, total[1] or 0)) if percent > 66 else 0

    def sign(batches):
        for batch in batches:
            seen: set[int] = set()
            for _, _, grams, offsets, keys in _sets(batch.column(0), size):
                new = _first_seen(keys, seen)
                sizes = np.diff(offsets)[new]
                grams = grams[np.repeat(new, np.diff(offsets))]
                offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
                owner, signature, place, most = _signatures(grams, offsets, frequent.value, percent, boundary)
                marks = _short_marks(grams, offsets)[owner]
                columns = [signature.view(np.int64), keys[new][owner], sizes[owner].astype(np.int32), place.astype(np.int32), most.astype(np.int32), marks[:, 0], marks[:, 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["signature", "key", "size", "place", "most", "low", "high"])

    signed = texts.select("text").mapInArrow(sign, "signature long, key long, size int, place int, most int, low long, high long")
    by_size = Window.partitionBy("signature").orderBy("size", "key")
    member = F.struct("key", "size", "place", "most", "low", "high")
    lists = signed.select("*", F.lag(member).over(by_size).alias("before"), F.first(member).over(by_size).alias("least"), F.lead("key").over(by_size).alias("after"))
    lists = store(lists.where("before.key <> key or after <> key"), "lists")

    # Null ids are looked up as the smallest long.
    own_id = F.coalesce("id", F.lit(-(2**63)))
    distinct = scan.where("key <> 0").groupBy("key").agg(F.min(own_id).alias("id"), F.first("size").alias("size"), F.first("mark").alias("mark"))
    distinct = store(distinct, "distinct")

    def ends(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        """``pairs`` (a, b) with the columns of both sets as structs x and y."""
        for key, name in (("a", "x"), ("b", "y")):
            pairs = pairs.join(sets.select(F.col("key").alias(key), F.struct(*columns).alias(name)), key)
        return pairs

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        """``pairs`` with ``similar``, from their whole sets; pairs whose marks rule it out are left out."""
        unlike = _unlike_bits("x.mark", "y.mark")
        likely = ends(pairs, distinct, "size", "mark").where(f"{100 + percent} * {unlike} <= {100 - percent} * (x.size + y.size)")
        likely = store(likely.select("a", "b"), f"{name}_likely")
        asked = likely.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        wanted = store(distinct.select("key", "id").join(asked, "key", "left_semi"), f"{name}_wanted")
        grams = _whole_sets(texts.withColumn("id", own_id), wanted, size)
        both = ends(likely, store(grams, f"{name}_grams"), "grams")
        shared = both.select("a", "b", F.size("x.grams").alias("m"), F.size("y.grams").alias("n"), F.size(F.array_intersect("x.grams", "y.grams")).alias("shared"))
        return store(shared.select("a", "b", F.expr(f"100 * shared >= {percent} * (m + n - shared)").alias("similar")).distinct(), name)

    pair = [F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")]

    def feasible(partners: DataFrame) -> DataFrame:
        return partners.where("x.key <> y.key").where(_could_be_similar(percent))

    near = feasible(lists.select(member.alias("x"), F.explode(F.array("before", "least")).alias("y"))).groupBy("x.key", *pair).count()
    likeliest = Window.partitionBy("key").orderBy(F.desc("count"), "a", "b")
    near = near.withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= PARTNERS).select("a", "b")
    # Another order in long lists: members of a large group meet many others, a few at a time.
    crowded = lists.groupBy("signature").count().where(F.col("count") >= LONG_LIST).select("signature")
    shuffled = Window.partitionBy("signature").orderBy(F.xxhash64("signature", "key"), "key")
    partners = F.array(F.lag(member, 1).over(shuffled), F.lag(member, 2).over(shuffled))
    mixed = lists.join(crowded, "signature").select(member.alias("x"), partners.alias("partners"))
    mixed = feasible(mixed.select("x", F.explode("partners").alias("y"))).select(*pair)
    first = compared(near.union(mixed).distinct(), "neighbours")
    components = connected_components(first.where("similar"))

    members = lists.drop("before", "least", "after").join(components.withColumnRenamed("node", "key"), "key", "left")
    members = members.withColumn("component", F.coalesce("component", "key")).distinct()
    split = members.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = store(members.join(split.select("signature"), "signature", "left_semi"), "split")
    rest = members.alias("x").join(members.alias("y"), F.expr(f"x.signature = y.signature and x.component < y.component and {_could_be_similar(percent)}"))
    rest = rest.select(*pair).distinct().join(first, ["a", "b"], "left_anti")
    second = compared(rest, "rest").where("similar")
    if not second.isEmpty():
        components = connected_components(first.where("similar").union(second))

    nodes = sets.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = nodes.where("key <> 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return nodes.join(named, "component", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.when(F.col("key") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _whole_sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``key`` and ``grams`` of the wanted sets, made again from the text with the ``id`` named for each."""
    sent = F.broadcast if wanted.count() <= SENT_ROWS else lambda df: df
    found = texts.join(sent(wanted.select("id").distinct()), "id", "left_semi")

    def make(batches):
        for batch in batches:
            for _, _, grams, offsets, keys in _sets(batch.column(0), size):
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), grams.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), lists], names=["key", "grams"])

    made = found.select("text").mapInArrow(make, "key long, grams array<long>")
    # Rows that share an id may bring other sets along, or one set twice.
    return made.join(sent(wanted.select("key")), "key", "left_semi")
