"""Near-duplicate documents: a size-aware heavy-light Jaccard join on word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of at least 0.75. Shingles are put
in one global order, rare ones first. Two similar sets then share at least c shingles within the first
``size - needed overlap + c`` ones, so only these prefixes need to meet:

- *light* sets, which are small, enumerate all pairs (c = 2) of their prefix, and light sets meet on a common pair;
- *heavy* sets post single prefix shingles (c = 1) and scan the inverted lists of those shingles.

The boundary between them is the set size at which the estimated cost, pairs written against lists scanned, is least.
Every candidate is then verified on the whole sets. Links are followed to components, so a large group of copies is
tied together by a few of its members instead of being expanded into all its pairs.

A large group of edited copies has members that link with none of these. They would still meet all others, as they share most
shingles. So the sets around a common list head are told apart by their differences from it: two sets that do not both link with
the head can only link if they differ from it in the same shingles, and copies seldom share their edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import checkpoint_dir
from .counters import blocks, summed
from .wordhash import batch_words, distinct, grams, mix

WORDS = 5
PERCENT = 75
#: Shared counters that rank shingles by how common they are. Two shingles in one counter only share a rank.
COUNTER_BITS = 22
#: Cost of scanning one posting, with the candidates it brings, against writing one pair of a light set.
SCAN_COST = 4.0
#: Sets that meet one list head from which they are compared by their differences from it.
FAMILY = 100
#: Shingles of all such heads together that every task may hold, 16 MB; more are joined by shuffles.
FEW_SHINGLES = 2_000_000


def _needed(size, percent: int):
    """Shingles that a set shares with any partner at least."""
    return -(-size * percent // 100)


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, h in batch_words(column, lower=True):
        yield row, distinct(grams(h, min(words, len(h)))) if len(h) else h


def _signature(s: np.ndarray) -> int:
    """Identifies a set; equal sets have equal ones."""
    return int(np.uint64(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)).view(np.int64)) if len(s) else 0


def _counter(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _profile(words: int):
    """Per document its set's size and signature; per task how many sets have a shingle in each counter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            n, sig = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, s in _sets(batch.column("text"), words):
                n[row], sig[row] = len(s), _signature(s)
                np.add.at(counts, _counter(s), 1)
            none = pa.nulls(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(sig), none.cast(pa.int32()), none.cast(pa.binary())],
                names=["id", "n", "sig", "block", "counts"])
        for k, raw in blocks(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64())] * 3 + [pa.array([k], pa.int32()), pa.array([raw])],
                names=["id", "n", "sig", "block", "counts"])
    return run


def _levels(parts: DataFrame) -> np.ndarray:
    """One byte per counter, higher for more common shingles; a fixed 2**COUNTER_BITS bytes at any input size."""
    counts = summed(parts, 1 << COUNTER_BITS)
    usual = max(1.0, float(np.median(counts)))
    return np.clip(np.log2(np.maximum(counts, 1) / usual) * 12 + 64, 0, 255).astype(np.uint8)


def _boundary(sizes: list[tuple[int, int]], percent: int) -> int:
    """The largest light size: sizes up to it cost less as pairs than as scanned lists, all taken together."""
    best, at, saved = 0.0, 0, 0.0
    for n, sets in sorted(sizes):
        prefix = n - _needed(n, percent) + 1
        saved += sets * (SCAN_COST * prefix - prefix * (prefix + 1) / 2)
        if saved > best:
            best, at = saved, n
    return at


def _postings(words: int, percent: int, levels, boundary: int):
    """Prefix shingles of heavy sets, and prefix pairs of light ones, with the set's size and their place in it.

    The place of a pair is that of its second shingle less one. Copies within a batch post once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = levels.value
        for batch in batches:
            seen, keys, places, owner = set(), [], [], []
            for _, s in _sets(batch.column("text"), words):
                n = len(s)
                if n < 2 or (sig := _signature(s)) in seen:
                    continue
                seen.add(sig)
                order = np.sort((level[_counter(s)].astype(np.uint64) << np.uint64(55)) | (s >> np.uint64(9)))
                prefix = n - _needed(n, percent) + 1
                if n <= boundary:
                    head = order[: prefix + 1]
                    i, j = np.triu_indices(len(head), 1)
                    keys.append((mix(head[i]) + head[j]) | np.uint64(1 << 63))
                    places.append(j - 1)
                    owner.append((sig, n, len(i)))
                if n * 100 > boundary * percent:
                    keys.append(order[:prefix])
                    places.append(np.arange(prefix))
                    owner.append((sig, n, prefix))
                if len(owner) >= 2000:
                    yield _posted(keys, places, owner)
                    keys, places, owner = [], [], []
            if owner:
                yield _posted(keys, places, owner)
    return run


def _posted(keys: list[np.ndarray], places: list[np.ndarray], owner: list[tuple[int, int, int]]) -> pa.RecordBatch:
    sig, n, times = (np.array(x, dtype=np.int64) for x in zip(*owner, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(sig, times)),
         pa.array((np.repeat(n, times) << 32) | np.concatenate(places))], names=["key", "sig", "size_place"])


def _whole_sets(words: int, wanted):
    """The shingles of each document whose id may be wanted; others that pass the filter are harmless."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            ids = batch.column("id").fill_null(0).to_numpy()
            keep = np.flatnonzero(bits[_slot(ids)] & batch.column("id").is_valid().to_numpy(zero_copy_only=False))
            for at in range(0, len(keep), 200):
                part = batch.take(pa.array(keep[at : at + 200]))
                sets = [s.view(np.int64) for _, s in _sets(part.column("text"), words)]
                flat = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets))
                yield pa.RecordBatch.from_arrays([part.column("id"), flat], names=["id", "shingles"])
    return run


def _slot(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) >> np.uint64(64 - 22)).astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(1 << 22, dtype=bool)
    for batch in batches:
        bits[_slot(batch.column("id").to_numpy())] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], names=["bits"])


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)`` of the documents ``ids``, and of a few others."""
    wanted = np.zeros(1 << 22, dtype=bool)
    for (raw,) in ids.coalesce(4).mapInArrow(_slots, "bits binary").toLocalIterator():
        wanted |= np.unpackbits(np.frombuffer(raw, np.uint8)).astype(bool)
    return docs.mapInArrow(_whole_sets(words, docs.sparkSession.sparkContext.broadcast(wanted)), "id long, shingles array<long>")


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the candidate pairs ``(a, b)`` of document ids, those whose whole sets are similar enough."""
    pairs = pairs.distinct().checkpoint()
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)
    left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    both = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def _apart_at_most(n: Column, m: Column, percent: int) -> Column:
    """Shingles that two linked sets of these sizes hold alone at most, both taken together."""
    return n + m - 2 * F.ceil((n + m) * percent / (100 + percent))


def _families(met: DataFrame) -> DataFrame:
    """``(sig, pivot)``: of the heads that many sets meet, the one with most followers that a set meets, or is."""
    followed = met.groupBy("head").agg(F.count(F.lit(1)).alias("followers")).filter(F.col("followers") >= FAMILY)
    pairs = met.select("sig", "head").join(followed, "head").select("sig", "head", "followers")
    return (pairs.union(followed.select("head", "head", "followers"))
            .groupBy("sig").agg(F.max_by("head", F.struct("followers", "head")).alias("pivot")))


def _edits(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """What sets ``(id, pivot)`` hold that their pivot does not, and then what they lack, for sets not too far from it.

    Of the ``edits``, only those before place ``reach`` have to be compared with sets that do not link with the pivot.
    """
    pivots = members.filter("id = pivot").select(F.col("id").alias("pivot"))
    sets = _sets_of(docs, members.select("id"), words)
    whole = pivots.join(sets, F.col("pivot") == F.col("id")).select("pivot", F.col("shingles").alias("base")).checkpoint()
    if (whole.agg(F.sum(F.size("base"))).first()[0] or 0) <= FEW_SHINGLES:
        whole = F.broadcast(whole)
    n, m = F.size("shingles"), F.size("base")
    more = F.col("n") - F.col("m")
    held = F.greatest(F.lit(1), F.ceil((F.col("apart") - 1 - more * (100 - percent) / (100 + percent)) / 2))
    return (members.join(sets, "id").join(whole, "pivot")
            .select("id", "pivot", n.alias("n"), m.alias("m"),
                    F.concat(F.sort_array(F.array_except("shingles", "base")), F.sort_array(F.array_except("base", "shingles"))).alias("edits"))
            .withColumns({"apart": F.size("edits"), "most": _apart_at_most(F.col("n"), F.col("m"), percent)}).filter("apart <= 2 * most")
            .select("id", "pivot", "n", "apart", (F.col("apart") <= F.col("most")).alias("linked"), "edits",
                    (F.col("apart") - held + 1).alias("reach")).checkpoint())


def _mixed(lists: DataFrame) -> DataFrame:
    """The lists ``(key, label)`` that hold several labels, with the ``main`` one of each list."""
    largest = (lists.groupBy("key", "label").agg(F.count(F.lit(1)).alias("held"))
               .groupBy("key").agg(F.max_by("label", F.struct("held", "label")).alias("main"), F.count(F.lit(1)).alias("groups"))
               .filter("groups > 1").drop("groups"))
    return lists.join(largest, "key").checkpoint()


def _pairs_by_edits(edits: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b, met)`` of one family that may link though one of them does not link with the pivot."""
    lists = _mixed(edits.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "n", "apart", "linked", "reach", F.coalesce("label", "id").alias("label"), "pivot",
        F.posexplode("edits").alias("place", "shingle")).filter("not linked or place < reach")
        .withColumn("key", F.xxhash64("pivot", "shingle")))
    shared = F.ceil((F.col("x.apart") + F.col("y.apart") - _apart_at_most(F.col("x.n"), F.col("y.n"), percent)) / 2)
    early = (F.col("x.place") + shared <= F.col("x.apart")) & (F.col("y.place") + shared <= F.col("y.apart"))
    return (lists.filter("label <> main").alias("x").join(lists.alias("y"), F.expr(
                "x.key = y.key and x.label <> y.label and (y.label = y.main or x.id < y.id) and not (x.linked and y.linked)") & early)
            .groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).agg(F.count(F.lit(1)).alias("met")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` / 100 or more, directly or through others.

    Words are separated by ASCII blanks, and A to Z count as a to z. A text of fewer than ``words`` words is one
    shingle. Returns ``id_col``, ``n_shingles`` and ``component_id`` (the smallest id of the group) for every row of
    ``docs``. Null, empty and blank texts have no shingles and stand alone; rows that repeat stay, each with the
    same values; a row without an id gets the group of equal texts, or null. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = docs.mapInArrow(_profile(words), "id long, n long, sig long, block int, counts binary").checkpoint()
    info = profile.filter("block is null").select("id", "n", "sig")
    levels = spark.sparkContext.broadcast(_levels(profile.filter("block is not null").select("block", "counts")))
    sets = info.filter("n > 0").groupBy("sig").agg(F.min("id").alias("rep"), F.first("n").alias("n"))
    boundary = _boundary([tuple(r) for r in sets.filter("n between 2 and 1000").groupBy("n").count().collect()], percent)

    by_key = Window.partitionBy("key").orderBy("sig")
    listed = (docs.mapInArrow(_postings(words, percent, levels, boundary), "key long, sig long, size_place long")
              .withColumns({"after": F.lead("sig").over(by_key),
                            "lowest": F.first("sig").over(by_key.rowsBetween(Window.unboundedPreceding, 0))})
              .filter("after is null and lowest <> sig or after <> sig")
              .select("key", "sig", F.shiftright("size_place", 32).cast("int").alias("n"),
                      F.expr("cast(size_place % 4294967296 as int) as place")).checkpoint())

    # first each set against two heads of the lists that it meets most often: this ties large groups of copies together,
    # as similar sets are in the same lists and so meet the same heads. One head is the set with the fewest rarer
    # shingles, which is the least edited copy of a group and so the likeliest to link with the others
    rep = sets.select("sig", "rep")
    heads = listed.groupBy("key").agg(F.array(F.min_by("sig", F.struct("place", "sig")),
                                              F.min_by("sig", F.xxhash64("sig"))).alias("heads"))
    met = (listed.join(heads, "key").select("sig", "n", F.posexplode("heads").alias("turn", "head"))
           .filter("head <> sig").groupBy("turn", "head", "sig")
           .agg(F.count(F.lit(1)).alias("met"), F.max("n").alias("n")).filter("met * 12 >= n").checkpoint())
    near = met.groupBy("turn", "sig").agg(F.max_by("head", F.struct("met", "head")).alias("head"))
    first = _verified(docs, _by_id(near, rep), words, percent).checkpoint()
    pivots = rep.select(F.col("sig").alias("pivot"), F.col("rep").alias("base"))
    family = (_families(met.filter("turn = 0")).join(rep, "sig").join(pivots, "pivot")
              .select(F.col("rep").alias("id"), F.col("base").alias("pivot")).checkpoint())
    # the head of a family may follow another head; as a pivot it is compared with its own family too
    members = family.union(family.select("pivot", "pivot")).distinct()
    edits = _edits(docs, members, words, percent)
    first = first.union(edits.filter("linked and id <> pivot").select(F.least("id", "pivot"), F.greatest("id", "pivot"))).checkpoint()
    groups = component_labels(first)

    # then all pairs of a list that are not tied yet: those outside its largest group against the whole list. Sets of
    # one family count as one group here, and meet by their edits
    home = edits.join(family, ["id", "pivot"], "left_semi").select(F.col("id").alias("of"), F.col("pivot").alias("home"))
    tied = listed.join(rep, "sig").join(groups, F.col("rep") == F.col("node"), "left").join(home, F.col("rep") == F.col("of"), "left")
    group = F.coalesce("label", "rep")
    mixed = _mixed(tied.select("key", "n", "place", "rep", group.alias("group"), F.when(
        F.col("home").isNull(), F.xxhash64(group)).otherwise(F.xxhash64("home", F.lit("family"))).alias("label")))
    few, all_ = mixed.filter("label <> main").alias("x"), mixed.alias("y")
    alike = F.expr(f"x.n * 100 >= y.n * {percent} and y.n * 100 >= x.n * {percent} and x.label <> y.label and x.group <> y.group")
    once = F.expr("y.label = y.main or x.rep < y.rep")
    # a linked pair shares `least` shingles or more. Of these, over `spare` lie within the first size - least + spare + 1
    # of both sets, or a pair of them within the first size - least + 2
    small, large = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    least = F.ceil((small + large) * percent / (100 + percent))
    spare = F.when(F.col("x.key") < 0, 0).otherwise(F.least(F.floor(large / 32), least - F.ceil(large * percent / 100)))
    early = (F.col("x.place") + least <= F.col("x.n") + spare) & (F.col("y.place") + least <= F.col("y.n") + spare)
    left = (few.join(all_, F.expr("x.key = y.key") & alike & once & early)
            .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b"), spare.alias("spare"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.min("spare").alias("spare"))
            .filter("met > spare").select("a", "b", "met").union(_pairs_by_edits(edits, groups, percent)).checkpoint())

    # the likeliest partner of each document first; pairs that this ties need no comparison of their own
    likely = left.groupBy("b").agg(F.max_by("a", F.struct("met", "a")).alias("a")).select("a", "b").checkpoint()
    links = first.union(_verified(docs, likely, words, percent)).checkpoint()
    left = _apart(left.join(likely, ["a", "b"], "left_anti"), component_labels(links))
    label = component_labels(links.union(_verified(docs, left.select("a", "b"), words, percent)))
    named = (sets.join(label, F.col("rep") == F.col("node"), "left")
             .select("sig", F.coalesce("label", "rep").alias("component_id")))
    return (info.join(named, "sig", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _by_id(pairs: DataFrame, rep: DataFrame) -> DataFrame:
    """Pairs ``(head, sig)`` of signatures as pairs ``(a, b)`` of document ids, the smaller first."""
    head = rep.select(F.col("sig").alias("head"), F.col("rep").alias("other"))
    return pairs.join(rep, "sig").join(head, "head").select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b"))


def _apart(pairs: DataFrame, label: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that no links tie together yet."""
    ends = [label.select(F.col("node").alias(x), F.col("label").alias(f"l{x}")) for x in "ab"]
    return (pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
            .filter("la is null or lb is null or la <> lb").drop("la", "lb"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over every whole text of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
