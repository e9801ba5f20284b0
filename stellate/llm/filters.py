"""How filters act together: what every order of applying them removes at every step.

Each document fails some of the filters; that set is its mask. Documents are counted by mask, so a part of the corpus is
at most ``2 ** filters`` cells, whatever its size. A Gray code then walks through all subsets of the filters and toggles one
of them at a time: every cell keeps how many of its failures are switched on, and the documents of a cell
leave the survivors when that number rises from 0, or come back when it returns to 0. The survivors of all subsets
are stored, and any step of any order is a difference of two of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("docs", "good", "toxic")
#: The filters on texts, in the order of their bits.
TEXT_FILTERS = "ABCDE"
_FIELDS = "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, " \
          "toxic_lost long, shapley long"
_UPPER = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))
_MARKS = re.compile(rb"[#$%&*|]")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What no switched-on filter removes, for every subset of filters.

    ``cells`` has the shape (parts, masks, measures); so has the result, whose second axis is the subset.
    """
    parts, masks, measures = cells.shape
    active, running = np.zeros(masks, np.int64), cells.sum(axis=1)
    states, subset = np.zeros_like(cells), 0
    states[:, 0] = running
    for step in range(1, masks):
        toggled = step & -step
        subset ^= toggled
        fails = np.flatnonzero(np.arange(masks) & toggled)
        if subset & toggled:
            running = running - cells[:, fails[active[fails] == 0]].sum(axis=1)
            active[fails] += 1
        else:
            active[fails] -= 1
            running = running + cells[:, fails[active[fails] == 0]].sum(axis=1)
        states[:, subset] = running
    return states


def _steps(cells: np.ndarray, names: str) -> Iterator[tuple[str, int, np.ndarray]]:
    """Each order and step with its seven numbers for every part."""
    n, states = len(names), survivors(cells)
    masks = np.arange(1 << n)
    failing = [cells[:, masks & (1 << f) > 0, 0].sum(axis=1) for f in range(n)]
    shapley = [sum(factorial(int(s).bit_count()) * factorial(n - 1 - int(s).bit_count()) * (states[:, s, 0] - states[:, s | 1 << f, 0])
                   for s in masks[masks & (1 << f) == 0]) for f in range(n)]
    for order in permutations(range(n)):
        label, subset = "".join(names[f] for f in order), 0
        for step, f in enumerate(order, 1):
            lost = states[:, subset] - states[:, subset | 1 << f]
            subset |= 1 << f
            yield label, step, np.stack([states[:, subset, 0], lost[:, 0], failing[f] - lost[:, 0], cells[:, 1 << f, 0],
                                         lost[:, 1], lost[:, 2], shapley[f]])


def interactions(cells: DataFrame, names: str) -> DataFrame:
    """What each filter removes in every order of applying them, for each part.

    ``cells`` holds ``part``, ``mask`` (bit i: fails the filter named by letter i of ``names``), and the counts ``docs``,
    ``good`` and ``toxic``; rows of one part and mask are added up, and masks may be missing. Returns one row per part,
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` among the removed,
    and ``shapley``, what its filter removes summed over all orders. An empty table gives no rows; a null part is a part.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                counts = np.zeros((part.num_rows, 1 << len(names), len(MEASURES)), np.int64)
                for row, held in enumerate(part.column("cells").to_pylist()):
                    for cell in held:
                        counts[row, cell["mask"]] = [cell[m] for m in MEASURES]
                for label, step, numbers in _steps(counts, names):
                    same = [pa.array([x] * part.num_rows, t) for x, t in ((label, pa.string()), (step, pa.int32()))]
                    yield pa.RecordBatch.from_arrays([part.column("part"), *same, *map(pa.array, numbers)],
                                                     names=["part", *(f.split()[0] for f in _FIELDS.split(", "))])

    added = cells.groupBy("part", "mask").agg(*(F.sum(m).cast("long").alias(m) for m in MEASURES))
    held = added.groupBy("part").agg(F.collect_list(F.struct(F.col("mask").cast("int").alias("mask"), *MEASURES)).alias("cells"))
    return held.mapInArrow(run, f"part string, {_FIELDS}")


def text_failures(text: bytes) -> int:
    """The mask of filters A to D that a text fails.

    A: under 50 words. B: under 65% of its words are distinct. C: over 5% of its code points are letters A to Z. D: it holds
    one of ``#$%&*|``. Words are separated by ASCII blanks.
    """
    words = text.split()
    upper = len(text) - len(text.translate(None, _UPPER))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * upper > 5 * len(text.translate(None, _CONTINUED))) << 2 | (_MARKS.search(text) is not None) << 3)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array([text_failures(t) for t in texts], pa.int32())], names=["id", "part", "digest", "mask"])


def text_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               part_col: str = "source") -> DataFrame:
    """Documents counted by part and mask of the filters A to E, as ``interactions`` reads them.

    Filter E fails a text that a row with a smaller id has too, in any part; rows that share an id do not fail by each other, and
    a row without an id neither fails E nor makes others fail. A null text counts as empty and a null part as ''.
    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; documents without a label are neither good nor toxic, and of several
    labels the highest counts. Other columns are ignored. Equal texts are counted before they meet, so a text
    with very many copies is no larger than others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).cast("string").alias("text"))
    judged = rows.mapInArrow(_judged, "id long, part string, digest binary, mask int")
    marks = (labels.groupBy(F.col("doc_id").cast("long").alias("id"))
             .agg(*((F.coalesce(F.max(c), F.lit(0)) == 1).cast("int").alias(m) for c, m in (("quality", "good"), ("toxic", "toxic")))))
    of_text = ["digest", "mask", "part", "good", "toxic"]
    same_id = judged.join(marks, "id", "left").fillna(0, ["good", "toxic"]).groupBy("id", *of_text).agg(F.count(F.lit(1)).alias("n"))
    texts = same_id.groupBy(*of_text).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("least"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"))
    least = texts.groupBy("digest").agg(F.min("least.id").alias("first"))
    first = F.when(F.col("least.id") == F.col("first"), F.col("least.n")).otherwise(0) + F.col("unnamed")
    split = F.explode(F.array(F.struct(F.col("mask"), first.alias("docs")),
                              F.struct(F.col("mask").bitwiseOR(1 << 4).alias("mask"), (F.col("n") - first).alias("docs"))))
    return (texts.join(least, "digest").select("part", "good", "toxic", split.alias("cell"))
            .groupBy("part", "cell.mask").agg(F.sum("cell.docs").alias("docs"), *(F.sum(F.col("cell.docs") * F.col(m)).alias(m)
                                                                               for m in ("good", "toxic"))))


def document_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the five text filters over every whole text of ``documents``, for each source."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(text_cells(docs, labels), TEXT_FILTERS)
