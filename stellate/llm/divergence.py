"""How far the sources of a language differ in the terms they use.

Each kept term of a language is a row of the sources that use it, with their rates. Such rows are put into a frequent-pattern
tree: sources stand in one order, the ones with most terms first, equal beginnings share their nodes, and a node knows how many
terms pass through it. The difference of two sources is the sum over all terms as if each term occurred in one of them
at most, and a correction for terms that occur in both. Corrections are taken once for each node and ancestor, however many
terms share them. The tree is walked in sorted order, so a task holds one path of it at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Runs of ASCII letters and of everything beyond ASCII, on UTF-8 bytes.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Terms that a task counts before it hands them on.
HELD = 300_000
SCALE = 1_000_000_000
PRIOR = 5


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, by language and source."""
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, docs) in uses.items():
            keys = list(terms)
            for at in range(0, len(keys), 10_000):
                part = keys[at : at + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), pa.array([source] * len(part)), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array([terms[t] for t in part]), pa.array([docs[t] for t in part])],
                    names=["lang", "source", "term", "n", "docs"])
        uses.clear()

    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for group, text in zip(names, batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            terms, docs = uses.setdefault(group, (Counter(), Counter()))
            found = _TERM.findall(text.lower())
            terms.update(found)
            docs.update(set(found))
        if sum(len(terms) for terms, _ in uses.values()) > HELD:
            yield from rows()
    yield from rows()


def _tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for pairs of sources from sorted term rows; keeps the nodes of the current path alone."""
    sums: dict[tuple[str, int, int], int] = {}
    path: list[tuple[int, int, int]] = []
    passing: list[int] = []
    lang = None

    def close(depth: int) -> None:
        """Take the nodes below ``depth`` off the path, each with its corrections against its ancestors."""
        while len(path) > depth:
            (a, rate_a, none_a), terms = path.pop(), passing.pop()
            if passing:
                passing[-1] += terms
            for b, rate_b, none_b in path:
                both = abs(rate_a - rate_b) - abs(rate_a - none_b) - abs(none_a - rate_b) + abs(none_a - none_b)
                if both:
                    sums[lang, b, a] = sums.get((lang, b, a), 0) + terms * both

    def rows() -> pa.RecordBatch:
        keys = [pa.array([k[i] for k in sums], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int32()))]
        out = pa.RecordBatch.from_arrays([*keys, pa.array(sums.values(), pa.int64())], names=["lang", "a", "b", "value"])
        sums.clear()
        return out

    for batch in batches:
        paths = batch.column("path")
        ends = pc.cumulative_sum(pc.list_value_length(paths)).to_pylist()
        nodes = list(zip(*(x.to_pylist() for x in paths.flatten().flatten()), strict=True))
        start = 0
        for name, end, terms in zip(batch.column("lang").to_pylist(), ends, batch.column("terms").to_pylist(), strict=True):
            row, same = nodes[start:end], 0
            start = end
            if name == lang:
                while same < min(len(row), len(path)) and row[same] == path[same]:
                    same += 1
            close(same)
            lang = name
            path += row[same:]
            passing += [0] * (len(row) - same)
            passing[-1] += terms
        if len(sums) > HELD:
            yield rows()
    close(0)
    yield rows()


def _rate(n: Column, size: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + PRIOR) / (size + PRIOR * terms))`` in whole numbers, however large."""
    top = (n + PRIOR).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (size + PRIOR * terms).cast("decimal(19,0)")
    return 1 + F.call_function("div", top, below)


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """Differences between the sources of each language, and the terms that set each source apart.

    Terms are runs of letters A to Z, taken as a to z, and of characters beyond ASCII. A language keeps the terms that at least
    ``least_docs`` of its documents hold. The rate of a term in a source or in the whole language is smoothed and in whole
    numbers, see ``_rate``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``, ``item`` is
    another source of the language and ``value`` the sum of absolute differences of rates over all kept terms. In part ``term``,
    ``item`` is one of the ``top`` terms by which the source's rate exceeds that of the language most. Equal values rank by item.

    Null texts, languages and sources count as ''. Sources without terms are compared too; a language with one source has
    no pairs, and an empty table gives no rows. Repeated rows count as often as they occur. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = (docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    users = Window.partitionBy("lang", "term")
    kept = (counts.withColumns({"docs": F.sum("docs").over(users), "total": F.sum("n").over(users),
                                "first": F.min("source").over(users) == F.col("source")})
            .filter(F.col("docs") >= least_docs).drop("docs").checkpoint())
    langs = kept.filter("first").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("used"))
    order = Window.partitionBy("lang").orderBy(F.desc("used"), "source")
    sources = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
               .fillna(0, ["size", "used", "terms", "lang_size"])
               .withColumn("none", F.when(F.col("terms") > 0, _rate(F.lit(0), F.col("size"), F.col("terms"))).otherwise(0))
               .withColumns({"place": F.row_number().over(order), "most": F.max("none").over(Window.partitionBy("lang"))}).checkpoint())
    rates = kept.join(sources, ["lang", "source"]).withColumn("rate", _rate(F.col("n"), F.col("size"), F.col("terms")))

    ahead = F.col("rate") - _rate(F.col("total"), F.col("lang_size"), F.col("terms"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = (rates.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), ahead.alias("value"))
             .filter("value > 0").withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top))

    path = F.sort_array(F.collect_list(F.struct("place", "rate", "none")))
    rows = (rates.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
            .repartition("lang", F.slice("path", 1, 3)).sortWithinPartitions("lang", "path"))
    both = (rows.mapInArrow(_tree, "lang string, a int, b int, value long")
            .select("lang", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "value")
            .select("lang", "pair.a", "pair.b", "value"))
    # a term of one source against the other sources' rates of unused terms: beyond the highest of these the difference
    # is linear, so only the rates below it are told apart
    level = F.least("rate", "most")
    single = (rates.groupBy("lang", F.col("place").alias("a"), level.alias("level"), F.col("none").alias("none_a"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rate") - level).alias("beyond")))
    other = sources.select("lang", F.col("place").alias("b"), F.col("none").alias("none_b"), F.col("source").alias("item"), "terms")
    gap = F.abs(F.col("none_a") - F.col("none_b"))
    alone = (single.join(other, "lang").filter("a <> b")
             .select("lang", "a", "b", (F.col("n") * (F.abs(F.col("level") - F.col("none_b")) - gap) + F.col("beyond")).alias("value")))
    ends = [F.col("a"), F.col("b")]
    used_terms = alone.select("lang", *ends, "value").union(alone.select("lang", *reversed(ends), "value")).union(both)
    unused = (sources.select("lang", "source", F.col("place").alias("a"), F.col("none").alias("none_a")).join(other, "lang").filter("a <> b"))
    pairs = (unused.join(used_terms.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * gap + F.coalesce("value", F.lit(0))).cast("long").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)))
    return pairs.union(apart)


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Source differences over every whole text of ``documents``."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
