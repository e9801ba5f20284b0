"""Mix sources to target token counts by entropy balancing.

Every document may be taken zero, one or two times. Its expected number of copies is an exponential tilt of one copy
each, ``2 / (1 + exp(-rate * size))``: of all ways to reach a source's target it departs least, in relative entropy,
from taking every document once. The tilt of each source solves a convex dual problem, found by Newton steps
that start at 0 and approach the solution from one side. Documents of one source and size share their rate, so the
steps run on counts by size. Rates are then rounded to whole copies so that errors cancel along the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BLANKS = r"\x20\x09-\x0D"
#: Documents of one source and size that are numbered in one task at most, give or take.
CELL_ROWS = 200


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets of all sources from ``(source, source_size)``; one row per source is all that is ordered here.

    Sources in code point order, null last, get ``weights`` in turn. They share ``share`` times all tokens by weight,
    but none gets over ``most`` times what it has; what that leaves goes to the others by weight.
    """
    by_name, ratio = Window.orderBy(F.col("source").asc_nulls_last()), F.lit(most) * F.col("source_size") / F.col("weight")
    each = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_rank") - 1, F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("source_rank", F.row_number().over(by_name)).withColumn("weight", each.cast("double"))
    full = Window.orderBy(ratio, "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(ratio, "source_rank").rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    # with all sources of a lower ratio full, the others would get this much for each unit of weight
    level = (share * total - most * F.coalesce(F.sum("source_size").over(full), F.lit(0))) / F.sum("weight").over(rest)
    fits = F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"), F.col("level"))
    return (ranked.withColumn("level", level).withColumn("level", F.max(fits).over(Window.partitionBy()))
            .withColumn("target", F.least(most * F.col("source_size"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight")))
            .select("source", "source_rank", "source_size", "target"))


def _tilts(cells: DataFrame, sources: DataFrame, tolerance: float, max_steps: int) -> DataFrame:
    """The tilt of each source, by distributed Newton steps on its size counts ``(source_rank, size, docs)``."""
    mean = (cells.groupBy("source_rank").agg((F.sum(F.col("docs") * F.col("size") ** 2) / F.sum(F.col("docs") * F.col("size"))).alias("scale")))
    # a source that is taken whole twice has no finite tilt; 700 stands for it
    tilt = (sources.join(mean, "source_rank").filter("source_size > 0")
            .select("source_rank", "target", "source_size", "scale", F.lit(0.0).alias("tilt"), F.lit(1.0).alias("off"))).checkpoint()
    rate = 1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))
    tokens = F.col("docs") * F.col("size")
    for _ in range(max_steps):
        now = (cells.join(tilt, "source_rank").groupBy("source_rank", "target", "source_size", "scale", "tilt")
               .agg(F.sum(2 * tokens * rate).alias("reached"),
                    F.sum(2 * tokens * F.col("size") / F.col("scale") * rate * (1 - rate)).alias("slope")))
        off = (F.col("target") - F.col("reached")) / F.col("source_size")
        full = F.col("target") >= 2 * F.col("source_size") * (1 - tolerance)
        step = F.when(full, 700.0).when((F.abs(off) <= tolerance) | (F.col("slope") <= 0), F.col("tilt")).otherwise(
            F.col("tilt") + (F.col("target") - F.col("reached")) / F.col("slope"))
        tilt = now.select("source_rank", "target", "source_size", "scale", step.alias("tilt"),
                          F.when(full, 0.0).otherwise(F.abs(off)).alias("off")).checkpoint()
        if (tilt.agg(F.max("off")).first()[0] or 0) <= tolerance:
            return tilt
    raise RuntimeError(f"the tilts have not settled after {max_steps} steps")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                tolerance: float = 1e-6, max_steps: int = 100) -> DataFrame:
    """How many copies of each document a mix takes for its source to reach its target.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` and ``copies`` (0, 1 or 2) for every row; see
    ``source_targets`` for the targets. Null and empty texts have size 0 and no copies. A null source is a source.
    The choice among documents of equal size follows a hash of the id, so reruns agree. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).checkpoint()
    by_size = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    sources = source_targets(by_size.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size"))).checkpoint()
    cells = (by_size.join(sources.select(F.col("source").alias("name"), "source_rank"), F.col("source").eqNullSafe(F.col("name")))
             .select("source_rank", "size", "docs"))
    tilts = _tilts(cells.filter("size > 0"), sources, tolerance, max_steps).select("source_rank", "target", "scale", "tilt")

    # whole copies by source and size: running sums, rounded, so that errors cancel from one size to the next
    along = Window.partitionBy("source_rank").orderBy(F.desc("size"))
    up = Window.partitionBy("source_rank").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum(F.col("docs") * 2 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))).over(along)
    rounded = (cells.filter("size > 0").join(tilts, "source_rank").withColumn("upto", F.round(wanted))
               .withColumn("copies", F.least(2 * F.col("docs"), F.greatest(F.lit(0), F.col("upto") - F.coalesce(F.lag("upto").over(along), F.lit(0))))))
    # what is still missing, or too much, is made good with the shortest documents
    off = F.round("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source_rank"))
    room = F.when(F.col("off") > 0, 2 * F.col("docs") - F.col("copies")).otherwise(F.col("copies"))
    left = F.abs("off") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(up), F.lit(0))
    change = F.signum("off") * F.greatest(F.lit(0), F.least("room", F.floor(left / F.col("size"))))
    whole = (rounded.withColumn("off", off).withColumn("room", room)
             .select("source_rank", "size", "docs", (F.col("copies") + change).cast("long").alias("copies")))

    # large cells are cut into parts by a hash of the id, each with its share of the copies
    keyed = (sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .join(whole, ["source_rank", "size"], "left")
             .select("source_rank", "id", "size", "source_size", "target", "docs", "copies",
                     F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.floor(F.coalesce("docs", F.lit(0)) / CELL_ROWS))).alias("part")))
    parts = Window.partitionBy("source_rank", "size").orderBy("part")
    shares = (keyed.filter("copies > 0").groupBy("source_rank", "size", "part", "docs", "copies").agg(F.count(F.lit(1)).alias("held"))
              .withColumn("upto", F.floor(F.sum("held").over(parts) * F.col("copies") / F.col("docs")))
              .select("source_rank", "size", "part", "held", (F.col("upto") - F.coalesce(F.lag("upto").over(parts), F.lit(0))).alias("share")))
    order = Window.partitionBy("source_rank", "size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id")
    some = (keyed.filter("copies > 0").join(shares, ["source_rank", "size", "part"])
            .withColumn("number", F.row_number().over(order))
            .withColumn("taken", F.expr("share div held + if(number <= share % held, 1, 0)")))
    none = keyed.filter("copies is null or copies = 0").withColumn("taken", F.lit(0).cast("long"))
    out = [F.col("id").alias(id_col), "size", "source_size", "target", F.col("taken").cast("int").alias("copies")]
    return some.select(*out).union(none.select(*out))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes from each of them."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
