"""Quality rules: documents whose statistics lie apart from those of their language and source.

Fixed rules first reject very short and very repetitive texts. The others become vectors: logarithms of the mean word length and
of the shares of symbols, repeated lines and repeated words. For each language and source, the minimum-covariance-determinant
estimate describes the half of the vectors that lies closest together, so that even much junk does not bend
it. A document is rejected when its Mahalanobis distance from there is beyond nearly all that a normal distribution would give.

The estimate is found by concentration steps. Each step measures all distances, puts them into fine bins and sums up
vectors by bin in one pass; the lowest bins that hold half of the vectors give the next mean and covariance. All
work is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement
from math import erf, exp, gamma, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
FEATURES = ("word_length", "symbols", "same_lines", "same_words")
#: Standard deviations that are normal for any text. They are added to the estimates: most texts have no symbols and no
#: repeated lines at all, which alone would make a single one an outlier.
USUAL = (0.05, 0.05, 0.1, 0.1)
#: Sources with fewer documents of a language are judged together.
LEAST_DOCS = 50
#: Tables of up to so many groups, about 30 MB, go to every task whole; larger ones are joined by shuffles.
FEW_GROUPS = 100_000
_PAIRS = tuple(combinations_with_replacement(range(len(FEATURES)), 2))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words within runs of three words that occur twice or more in the text."""
    def runs(w: Column) -> Column:
        return F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.greatest(F.size(w) - 2, F.lit(0)))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda s, p: F.struct((s.n + F.least(F.lit(3), p - s.last)).alias("n"), p.alias("last")), lambda s: s.n)

    def places(order: Column) -> Column:
        again = F.filter(order, lambda x, i: (x.run == F.get(order, i - 1).run) | (x.run == F.get(order, i + 1).run))
        return F.sort_array(F.transform(again, lambda x: x.place))

    def counted(r: Column) -> Column:
        order = F.sort_array(F.transform(r, lambda x, i: F.struct(x.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(_once(order, places)))

    return _once(_once(words, runs), counted)


def text_statistics(text: Column) -> Column:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text, as one struct.

    Words are runs of anything but ASCII blanks. Lines without a word are no repeated lines. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    same_lines = _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return _once(F.regexp_extract_all(text, F.lit(f"[^{BLANKS}]+"), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        same_lines.cast("long").alias("n_dup_lines"), _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines")))


def chi2_share(x: float, degrees: int) -> float:
    """The share of a chi-squared distribution that lies below ``x``."""
    x, a = x / 2, degrees % 2 / 2
    share = erf(sqrt(x)) if a else 1.0
    while a < degrees / 2:
        share, a = share - x**a * exp(-x) / gamma(a + 1), a + 1
    return share


def chi2_limit(share: float, degrees: int) -> float:
    """The value below which ``share`` of a chi-squared distribution lies."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_share(middle, degrees) < share else (low, middle)
    return high


def _widened(share: float) -> float:
    """By how much the covariance of the closest ``share`` of a normal distribution is too small."""
    d = len(FEATURES)
    return share / chi2_share(chi2_limit(share, d), d + 2)


def _for_joins(groups: DataFrame) -> DataFrame:
    """The stored table of groups, marked for broadcast if it is small: a group may hold a large share of all rows."""
    groups = groups.checkpoint()
    return F.broadcast(groups) if groups.count() <= FEW_GROUPS else groups


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's estimate."""
    turned = [sum((F.element_at("turn", _PAIRS.index((j, i)) + 1) * (F.col(FEATURES[j]) - F.element_at("mean", j + 1))
                   for j in range(i + 1)), F.lit(0.0)) for i in range(len(FEATURES))]
    return rows.join(estimate, ["lang", "pool"]).withColumn("distance", sum((t * t for t in turned), F.lit(0.0)))


def _estimate(sums: DataFrame, widened: float) -> DataFrame:
    """Mean, and inverse of the Cholesky factor of the covariance, from sums of vectors and of their products."""
    d, out = len(FEATURES), sums
    for i in range(d):
        out = out.withColumn(f"m{i}", F.col(f"s{i}") / F.col("n"))
    for i, j in _PAIRS:
        usual = USUAL[i] ** 2 if i == j else 0.0
        out = out.withColumn(f"c{j}{i}", widened * (F.col(f"p{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")) + usual)
    for j in range(d):
        for i in range(j, d):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(d):
        for i in range(j, d):
            rest = F.lit(1.0) if i == j else -sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    volume = sum((F.log(f"l{i}{i}") for i in range(d)), F.lit(0.0))
    return out.select("lang", "pool", F.array(*(f"m{i}" for i in range(d))).alias("mean"),
                      F.array(*(f"w{j}{i}" for i, j in _PAIRS)).alias("turn"), volume.alias("volume"), "former")


def _sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), *(F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)),
            *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}{j}") for i, j in _PAIRS)]


def _start(rows: DataFrame) -> DataFrame:
    """Medians of each feature, to a hundredth, with the usual deviations."""
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("feature"), F.round(F.col(f) * 100).alias("value")) for i, f in enumerate(FEATURES))))
    groups = Window.partitionBy("lang", "pool", "feature")
    middle = (rows.select("lang", "pool", values.alias("v")).groupBy("lang", "pool", "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"upto": F.sum("n").over(groups.orderBy("value")), "all": F.sum("n").over(groups)}).filter("2 * upto >= all")
              .groupBy("lang", "pool", "feature").agg((F.min("value") / 100).alias("middle")))
    turn = [F.lit(1 / USUAL[i] if i == j else 0.0) for i, j in _PAIRS]
    return middle.groupBy("lang", "pool").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("feature", "middle"))), lambda x: x.middle).alias("mean"),
        F.array(*turn).alias("turn"), F.lit(float("inf")).alias("volume"))


def robust_estimates(rows: DataFrame, max_steps: int = 30) -> DataFrame:
    """Minimum-covariance-determinant estimates of ``FEATURES`` for each ``lang`` and ``pool`` of ``rows``.

    Steps end when no group's covariance shrinks by a thousandth any more, at the latest after ``max_steps``. A last step takes in all vectors
    that fit the estimate, which makes it more exact. Equal input gives equal estimates.
    """
    binned = F.floor(F.log2(F.col("distance") + 1e-6) * 16)
    estimate = _for_joins(_start(rows))
    for _ in range(max_steps):
        bins = _distance(rows, estimate).groupBy("lang", "pool", "volume", binned.alias("bin")).agg(*_sums())
        group = Window.partitionBy("lang", "pool")
        closest = (bins.withColumns({"before": F.sum("n").over(group.orderBy("bin")) - F.col("n"), "all": F.sum("n").over(group)})
                   .filter("2 * before < all").groupBy("lang", "pool").agg(
                       F.max("volume").alias("former"), *(F.sum(c).alias(c) for c in bins.columns[4:])))
        estimate = _for_joins(_estimate(closest, _widened(0.5)))
        if not estimate.filter("volume < former - 1e-3").limit(1).count():
            break
    fits = _distance(rows, estimate).filter(F.col("distance") <= chi2_limit(0.975, len(FEATURES)))
    return _for_joins(_estimate(fits.groupBy("lang", "pool").agg(F.max("volume").alias("former"), *_sums()), _widened(0.975)))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                     least_words: int = 50, most_repeated: int = 50, share: float = 0.9999) -> DataFrame:
    """Statistics of every text, and whether it is kept.

    Returns ``id_col``, the counts of ``text_statistics``, ``base_failed`` (fewer than ``least_words`` words, or over
    ``most_repeated`` percent of them in repeated runs) and ``kept``: not failed, and not farther from its language and source than
    ``share`` of a normal distribution. Sources with under ``LEAST_DOCS`` documents of a language are judged together.

    Null, empty and blank texts have no words and fail. Null languages and sources are groups like others, rows that repeat stay and
    count as often, and an empty table gives no rows. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    stats = (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                         text_statistics(F.col(text_col)).alias("stats")).select("id", "lang", "source", "stats.*")
             .withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
             .checkpoint())
    words = F.greatest("n_words", F.lit(1))
    features = (F.log(F.greatest("word_chars", F.lit(1)) / words), F.log1p(F.col("n_symbols") / words),
                F.log1p(F.col("n_dup_lines") / F.col("n_lines")), F.log1p(F.col("n_repeat_words") / words))
    sizes = stats.filter("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs"))
    # groups get keys without nulls, so that they join
    key = {"lang": F.to_json(F.struct("lang")), "pool": F.when(F.col("docs") >= LEAST_DOCS, F.to_json(F.struct("source"))).otherwise("")}
    named = sizes.select(F.col("lang").alias("l"), F.col("source").alias("s"), *(c.alias(n) for n, c in key.items()))
    named = _for_joins(named)
    same = F.col("stats.lang").eqNullSafe(F.col("l")) & F.col("stats.source").eqNullSafe(F.col("s"))
    rows = (stats.alias("stats").filter("not base_failed").join(named, same)
            .select("stats.id", *stats.columns[3:], named.lang, named.pool, *(c.alias(f) for f, c in zip(FEATURES, features, strict=True)))
            .checkpoint())
    out = [F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    near = F.col("distance") <= chi2_limit(share, len(FEATURES))
    judged = _distance(rows, robust_estimates(rows)).select(*out, near.alias("kept"))
    return judged.union(stats.filter("base_failed").select(*out, F.lit(False)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdicts for every whole text of ``documents``."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
