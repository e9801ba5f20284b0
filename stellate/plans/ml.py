"""Learned models over the retail tables, trained and applied with Spark ML.

Text models use a tokenizer, feature hashing and IDF, so no vocabulary is
collected on the driver. Holdout splits hash a row identity with a seed, so a
split is fixed by its seed and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import SENTIMENT_LABELS
from ..sources.raw import read_source
from ..sources.sinks import new_run_id
from .analytics import customer_rfm
from ..operators.keys import gap_free_key
from ..session import checkpoint_dir
from .retail import clean_posts

DEFAULT_SEED = 42
HOLDOUT_SHARE = 0.2
#: Users and items that one task scores against each other.
USERS_IN_PART = 1 << 14
ITEMS_IN_PART = 1 << 17
#: Users whose scores a task holds at once, 64 MB at most.
SCORED_AT_ONCE = 128
#: Rows of the grid in which the scores of a user are looked through.
GRID = 64


def holdout_flag(identity, seed: int = DEFAULT_SEED, share: float = HOLDOUT_SHARE):
    """True for the seeded ``share`` of identities held out from training."""
    return (F.abs(F.xxhash64(identity, F.lit(seed))) % 10000) < int(share * 10000)


def _text_features(text_col: str, num_features: int = 1 << 18) -> list:
    return [RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=2)]


FIGURES = "seed long, holdout_metric double, baseline_metric double"


@dataclass
class TrainedModel:
    """A fitted pipeline with its quality on rows held out from training, and that of the plainest guess."""

    model: PipelineModel
    seed: int
    holdout_metric: float
    baseline_metric: float

    def save(self, path: str) -> None:
        """Store the pipeline and then, as the sign that it is whole, its seed and figures."""
        self.model.write().save(f"{path}/model")
        spark = SparkSession.active()
        spark.createDataFrame([(self.seed, self.holdout_metric, self.baseline_metric)], FIGURES).coalesce(1).write.parquet(f"{path}/figures")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedModel:
        figures = spark.read.schema(FIGURES).parquet(f"{path}/figures").first()
        return cls(PipelineModel.load(f"{path}/model"), *figures)


def _model_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/models/{name}/{new_run_id()}"


# --- sentiment of posts --------------------------------------------------------------------------

def _labelled_posts(posts: DataFrame) -> DataFrame:
    cleaned = clean_posts(posts).filter(F.col("social_id").isNotNull())
    label_index = F.array_position(F.array(*[F.lit(x) for x in SENTIMENT_LABELS]), F.col("sentiment")) - 1
    return cleaned.withColumn("label", label_index.cast("double"))


def train_sentiment_classifier(posts: DataFrame, seed: int = DEFAULT_SEED) -> tuple[TrainedModel, DataFrame]:
    """Fit a multinomial logistic regression on post text; returns the model and the unlabelled posts."""
    rows = _labelled_posts(posts)
    labelled = rows.filter(F.col("sentiment").isNotNull() & F.col("content_clean").isNotNull())
    labelled = labelled.withColumn("_holdout", holdout_flag(F.col("social_id"), seed))
    train, test = labelled.filter(~F.col("_holdout")), labelled.filter(F.col("_holdout"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[*_text_features("content_clean"), lr]).fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
    majority = (train.groupBy("label").count().orderBy(F.desc("count")).first() or [None, 0])[1]
    baseline = majority / max(train.count(), 1)
    has_label = rows.groupBy("social_id").agg(F.max(F.col("sentiment").isNotNull().cast("int")).alias("_labelled"))
    unlabelled = (rows.filter(F.col("content_clean").isNotNull()).join(has_label, "social_id")
                  .filter(F.col("_labelled") == 0).dropDuplicates(["social_id"]))
    return TrainedModel(model, seed, acc, baseline), unlabelled


def post_sentiment_classifier(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, store: str | None = None) -> DataFrame:
    """Predicted sentiment and confidence for every post identity that has no usable label.

    The model and its figures are stored at ``store``, by default a new folder of the shared checkpoint folder.
    """
    trained, unlabelled = train_sentiment_classifier(read_source(spark, root, "social_media"), seed)
    trained.save(store or _model_folder(spark, "post_sentiment"))
    scored = trained.model.transform(unlabelled)
    names = F.array(*[F.lit(x) for x in SENTIMENT_LABELS])
    return scored.select("social_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias(
        "predicted_sentiment"), F.array_max(vector_to_array("probability")).alias("confidence"))


# --- ratings of reviews --------------------------------------------------------------------------

def _review_rows(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_text", F.col("review_text")).filter(
        F.col("_text").isNotNull() & (F.trim(F.regexp_replace("_text", r"\s", " ")) != ""))


def train_rating_predictor(reviews: DataFrame, seed: int = DEFAULT_SEED) -> TrainedModel:
    """Fit a ridge regression of the star rating on review text; reports holdout and mean-baseline MAE."""
    rows = _review_rows(reviews).filter(F.col("rating").between(1, 5)).withColumn(
        "label", F.col("rating").cast("double"))
    identity = F.concat_ws("|", *[F.col(c).cast("string") for c in ("product_id", "customer_id", "timestamp",
                                                                     "rating", "review_text")])
    rows = rows.withColumn("_holdout", holdout_flag(identity, seed))
    train, test = rows.filter(~F.col("_holdout")), rows.filter(F.col("_holdout"))
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=50)
    model = Pipeline(stages=[*_text_features("_text"), lin]).fit(train)
    mean = train.agg(F.avg("label")).first()[0] or 3.0
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    scored = model.transform(test)
    mae = scored.agg(F.avg(F.abs(clipped - F.col("label")))).first()[0] or 0.0
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("label")))).first()[0] or 0.0
    return TrainedModel(model, seed, mae, base)


def review_rating_predictor(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, store: str | None = None) -> DataFrame:
    """Predicted rating in [1, 5] for every review that has text but no rating.

    The model and its figures are stored at ``store``, by default a new folder of the shared checkpoint folder.
    """
    reviews = read_source(spark, root, "reviews")
    trained = train_rating_predictor(reviews, seed)
    trained.save(store or _model_folder(spark, "review_rating"))
    todo = _review_rows(reviews).filter(F.col("rating").isNull())
    scored = trained.model.transform(todo)
    return scored.select("product_id", "customer_id", "timestamp",
                         F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"))


# --- recommendations, segments, forecast ---------------------------------------------------------

def _best_of(k: int):
    """The ``k`` best new items of each user, of the items in one part."""
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        items, out = items.sort_by("item"), []
        ids = items.column("item").to_numpy()
        # items are taken as a grid: the k-th best of the columns' best scores is a floor under the k-th best score
        width = -(-len(ids) // GRID)
        factors, scores = _matrix(items).T, np.full((SCORED_AT_ONCE, GRID * width), -np.inf, np.float32)
        for at in range(0, users.num_rows if len(ids) else 0, SCORED_AT_ONCE):
            part = users.slice(at, SCORED_AT_ONCE).combine_chunks()
            score = scores[: part.num_rows]
            np.matmul(_matrix(part), factors, out=score[:, : len(ids)])
            known = part.column("known").combine_chunks()
            row, item = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy()), known.flatten().to_numpy()
            place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
            here = ids[place] == item
            score[row[here], place[here]] = -np.inf
            best = score.reshape(-1, GRID, width).max(axis=1)
            floor = np.partition(best, width - k, axis=1)[:, width - k] if width > k else np.full(len(best), -np.inf, np.float32)
            row, column = np.nonzero(best >= floor[:, None])
            place = column[:, None] + width * np.arange(GRID)
            found = score[row[:, None], place]
            keep = (found >= floor[row][:, None]) & (found > -np.inf)
            row, place, found = np.broadcast_to(row[:, None], keep.shape)[keep], place[keep], found[keep]
            order = np.lexsort((place, -found, row))
            row = row[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, order = row[first], order[first]
            out.append((part.column("user").to_numpy()[row], ids[place[order]], found[order].astype(np.float64)))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float64()), strict=True)],
                        names=["user", "item", "score"])
    return run


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("features").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def best_matches(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``(user, item, score)``: for each user at least the ``k`` items of the highest score that the user does not know yet.

    ``users`` has ``id``, ``features`` and ``known`` (item ids), ``items`` has ``id`` and ``features``; ids are numbered
    without large gaps. Every user is scored against every item, each task taking a part of both. A user gets up to ``k``
    items from every part of the items.
    """
    parts = lambda df, size: (df.agg(F.max("id")).first()[0] or 0) // size
    user_parts, item_parts = parts(users, USERS_IN_PART), parts(items, ITEMS_IN_PART)
    every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    left = users.select(F.col("id").alias("user"), "features", "known", F.floor(F.col("id") / USERS_IN_PART).cast("int").alias("user_part"),
                        every(item_parts).alias("item_part"))
    right = items.select(F.col("id").alias("item"), "features", F.floor(F.col("id") / ITEMS_IN_PART).cast("int").alias("item_part"),
                         every(user_parts).alias("user_part"))
    keys = ["user_part", "item_part"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_best_of(k), "user int, item int, score double")


def product_recommendations(spark: SparkSession, root: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Top-``k`` products per customer from implicit-feedback ALS over purchases and reviews.

    Interaction strength is the number of distinct orders of the product plus
    the review rating, if any. Products the customer already bought are kept
    out of the recommendations.
    """
    checkpoint_dir(spark)
    orders = read_source(spark, root, "orders_data").filter(
        F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
    bought = orders.groupBy("CustomerID", "ProductID").agg(F.count_distinct("OrderID").cast("double").alias("_w"))
    reviewed = (read_source(spark, root, "reviews").filter(F.col("customer_id").isNotNull()
                                                           & F.col("product_id").isNotNull())
                .groupBy(F.col("customer_id").alias("CustomerID"), F.col("product_id").alias("ProductID"))
                .agg(F.avg(F.coalesce(F.col("rating"), F.lit(3))).cast("double").alias("_w")))
    inter = bought.unionByName(reviewed).groupBy("CustomerID", "ProductID").agg(F.sum("_w").alias("strength"))
    # the estimator takes 32-bit ids, so customers and products are numbered
    users = gap_free_key(inter.select("CustomerID").distinct(), ["CustomerID"], "user").checkpoint()
    items = gap_free_key(inter.select("ProductID").distinct(), ["ProductID"], "item").checkpoint()
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(inter.join(users, "CustomerID").join(items, "ProductID").select("user", "item", "strength"))
    own = (bought.join(users, "CustomerID").join(items, "ProductID").groupBy(F.col("user").cast("int").alias("id"))
           .agg(F.collect_list(F.col("item").cast("int")).alias("known")))
    customers = model.userFactors.join(own, "id", "left").withColumn("known", F.coalesce("known", F.array().cast("array<int>")))
    by_score = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (best_matches(customers, model.itemFactors, k).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
            .join(users, "user").join(items, "item").select("CustomerID", "ProductID", "score", "rank"))


def customer_segments(spark: SparkSession, root: str, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """K-means segments over standardized recency, frequency, spend and web activity."""
    rfm = customer_rfm(spark, root)
    web = (read_source(spark, root, "weblogs").filter(F.col("user_id").isNotNull())
           .groupBy(F.col("user_id").alias("CustomerID")).agg(F.count(F.lit(1)).alias("web_events")))
    feats = rfm.join(web, "CustomerID", "left").select(
        "CustomerID", F.col("recency_days").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.col("web_events"), F.lit(0)).cast("double").alias("web_events"))
    cols = ["recency_days", "frequency", "monetary", "web_events"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    out = pipe.fit(feats).transform(feats)
    return out.select("CustomerID", F.col("segment").cast("int"), *cols)


def product_demand_forecast(spark: SparkSession, root: str, horizon_weeks: int = 13) -> DataFrame:
    """Weekly units per product for the next ``horizon_weeks``, from a linear trend.

    The trend is a least-squares line over all weeks from the first order of any product to the last, with weeks
    without sales counted as zero. The zero weeks are never materialized: the sums of the normal equations over
    all weeks are known in closed form, so only weeks with sales are aggregated.
    """
    orders = read_source(spark, root, "orders_data").filter(
        F.col("ProductID").isNotNull() & F.col("OrderDate").isNotNull()).select(*[
            "OrderID", "OrderDate", "CustomerID", "ProductID", "Quantity", "TotalAmount", "PaymentMethod"]).distinct()
    weekly = orders.groupBy("ProductID", F.date_trunc("week", "OrderDate").cast("date").alias("week")).agg(
        F.sum(F.col("Quantity").cast("double")).alias("units"))
    span = weekly.agg(F.min("week").alias("_first"), F.max("week").alias("_last")).withColumn("_k", F.lit(0))
    w = weekly.withColumn("_k", F.lit(0)).join(F.broadcast(span), "_k").withColumn(
        "x", (F.datediff("week", "_first") / 7).cast("double"))
    n = F.col("n")
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    fit = w.groupBy("ProductID").agg(F.sum("units").alias("sy"), F.sum(F.col("x") * F.col("units")).alias("sxy"),
                                     F.first("_last").alias("_last"),
                                     (F.datediff(F.first("_last"), F.first("_first")) / 7 + 1).cast("double").alias("n"))
    spread = n * sxx - sx * sx
    slope = F.when(spread > 0, (n * F.col("sxy") - sx * F.col("sy")) / spread).otherwise(0.0)
    intercept = (F.col("sy") - slope * sx) / n
    steps = fit.select("ProductID", "_last", "n", slope.alias("slope"), intercept.alias("intercept"),
                       F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("h"))
    return steps.select(
        "ProductID", F.date_add("_last", F.col("h") * 7).alias("week_start"), F.col("h").alias("horizon"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.col("h") + n - 1))
        .alias("forecast_units"))
