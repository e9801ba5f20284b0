"""Held-out quality of the learned models, and invariants of the ML outputs."""

import numpy as np
from pyspark.sql import functions as F

from stellate.plans import ml
from stellate.sources.raw import read_source
from tests.helpers import data_dir


def test_sentiment_classifier_beats_majority_label(spark):
    trained, _ = ml.train_sentiment_classifier(read_source(spark, data_dir("sf0.01"), "social_media"))
    assert trained.holdout_metric >= trained.baseline_metric + 0.2


def test_rating_predictor_beats_mean(spark):
    trained = ml.train_rating_predictor(read_source(spark, data_dir("sf0.01"), "reviews"))
    assert trained.holdout_metric <= 0.9 * trained.baseline_metric


def test_predictions_are_in_range(spark):
    root = data_dir("sf0.01")
    s = ml.post_sentiment_classifier(spark, root)
    assert s.filter(~F.col("predicted_sentiment").isin("positive", "negative", "neutral")
                    | ~F.col("confidence").between(0, 1)).count() == 0
    assert s.count() == s.select("social_id").distinct().count()
    r = ml.review_rating_predictor(spark, root)
    assert r.filter(~F.col("predicted_rating").between(1, 5)).count() == 0


def test_forecast_matches_least_squares_with_zero_weeks(spark):
    """The closed-form trend equals numpy's least-squares fit over a zero-filled weekly series."""
    import numpy as np
    root = data_dir("sf0.01")
    f = ml.product_demand_forecast(spark, root).filter("horizon = 1").orderBy(F.desc("forecast_units")).first()
    orders = read_source(spark, root, "orders_data").filter("OrderDate is not null and ProductID is not null") \
        .distinct().filter(F.col("ProductID") == f.ProductID)
    week = F.date_trunc("week", "OrderDate").cast("date")
    first, last = read_source(spark, root, "orders_data").filter("OrderDate is not null and ProductID is not null") \
        .agg(F.min(week), F.max(week)).first()
    weeks = {r[0]: r[1] for r in orders.groupBy(F.date_trunc("week", "OrderDate").cast("date"))
             .agg(F.sum("Quantity")).collect()}
    import datetime as dt
    n = (last - first).days // 7 + 1
    y = np.array([float(weeks.get(first + dt.timedelta(days=7 * i), 0)) for i in range(n)])
    slope, intercept = np.polyfit(np.arange(float(n)), y, 1)
    assert abs(max(0.0, intercept + slope * n) - f.forecast_units) < 1e-6


def test_best_matches_equal_a_full_ranking(spark, monkeypatch):
    """Parts of users and items, known items and equal scores change nothing, and no user needs more than k items of a part."""
    monkeypatch.setattr(ml, "USERS_IN_PART", 16)
    monkeypatch.setattr(ml, "ITEMS_IN_PART", 1000)
    rng, k = np.random.default_rng(5), 4
    users, items = (rng.integers(-3, 4, (n, 3)).astype(float) for n in (40, 1500))
    known = [sorted(rng.choice(1500, n, replace=False).tolist()) for n in [0, 1, 1498, 1500, *[300] * 36]]
    left = spark.createDataFrame([(i, u.tolist(), x) for i, (u, x) in enumerate(zip(users, known))], "id int, features array<float>, known array<int>")
    right = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(items)], "id int, features array<float>")
    got = {}
    for r in ml.best_matches(left, right, k).collect():
        got.setdefault(r.user, []).append((-r.score, r.item))
    assert max(map(len, got.values())) <= 2 * k
    for u, own in enumerate(known):
        want = sorted((-float(users[u] @ items[i]), i) for i in set(range(1500)) - set(own))[:k]
        assert sorted(got.get(u, []))[:k] == want


def test_recommendations_are_new_to_the_customer(spark):
    root = data_dir("sf0.001")
    recs = ml.product_recommendations(spark, root, k=5).collect()
    bought = {(r.CustomerID, r.ProductID) for r in read_source(spark, root, "orders_data").select("CustomerID", "ProductID").collect()}
    assert recs and not bought & {(r.CustomerID, r.ProductID) for r in recs}
    assert len({(r.CustomerID, r["rank"]) for r in recs}) == len(recs) and {r["rank"] for r in recs} == set(range(1, 6))
