"""Customer records, order documents, carts and visits, worked out by hand on small, made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stellate.plans import audit, customers, erp, erp_reports, ml, web
from stellate.sources.raw import read_source
from stellate.sources.schemas import RAW_SCHEMAS

from .helpers import data_dir, spark_rows

T = lambda text: dt.datetime.fromisoformat(text)


def test_golden_record_merges_contact_data_and_totals(spark):
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "CustomerID long, cluster_id long")
    history = spark.createDataFrame([
        (1, "Ann", "a@x", None, T("2020-01-01")), (1, "Anne", " ", None, T("2021-01-01")), (2, "Anna", "b@x", "Rome", T("2021-01-01")),
        (2, "\t", None, "\n", T("2022-01-01")), (3, " Bo ", None, "", T("2020-01-01"))],
        "CustomerID long, CustomerName string, Email string, Location string, valid_from timestamp_ntz")
    day = dt.date(2024, 5, 1)
    line = (10, day, 1, 7, 1, 5, "card")
    orders = spark.createDataFrame([line, line, (10, day, 2, 8, 1, 6, "card"), (11, None, 2, 8, 1, None, None), (12, day, 9, 8, 1, 9, None),
                                    (13, day, None, 8, 1, 9, None)], RAW_SCHEMAS["orders_data"].simpleString()[7:-1].replace("decimal(18,2)", "int")) \
        .withColumn("TotalAmount", F.col("TotalAmount").cast("decimal(18,2)"))
    reviews = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (None, "x")], "customer_id long, review_text string")
    clicks = spark.createDataFrame([(2, "/a"), (2, "/b"), (4, "/a")], "user_id long, page string")
    got = sorted(spark_rows(customers.build_golden_record(clusters, history, orders, reviews, clicks)))
    assert got == [(1.0, 2.0, "Anne", "b@x", "Rome", 2.0, 11.0, "2024-05-01", 2.0, 2.0),
                   (3.0, 1.0, " Bo ", None, None, 0.0, None, None, 0.0, 0.0)]


def test_each_known_customers_orders_count_in_one_record(spark):
    root = data_dir("sf0.01")
    records = customers.customer_golden_record(spark, root)
    orders = read_source(spark, root, "orders_data").distinct()
    known = orders.join(read_source(spark, root, "customers_data").select("CustomerID").distinct(), "CustomerID")
    assert records.agg(F.sum("revenue")).first()[0] == known.agg(F.sum("TotalAmount")).first()[0]
    assert records.count() == records.select("cluster_id").distinct().count()


def test_repurchase_chances_rank_and_add_up(spark):
    root, as_of = data_dir("sf0.01"), dt.date(2024, 10, 1)
    orders = read_source(spark, root, "orders_data")
    got = {r.CustomerID: r.probability for r in customers.customer_repurchase_predictor(spark, root).collect()}
    after = {r[0] for r in orders.filter(F.col("OrderDate").between(as_of, as_of + dt.timedelta(days=89))).select("CustomerID").distinct().collect()}
    yes, no = [p for c, p in got.items() if c in after], [p for c, p in got.items() if c not in after]
    wins = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert len(got) == orders.filter(F.col("OrderDate") < as_of).select("CustomerID").dropna().distinct().count()
    assert wins >= 0.55, wins
    assert abs(sum(got.values()) / len(got) - len(yes) / len(got)) <= 0.05, (sum(got.values()) / len(got), len(yes) / len(got))
    early = customers.build_repurchase_predictor(orders.filter(F.col("OrderDate") < as_of), as_of)
    assert all(abs(got[r.CustomerID] - r.probability) < 1e-9 for r in early.collect())


def test_repurchase_without_earlier_answers(spark):
    rows = spark.createDataFrame([(1, dt.date(2024, 9, 20)), (None, None)], "CustomerID long, OrderDate date")
    got = customers.build_repurchase_predictor(rows, dt.date(2024, 10, 1)).collect()
    assert [tuple(r) for r in got] == [(1, 0.5)]
    assert customers.build_repurchase_predictor(rows, dt.date(2020, 1, 1)).count() == 0


def test_order_documents_hold_every_line_once_and_read_back(spark, scratch_dir):
    root = data_dir("sf0.01")
    docs = erp_reports.erp_order_documents(spark, root).checkpoint()
    heads = erp.erp_order_header_history(spark, root).filter("valid_to is null")
    lines = erp.erp_order_line_history(spark, root).filter("valid_to is null").join(heads.select("SalesOrderID"), "SalesOrderID")
    held = docs.select(F.explode("lines").alias("l")).select("l.SalesOrderDetailID")
    assert docs.count() == heads.count() == docs.select("SalesOrderID").distinct().count()
    assert sorted(r[0] for r in held.collect()) == sorted(r[0] for r in lines.select("SalesOrderDetailID").collect())
    assert docs.filter("lines is null").count() == 0
    erp_reports.export_order_documents(docs, f"{scratch_dir}/documents")
    back = spark.read.schema(docs.schema).json(f"{scratch_dir}/documents")
    assert back.exceptAll(docs).count() == docs.exceptAll(back).count() == 0


def test_order_documents_take_the_address_of_the_order_date(spark):
    money = ", ".join(f"{c} decimal(19,4)" for c in ("SubTotal", "TaxAmt", "Freight", "TotalDue"))
    none = [None] * 4
    heads = spark.createDataFrame([(1, "SO1", dt.date(2023, 5, 1), 5, *none, 10, 11, None), (2, "SO2", dt.date(2022, 1, 1), 5, *none, 10, None, None)],
                                  f"SalesOrderID long, SalesOrderNumber string, OrderDate date, CustomerID long, {money}, BillToAddressID long, "
                                  "ShipToAddressID long, valid_to timestamp_ntz")
    where = spark.createDataFrame([(10, "old", None, 1, "01", T("2022-06-01"), T("2023-05-01")), (10, "new", None, 1, "01", T("2023-05-01"), None)],
                                  "AddressID long, AddressLine string, City string, StateProvinceID long, PostalCode string, "
                                  "valid_from timestamp_ntz, valid_to timestamp_ntz")
    lines = spark.createDataFrame([(1, 9, 70, 1, None, None, None, None), (1, 8, 71, 2, None, None, None, None), (1, 8, 71, 1, None, None, None, T("2023-01-01"))],
                                  "SalesOrderID long, SalesOrderDetailID long, ProductID long, OrderQuantity int, UnitPrice decimal(19,2), "
                                  "UnitPriceDiscount decimal(19,2), TotalPrice decimal(38,0), valid_to timestamp_ntz")
    names = spark.createDataFrame([(70, "first", T("2022-01-01")), (70, "second", T("2023-01-01"))], "ProductID long, Name string, extracted_at timestamp_ntz")
    got = {r.SalesOrderID: r for r in erp_reports.build_order_documents(heads, lines, where, names).collect()}
    assert got[1].bill_to.AddressLine == "new" and got[1].ship_to is None and got[2].bill_to is None and got[2].lines == []
    assert [(x.SalesOrderDetailID, x.ProductName, x.OrderQuantity) for x in got[1].lines] == [(8, None, 2), (9, "second", 1)]


def test_visits_before_an_order(spark):
    click = lambda user, page, action, ts, more="2024-01-09": (user, page, action, T(ts), T(more))
    clicks = spark.createDataFrame([
        click(1, "/product/42", "view", "2024-01-01 10:00"), click(1, "/product/42", "view", "2024-01-01 10:00"),
        click(1, "/Product/42/?x=/y", " Purchase\n", "2024-01-03 23:59"), click(1, "/product/42", None, "2024-01-03 23:59"),
        click(1, "/product/42//", "view", "2024-01-01 10:00"), click(1, "/product/042", "view", "2024-01-01 10:00"),
        click(1, "/product/421", "view", "2024-01-01 10:00"), click(1, "/product/42", "late", "2024-01-04 00:00"),
        click(2, "/product/42", "view", "2024-01-01 10:00"), click(None, "/product/42", "view", "2024-01-01 10:00"),
        click(1, "/product/99999999999999999999", "view", "2024-01-01 10:00")], RAW_SCHEMAS["weblogs"])
    day = dt.date
    rows = [(1, day(2024, 1, 3), 1, 42), (1, day(2024, 1, 3), 1, 42), (2, day(2024, 1, 2), 1, 42), (3, day(2023, 12, 31), 1, 42),
            (4, None, 1, 42), (5, day(2024, 1, 5), None, 42), (6, day(2024, 1, 5), 3, None)]
    orders = spark.createDataFrame(rows, "OrderID long, OrderDate date, CustomerID long, ProductID long")
    got = sorted((r.OrderID, r.activities, r.last_activity_ts, r.last_action) for r in web.build_sales_web_activity(orders, clicks).collect())
    third = (3, T("2024-01-03 23:59"), "purchase")
    assert got == [(1, *third), (1, *third), (2, 1, T("2024-01-01 10:00"), "view"), *((i, 0, None, None) for i in (3, 4, 5, 6))]


def test_overlapping_price_changes_and_missing_prices(spark):
    changes = spark.createDataFrame([(1, T("2024-01-10 12:00"), 10, 20), (1, T("2024-01-12"), 20, None), (2, T("2024-01-10"), 0, 5)],
                                    "ProductID long, changed_at timestamp_ntz, old_price int, new_price int") \
        .withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("old_price", "new_price")})
    sale = lambda day, units, amount, product=1, order=1: (order, dt.date(2024, 1, day), 5, product, units, amount, None)
    rows = [sale(6, 100, 100), sale(7, 4, 40), sale(9, -1, None), sale(9, -1, None), sale(10, 2, 40), sale(12, 1, 20), sale(13, 50, 50), sale(14, 7, 7), sale(15, 9, 9)]
    orders = spark.createDataFrame(rows, "OrderID long, OrderDate date, CustomerID long, ProductID long, Quantity int, TotalAmount int, "
                                   "PaymentMethod string").withColumn("TotalAmount", F.col("TotalAmount").cast("decimal(18,2)"))
    got = sorted(spark_rows(audit.build_price_change_impact(changes, orders, days=3).select(
        "ProductID", "changed_at", "units_before", "units_after", "revenue_before", "revenue_after", "elasticity")))
    assert got == [(1.0, "2024-01-10 12:00:00", 3.0, 3.0, 40.0, 60.0, 0.0), (1.0, "2024-01-12 00:00:00", 1.0, 58.0, 40.0, 77.0, None),
                   (2.0, "2024-01-10 00:00:00", 0.0, 0.0, 0.0, 0.0, None)]


def plain_carts(rows):
    """Abandoned carts by comparing every addition with all events of its user."""
    ev = {(u, t, p, a.strip().lower()) for u, p, a, t, _ in rows if u is not None and a}
    hour, out = dt.timedelta(hours=1), {}
    for u, t, p, a in ev:
        if a == "add_to_cart" and not any(v == u and t <= s <= t + hour and (b == "purchase" or b == a and s > t) for v, s, _, b in ev):
            out.setdefault((u, t), []).append(p)
    return {k: min((p for p in v if p is not None), default=None) for k, v in out.items()}


def test_stored_text_models_give_the_same_answers(spark, scratch_dir):
    root, store = data_dir("sf0.001"), f"{scratch_dir}/rating-model"
    predicted = ml.review_rating_predictor(spark, root, store=store)
    again = ml.TrainedModel.load(spark, store)
    assert again.seed == ml.DEFAULT_SEED and again.baseline_metric > 0
    todo = ml._review_rows(read_source(spark, root, "reviews")).filter("rating is null")
    scores = sorted(min(max(r[0], 1.0), 5.0) for r in again.model.transform(todo).select("prediction").collect())
    assert scores == sorted(r.predicted_rating for r in predicted.collect())
