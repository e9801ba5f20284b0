"""Warehouse jobs: the snapshot command, the retail and ERP builds and the quality run.

Each job writes its tables below a warehouse folder given by the caller (by
default a fresh folder under the session's shared checkpoint folder) and
returns a DataFrame listing what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import apply_by_check, apply_by_timestamp
from ..session import checkpoint_dir
from ..sources.raw import extract_times, read_source
from ..sources.sinks import append_log, new_run_id, read_log, table_refresh
from . import checks, erp, retail

# Snapshot sources: raw name -> (history name, key, rule, tracked columns or None, carried columns, prepare step)
SNAPSHOTS = {
    "customers_data": ("retail_customer_history", "CustomerID", "check", retail.CUSTOMER_TRACKED,
                       retail.CUSTOMER_COLUMNS, None),
    "products_data": ("retail_product_history", "ProductID", "check", retail.PRODUCT_TRACKED,
                      retail.PRODUCT_COLUMNS, None),
    **{src: (name, key, "timestamp", None, cols, prep) for src, name, (key, prep, cols) in [
        ("address", "erp_address_history", erp.ERP_HISTORIES["address"]),
        ("erp_customer", "erp_customer_history", erp.ERP_HISTORIES["erp_customer"]),
        ("product", "erp_product_history", erp.ERP_HISTORIES["product"]),
        ("productmodel", "erp_product_model_history", erp.ERP_HISTORIES["productmodel"]),
        ("salesorderdetail", "erp_order_line_history", erp.ERP_HISTORIES["salesorderdetail"]),
        ("salesorderheader", "erp_order_header_history", erp.ERP_HISTORIES["salesorderheader"])]},
}


def default_warehouse(spark: SparkSession, job: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"{job}-{new_run_id()}")


def fold_next_extract(spark: SparkSession, root: str, source: str, store: str, pending: list | None = None) -> dict | None:
    """Fold the first extract of ``source`` not yet folded into its stored history.

    The result's ``pending`` names the extracts after it. Handed to the next call, it saves looking for them in the
    source again.

    The next history is written whole to a new folder, never over the one being
    read; a log row naming the extract and folder is appended only after the
    write completes, so a stopped run resumes with the same extract and a
    folded extract is never folded twice. Beside each history go the raw rows
    without a key (``quarantine``), the keys that the extract holds different
    rows for (``conflicts``) and one row on how many keys were new, changed or
    left as they were (``changes``), in folders of the same name; see ``folded_beside``.
    """
    name, key, rule, tracked, columns, prepare = SNAPSHOTS[source]
    raw = read_source(spark, root, source)
    rows = prepare(raw) if prepare else raw.select(*columns, "extracted_at")
    log_path = f"{store}/{name}/_log"
    log = read_log(spark, log_path)
    done = {r["entry"]: r["path"] for r in log.collect()} if log is not None else {}
    pending = [t for t in (extract_times(rows) if pending is None else pending) if str(t) not in done]
    if not pending:
        return None
    t = pending[0]
    history = spark.read.parquet(done[max(done, key=lambda e: e)]) if done else None
    extract = rows.filter(F.col("extracted_at") == F.lit(t)).drop("extracted_at")
    if rule == "check":
        nxt = apply_by_check(history, extract, key, tracked, columns, t)
    else:
        nxt = apply_by_timestamp(history, extract, key, columns)
    version = f"v={len(done) + 1:05d}-{new_run_id()}"
    path = f"{store}/{name}/{version}"
    nxt.write.parquet(path)
    whole = raw.filter(F.col("extracted_at") == F.lit(t))
    whole.filter(F.col(key).isNull()).write.parquet(f"{store}/{name}/quarantine/{version}")
    (whole.filter(F.col(key).isNotNull()).distinct().groupBy(key, "extracted_at").agg(F.count(F.lit(1)).alias("rows"))
     .filter("rows > 1").write.parquet(f"{store}/{name}/conflicts/{version}"))
    _change_summary(spark, source, t, extract.select(key), history, spark.read.parquet(path)).write.parquet(
        f"{store}/{name}/changes/{version}")
    append_log(spark, log_path, str(t), path)
    return {"history": name, "source": source, "extracted_at": t, "path": path, "pending": pending[1:]}


def _change_summary(spark: SparkSession, source: str, t, keys: DataFrame, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """What a fold did, from the versions before and after it: a key has one open version, and a change adds another."""
    def versions(history: DataFrame | None) -> tuple[int, int]:
        return tuple(history.agg(F.count(F.lit(1)), F.count_if(F.col("valid_to").isNull())).first()) if history is not None else (0, 0)

    (all_before, open_before), (all_after, open_after) = versions(before), versions(after)
    held, new = keys.dropna().distinct().count(), open_after - open_before
    changed = all_after - all_before - new
    return spark.createDataFrame([(source, t, held, new, changed, held - new - changed)],
                                 "source string, extracted_at timestamp_ntz, keys long, new_keys long, changed_keys long, "
                                 "ignored_keys long").coalesce(1)


def folded_beside(spark: SparkSession, store: str, history: str, kind: str) -> DataFrame | None:
    """The ``quarantine``, ``conflicts`` or ``changes`` rows of every folded extract, or None before the first.

    The history's log decides which folders count, so a fold that was stopped and done again adds no rows.
    """
    log = read_log(spark, f"{store}/{history}/_log")
    versions = [r["path"].rsplit("/", 1)[1] for r in log.select("path").distinct().collect()] if log is not None else []
    return spark.read.parquet(*(f"{store}/{history}/{kind}/{v}" for v in versions)) if versions else None


def warehouse_snapshot_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The snapshot command: fold the next extract of all eight sources, each history written anew."""
    store = store or default_warehouse(spark, "snapshots")
    done = [r for r in (fold_next_extract(spark, root, s, store) for s in SNAPSHOTS) if r]
    schema = "history string, source string, extracted_at timestamp_ntz, path string"
    return spark.createDataFrame([(r["history"], r["source"], r["extracted_at"], r["path"]) for r in done], schema)


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str) -> DataFrame:
    run_id = new_run_id()
    rows = []
    for name, df in tables.items():
        path = table_refresh(df, f"{warehouse}/{name}", run_id)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def stored_social_posts(spark: SparkSession, target: str) -> DataFrame | None:
    """The posts of all finished loads, or None before the first. The log decides which folders count."""
    log = read_log(spark, f"{target}/_log")
    paths = [r["path"] for r in log.select("path").distinct().collect()] if log is not None else []
    return spark.read.parquet(*paths) if paths else None


def load_social_posts(spark: SparkSession, posts: DataFrame, target: str) -> int:
    """Insert-only load of every arrival day not yet loaded, in one catch-up batch.

    Each load writes a folder of its own and then its days to the log, in one file. A load that stops in between
    leaves a folder that no reader opens, and the next one loads the same days again. Within the catch-up,
    each identity keeps the rows of its first new day, exactly as loading the days one by one would.
    """
    log, stored = read_log(spark, f"{target}/_log"), stored_social_posts(spark, target)
    loaded = {r["entry"] for r in log.collect()} if log is not None else set()
    enriched = retail.enrich_posts(posts)
    new = enriched.filter(~F.col("load_day").cast("string").isin(list(loaded))) if loaded else enriched
    days = sorted(str(r[0]) for r in new.select("load_day").distinct().collect())
    if days:
        batch = retail.build_social_enriched_from(new, first_load=not loaded)
        if stored is not None:
            batch = batch.join(stored.select("social_id").distinct(), "social_id", "left_anti")
        path = f"{target}/load={new_run_id()}"
        batch.write.parquet(path)
        append_log(spark, f"{target}/_log", days[0], path, tuple(days[1:]))
    return len(days)


def retail_model_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Histories, then every retail dimension and fact in dependency order, each written to its table."""
    warehouse = warehouse or default_warehouse(spark, "retail")
    orders = read_source(spark, root, "orders_data")
    reviews = read_source(spark, root, "reviews")
    first = _write_all(spark, {
        "customer_history": retail.build_customer_history(read_source(spark, root, "customers_data")),
        "product_history": retail.build_product_history(read_source(spark, root, "products_data")),
        "dim_date": retail.build_dim_date(orders)}, warehouse)
    paths = {r["table"]: r["path"] for r in first.collect()}
    load_social_posts(spark, read_source(spark, root, "social_media"), f"{warehouse}/social_enriched")
    enriched = stored_social_posts(spark, f"{warehouse}/social_enriched")
    second = _write_all(spark, {
        "dim_social_media": retail.clean_posts(read_source(spark, root, "social_media")),
        "platform_sentiments": retail.build_platform_sentiments(enriched),
        "review_summary": retail.build_review_summary(reviews),
        "web_traffic": retail.build_web_traffic(read_source(spark, root, "weblogs")),
        "fact_sales": retail.build_fact_sales(orders, reviews, spark.read.parquet(paths["product_history"]),
                                              spark.read.parquet(paths["dim_date"]))}, warehouse)
    social = spark.createDataFrame([("social_enriched", f"{warehouse}/social_enriched", enriched.count())],
                                   "table string, path string, rows bigint")
    return first.unionByName(social).unionByName(second)


def erp_model_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Six histories, then the customer, product and order marts and the sales fact."""
    warehouse = warehouse or default_warehouse(spark, "erp")
    first = _write_all(spark, {f"{name}": erp.build_history(src, read_source(spark, root, src))
                               for src, (name, *_rest) in SNAPSHOTS.items() if src in erp.ERP_HISTORIES}, warehouse)
    h = {r["table"]: spark.read.parquet(r["path"]) for r in first.collect()}
    second = _write_all(spark, {
        "dim_customers": erp.build_dim_customers(h["erp_customer_history"], h["erp_address_history"]),
        "dim_product": erp.build_dim_product(h["erp_product_history"], h["erp_product_model_history"]),
        "dim_orders": erp.build_dim_orders(h["erp_order_line_history"], h["erp_product_history"],
                                           h["erp_order_header_history"]),
        "fact_sales": erp.build_erp_fact_sales(h["erp_order_line_history"], h["erp_order_header_history"])},
        warehouse)
    return first.unionByName(second)


def run_quality_report(spark: SparkSession, root: str, warehouse: str | None = None) -> tuple[DataFrame, bool]:
    """Build and store each checked model once, evaluate all rules on the stored tables and write the report.

    Returns the report and whether every rule passed.
    """
    warehouse = warehouse or default_warehouse(spark, "quality")
    written = _write_all(spark, checks.build_models(spark, root), warehouse)
    models = {r["table"]: spark.read.parquet(r["path"]) for r in written.collect()}
    path = table_refresh(checks.build_quality_report(models), f"{warehouse}/quality_report", new_run_id())
    report = spark.read.parquet(path)
    return report, report.filter(~F.col("passed")).limit(1).count() == 0
