"""The whole warehouse in one run: source views, stored histories, models built from them, and the declared tests.

Relations are built as soon as their inputs are there, several at a time. What is already stored from the same inputs stays, so a
stopped run goes on where it was, and a run without new data changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ..sources.manifest import Manifest, files_state
from ..sources.raw import register_bronze
from ..sources.schemas import RAW_SCHEMAS
from ..sources.sinks import read_log
from . import checks, erp, retail
from .jobs import SNAPSHOTS, default_warehouse, fold_next_extract, load_social_posts, stored_social_posts

#: Relations that are built at a time; each is a chain of Spark jobs with gaps that others fill.
AT_A_TIME = 6

# Model -> (inputs, how to build it from them). A model's inputs stand before it.
MODELS: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "retail_dim_date": (("orders_data",), retail.build_dim_date),
    "retail_dim_social_media": (("social_media",), retail.clean_posts),
    "retail_platform_sentiments": (("retail_social_enriched_load",), retail.build_platform_sentiments),
    "retail_review_summary": (("reviews",), retail.build_review_summary),
    "retail_web_traffic": (("weblogs",), retail.build_web_traffic),
    "retail_fact_sales": (("orders_data", "reviews", "retail_product_history", "retail_dim_date"), retail.build_fact_sales),
    "erp_dim_customers": (("erp_customer_history", "erp_address_history"), erp.build_dim_customers),
    "erp_dim_product": (("erp_product_history", "erp_product_model_history"), erp.build_dim_product),
    "erp_dim_orders": (("erp_order_line_history", "erp_product_history", "erp_order_header_history"), erp.build_dim_orders),
    "erp_fact_sales": (("erp_order_line_history", "erp_order_header_history"), erp.build_erp_fact_sales),
}
SOCIAL_LOAD = "retail_social_enriched_load"
REPORT = "quality_report"


def _fold_history(spark: SparkSession, root: str, source: str, manifest: Manifest) -> DataFrame:
    """Fold every extract that has arrived since the last run; the history's own log knows where to go on."""
    name, store = SNAPSHOTS[source][0], f"{manifest.folder}/histories"
    folded = fold_next_extract(spark, root, source, store)
    while folded and folded["pending"]:
        folded = fold_next_extract(spark, root, source, store, folded["pending"])
    log = read_log(spark, f"{store}/{name}/_log").collect()
    path = max(log, key=lambda r: r["entry"])["path"]
    return manifest.adopt(name, path)


def _load_social(spark: SparkSession, posts: DataFrame, manifest: Manifest) -> DataFrame:
    target = f"{manifest.folder}/{SOCIAL_LOAD}"
    load_social_posts(spark, posts, target)
    loads = sorted({r["path"] for r in read_log(spark, f"{target}/_log").select("path").distinct().collect()})
    return manifest.adopt(SOCIAL_LOAD, f"{loads[-1]} and {len(loads) - 1} before", stored_social_posts(spark, target))


def run_warehouse(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Bring the warehouse at ``store`` up to date with the raw tables at ``root`` and test it.

    Returns one row per relation: ``layer``, ``relation``, ``row_count`` and ``failed_rules``, the number of declared rules that
    it breaks, or null if none are declared. The raw tables become views of the session under their own names.
    """
    manifest, raw = Manifest(spark, store), register_bronze(spark, root, RAW_SCHEMAS)
    jobs: dict[str, Future[tuple[DataFrame, str]]] = {}
    raw_rows: dict[str, int] = {}

    def raw_table(name: str) -> tuple[DataFrame, str]:
        state, raw_rows[name] = files_state(raw[name])
        return raw[name], state

    def history(source: str) -> tuple[DataFrame, str]:
        return _fold_history(spark, root, source, manifest), manifest.state(SNAPSHOTS[source][0])

    def social() -> tuple[DataFrame, str]:
        return _load_social(spark, raw["social_media"], manifest), manifest.state(SOCIAL_LOAD)

    def model(name: str) -> tuple[DataFrame, str]:
        inputs, build = MODELS[name]
        tables, states = zip(*(jobs[i].result() for i in inputs), strict=True)
        return manifest.table(name, " | ".join(states), lambda: build(*tables)), manifest.state(name)

    # a job waits only for jobs that were handed in before it, so the threads cannot all wait
    with ThreadPoolExecutor(AT_A_TIME) as pool:
        jobs |= {name: pool.submit(raw_table, name) for name in raw}
        jobs |= {SNAPSHOTS[source][0]: pool.submit(history, source) for source in SNAPSHOTS}
        jobs[SOCIAL_LOAD] = pool.submit(social)
        for name in MODELS:
            jobs[name] = pool.submit(model, name)
        built = {name: job.result() for name, job in jobs.items()}

    checked = {f"retail_{name}": name for name in checks.RULES}
    report = manifest.table(REPORT, " | ".join(built[r][1] for r in checked), lambda: checks.build_quality_report(
        {name: built[relation][0] for relation, name in checked.items()}))
    failed = {r["model"]: r["count"] for r in report.filter("not passed").groupBy("model").count().collect()}
    silver = {SNAPSHOTS[source][0] for source in SNAPSHOTS}
    rows = [("bronze", name, raw_rows[name], None) for name in raw]
    rows += [("silver" if name in silver else "gold", name, manifest.row_count(name),
              failed.get(checked[name], 0) if name in checked else None) for name in built if name not in raw]
    return spark.createDataFrame(rows, "layer string, relation string, row_count long, failed_rules long")


def warehouse_full_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Build and test the whole warehouse, by default in a new folder of the shared checkpoint folder."""
    return run_warehouse(spark, root, store or default_warehouse(spark, "warehouse"))
