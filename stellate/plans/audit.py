"""Audits of the histories and raw sources: integrity laws, change summaries, stale resends,
orphan references and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.history import flag_check_changes, flag_timestamp_changes
from ..operators.running import totals_as_of
from ..sources.raw import read_source
from ..sources.schemas import RAW_SCHEMAS
from . import erp, retail

HISTORY_KEYS = {
    "retail_customer_history": "CustomerID", "retail_product_history": "ProductID",
    "erp_address_history": "AddressID", "erp_customer_history": "CustomerID", "erp_product_history": "ProductID",
    "erp_product_model_history": "ProductModelID", "erp_order_line_history": "SalesOrderDetailID",
    "erp_order_header_history": "SalesOrderID",
}


def all_histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        "retail_customer_history": retail.retail_customer_history(spark, root),
        "retail_product_history": retail.retail_product_history(spark, root),
        "erp_address_history": erp.erp_address_history(spark, root),
        "erp_customer_history": erp.erp_customer_history(spark, root),
        "erp_product_history": erp.erp_product_history(spark, root),
        "erp_product_model_history": erp.erp_product_model_history(spark, root),
        "erp_order_line_history": erp.erp_order_line_history(spark, root),
        "erp_order_header_history": erp.erp_order_header_history(spark, root),
    }


def integrity_counts(history: DataFrame, key: str) -> DataFrame:
    """Type-2 laws of one history as counts; a correct history has zeros in the last four.

    Overlapping pairs are counted with a sweep instead of pairing versions: for
    each version, the versions of its key that started earlier (or at the same
    time, earlier in the sweep) and are still open at its start. Empty or
    inverted intervals overlap nothing.
    """
    h = history.select(F.col(key).alias("k"), "valid_from", "valid_to")
    w = Window.partitionBy("k").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    positive = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    starts = h.filter(positive).select("k", F.col("valid_from").alias("t"), F.lit(1).alias("kind"))
    ends = (h.filter(positive & F.col("valid_to").isNotNull())
            .select("k", F.col("valid_to").alias("t"), F.lit(0).alias("kind")))
    sweep = Window.partitionBy("k").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).select(
        "k", "kind", (F.sum(F.col("kind")).over(sweep) - F.sum(1 - F.col("kind")).over(sweep)).alias("_active"))
    overlaps = events.filter(F.col("kind") == 1).agg(F.sum(F.coalesce("_active", F.lit(0))).alias("overlaps"))
    per_key = (h.withColumn("_gap", F.lag("valid_from").over(w).isNotNull()
                            & ~F.lag("valid_to").over(w).eqNullSafe(F.col("valid_from")))
               .groupBy("k").agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("valid_to").isNull()).alias("_open"),
                                 F.count_if("_gap").alias("_gaps"),
                                 F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("_bad")))
    totals = per_key.agg(
        F.sum("_n").alias("versions"), F.count(F.lit(1)).alias("keys"), F.sum("_open").alias("open_versions"),
        F.count_if(F.col("_open") != 1).alias("keys_without_one_open"), F.sum("_gaps").alias("gaps"),
        F.sum("_bad").alias("bad_intervals"))
    one = F.lit(0).alias("_k")
    return (totals.select("*", one).join(overlaps.select("*", one), "_k")
            .select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
                "versions", "keys", "open_versions", "keys_without_one_open", "overlaps", "gaps", "bad_intervals")]))


def history_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    parts = [integrity_counts(df, HISTORY_KEYS[name]).select(F.lit(name).alias("history"), "*")
             for name, df in all_histories(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flagged_sources(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str]]:
    """Every snapshot source's folded rows marked new / changed / ignored (ERP: equal or stale)."""
    out = {
        "customers_data": (flag_check_changes(
            read_source(spark, root, "customers_data").select(*retail.CUSTOMER_COLUMNS, "extracted_at"),
            "CustomerID", retail.CUSTOMER_TRACKED), "CustomerID"),
        "products_data": (flag_check_changes(
            read_source(spark, root, "products_data").select(*retail.PRODUCT_COLUMNS, "extracted_at"),
            "ProductID", retail.PRODUCT_TRACKED), "ProductID"),
    }
    for source, (key, prepare, columns) in erp.ERP_HISTORIES.items():
        prepared = prepare(read_source(spark, root, source)).select(*columns, "extracted_at")
        out[source] = (flag_timestamp_changes(prepared, key), key)
    return out


def snapshot_change_summary(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for source, (flagged, _key) in flagged_sources(spark, root).items():
        s = F.col("_status")
        parts.append(flagged.groupBy("extracted_at").agg(
            F.count(F.lit(1)).alias("keys"), F.count_if(s == "new").alias("new_keys"),
            F.count_if(s == "changed").alias("changed_keys"),
            F.count_if(s.isin("ignored", "equal", "stale")).alias("ignored_keys"))
            .select(F.lit(source).alias("source"), "extracted_at", "keys", "new_keys", "changed_keys",
                    "ignored_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erp_stale_resends(spark: SparkSession, root: str) -> DataFrame:
    """ERP extract rows ignored because their ModifiedDate is older than the open version."""
    parts = []
    for source, (flagged, key) in flagged_sources(spark, root).items():
        if source in erp.ERP_HISTORIES:
            parts.append(flagged.filter(F.col("_status") == "stale").select(
                F.lit(source).alias("source"), F.col(key).cast("bigint").alias("key_id"), "extracted_at",
                "ModifiedDate", F.col("_open_from").alias("open_valid_from")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return build_price_changes(retail.retail_product_history(spark, root))


def build_price_changes(history: DataFrame) -> DataFrame:
    """Versions of a product whose price differs from that of the version before."""
    w = Window.partitionBy("ProductID").orderBy("valid_from")
    pairs = history.select("ProductID", F.col("valid_from").alias("changed_at"),
                           F.lag("UnitPrice").over(w).alias("old_price"), F.col("UnitPrice").alias("new_price"),
                           F.lag("valid_from").over(w).alias("_prev"))
    changed = pairs.filter(F.col("_prev").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    pct = F.when(F.col("old_price") != 0, (F.col("new_price") - F.col("old_price")).cast("double")
                 / F.col("old_price").cast("double") * 100)
    return changed.select("ProductID", "changed_at", "old_price", "new_price", pct.alias("pct_change"))


def build_price_change_impact(changes: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Sales of a product in the ``days`` before and after each of its price changes.

    Sales are added up by product and day, and the running totals are read at the three ends of the two periods. Periods of one
    product may overlap, and each sale is still read once. Identical order rows count once.
    """
    change = F.to_date("changed_at")
    ends = {"start": F.date_sub(change, days + 1), "middle": F.date_sub(change, 1), "end": F.date_add(change, days - 1)}
    asked = changes.select("ProductID", F.explode(F.array(*ends.values())).alias("day"))
    by_day = (orders.select(*retail.ORDER_COLUMNS).distinct().groupBy("ProductID", F.col("OrderDate").alias("day"))
              .agg(F.sum("Quantity").alias("units"), F.sum("TotalAmount").cast("decimal(28,2)").alias("revenue")))
    totals = totals_as_of(by_day, asked, ["ProductID"], "day", ["units", "revenue"])
    out = changes.withColumns(ends)
    for end in ends:
        at = totals.select(F.col("ProductID").alias("_p"), F.col("day").alias("_d"), *(F.col(c).alias(f"{c}_{end}") for c in ("units", "revenue")))
        out = out.join(at, (F.col("ProductID") == F.col("_p")) & (F.col(end) == F.col("_d")), "left").drop("_p", "_d")
    out = out.fillna(0, [f"{c}_{end}" for c in ("units", "revenue") for end in ends])
    price = (F.col("new_price") - F.col("old_price")).cast("double") / F.col("old_price").cast("double")
    units = (F.col("units_after") - F.col("units_before")) / F.col("units_before")
    revenue = {f"revenue_{x}": (F.col(f"revenue_{b}") - F.col(f"revenue_{a}")).cast("decimal(28,2)")
               for x, a, b in (("before", "start", "middle"), ("after", "middle", "end"))}
    return (out.withColumns({"units_before": F.col("units_middle") - F.col("units_start"),
                             "units_after": F.col("units_end") - F.col("units_middle"), **revenue})
            .select("ProductID", "changed_at", "old_price", "new_price", "units_before", "units_after", *revenue,
                    F.when((F.col("old_price") != 0) & (F.col("units_before") != 0), units / price).alias("elasticity")))


def price_change_impact(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return build_price_change_impact(product_price_changes(spark, root), read_source(spark, root, "orders_data"), days)


# child table, reference column, parent table, parent key
RELATIONS = (
    ("orders_data", "ProductID", "products_data", "ProductID"),
    ("orders_data", "CustomerID", "customers_data", "CustomerID"),
    ("reviews", "product_id", "products_data", "ProductID"),
    ("reviews", "customer_id", "customers_data", "CustomerID"),
    ("weblogs", "user_id", "customers_data", "CustomerID"),
    ("erp_customer", "AddressID", "address", "AddressID"),
    ("salesorderheader", "CustomerID", "erp_customer", "CustomerID"),
    ("salesorderdetail", "SalesOrderID", "salesorderheader", "SalesOrderID"),
    ("salesorderdetail", "ProductID", "product", "ProductID"),
    ("product", "ProductModelID", "productmodel", "ProductModelID"),
)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References in raw tables that point to keys never delivered in any extract.

    Child references are counted per value first (map-side), so a hot value
    such as a guest account is one row when it meets the parent keys.
    """
    parts = []
    for child, col, parent, pkey in RELATIONS:
        refs = (read_source(spark, root, child).filter(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
        keys = read_source(spark, root, parent).select(F.col(pkey).alias("_v"), F.lit(True).alias("_known")).distinct()
        joined = refs.join(keys, "_v", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("orphan_rows")).select(F.lit(f"{child}.{col}->{parent}").alias("relation"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _profiled_as(kind: T.DataType) -> str:
    """The type in which a column's values are compared: the smallest that tells apart what their text does."""
    if isinstance(kind, (T.IntegralType, T.BooleanType)):
        return "bigint"
    return "timestamp_ntz" if isinstance(kind, (T.DateType, T.TimestampNTZType)) else "string"


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of one table.

    The table is unpivoted to (column, value) once and grouped by both, so equal values merge map-side. A task
    holds every distinct value of its rows until then, so numbers and times are not turned into their longer
    text, and columns go by their position.
    """
    kinds = ("bigint", "timestamp_ntz", "string")
    cells = [cell for at, field in enumerate(df.schema) for cell in (F.lit(at), *(
        (F.col(field.name) if kind == _profiled_as(field.dataType) else F.lit(None)).cast(kind) for kind in kinds))]
    values = df.select(F.stack(F.lit(len(df.columns)), *cells).alias("_at", *kinds)).groupBy("_at", *kinds).agg(
        F.count(F.lit(1)).alias("_rows"))
    is_null = F.col("bigint").isNull() & F.col("timestamp_ntz").isNull() & F.col("string").isNull()
    names = F.array(*(F.lit(name.lower()) for name in df.columns))
    return values.groupBy("_at").agg(
        F.sum("_rows").alias("row_count"), F.sum(F.when(is_null, F.col("_rows")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count")).select(
        F.lit(table).alias("table_name"), names[F.col("_at")].alias("column_name"), "row_count", "null_count",
        "distinct_count")


def raw_source_profile(spark: SparkSession, root: str) -> DataFrame:
    parts = [profile_table(read_source(spark, root, t), t) for t in RAW_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
