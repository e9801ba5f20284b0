"""Click-stream reports against their reference SQL, plus checks of the sketch-based and graph queries."""

import math

import pytest
from pyspark.sql import functions as F

from stellate.operators.graph import pagerank
from stellate.plans import web, web_sql
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (web.web_sessions, web_sql.WEB_SESSIONS_SQL),
    (web.page_transitions, web_sql.PAGE_TRANSITIONS_SQL),
    (web.web_funnel_daily, web_sql.WEB_FUNNEL_DAILY_SQL),
    (web.daily_active_users, web_sql.DAILY_ACTIVE_USERS_SQL),
    (web.late_arrival_report, web_sql.LATE_ARRIVAL_REPORT_SQL),
    (web.sales_web_activity, web_sql.SALES_WEB_ACTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck(root), sql)


def test_sessions_split_hot_user_across_buckets(spark):
    """A user active every minute for days forms one session; a 31-minute pause splits it."""
    rows = [(1, "/a", "view", f"2024-01-0{1 + i // 1440} {(i % 1440) // 60:02d}:{i % 60:02d}:00") for i in range(2880)]
    rows.append((1, "/b", "view", "2024-01-03 00:29:00"))   # exactly 30 minutes after the last event: same session
    rows.append((1, "/c", "view", "2024-01-03 00:59:01"))   # more than 30 minutes later: new session
    df = spark.createDataFrame(rows, "user_id long, page string, action string, ts string").select(
        "user_id", "page", "action", F.to_timestamp_ntz("ts").alias("event_ts"))
    out = web.build_sessions(df).orderBy("session_start").collect()
    assert [(r.events, r.distinct_pages) for r in out] == [(2881, 2), (1, 1)]


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, page string, action string, ts string").select(
        "user_id", "page", "action", F.to_timestamp_ntz("ts").alias("event_ts"), F.to_timestamp_ntz("ts").alias("ingested_at"))


def test_sessions_go_on_over_midnight(spark):
    rows = [(1, "/a", "view", "2024-01-01 12:00:00"),      # far from midnight: complete within its day
            (1, "/b", "view", "2024-01-01 23:45:00"), (1, "/c", "Purchase ", "2024-01-02 00:15:00"),   # exactly 30 minutes
            (2, "/a", "view", "2024-01-01 23:45:00"), (2, "/c", "view", "2024-01-02 00:15:01"),        # a second more
            (3, None, "view", "2024-01-02 00:00:00"), (3, "/a", None, "2024-01-04 00:00:00"),          # a day without events
            (4, "/a", "view", None), (None, "/a", "view", "2024-01-01 12:00:00")]                      # in no session
    out = web.build_sessions(_events(spark, rows)).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, f"{r.session_start:%d %H:%M}", f"{r.session_end:%d %H:%M:%S}", r.events, r.distinct_pages, r.purchases)
            for r in out] == [
        (1, "01 12:00", "01 12:00:00", 1, 1, 0), (1, "01 23:45", "02 00:15:00", 2, 2, 1),
        (2, "01 23:45", "01 23:45:00", 1, 1, 0), (2, "02 00:15", "02 00:15:01", 1, 1, 0),
        (3, "02 00:00", "02 00:00:00", 1, 0, 0), (3, "04 00:00", "04 00:00:00", 1, 1, 0)]
    moves = web.build_page_transitions(_events(spark, rows)).collect()
    assert [tuple(r) for r in moves] == [("/b", "/c", 1)]


def test_sessions_remove_repeated_events_once(spark):
    sessions = web.web_sessions(spark, data_dir("sf0.01"))
    sessions.collect()
    assert "ReusedExchange" in sessions._jdf.queryExecution().executedPlan().toString()


def test_approximate_reports_within_bounds(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    exact = dict(con.execute("select page, count(distinct user_id) from weblogs where page is not null group by page")
                 .fetchall())
    for r in web.approx_distinct_visitors_per_page(spark, root).collect():
        assert abs(r.approx_users - exact[r.page]) <= max(0.08 * exact[r.page], 2)
    total = con.execute("select count(*) from weblogs where page is not null").fetchone()[0]
    counts = dict(con.execute("select page, count(*) from weblogs where page is not null group by page").fetchall())
    got = {r.page: r.approx_events for r in web.approx_top_pages(spark, root).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total and abs(v - counts[p]) <= 0.001 * total for p, v in got.items())
    amounts = {}
    for m, a in con.execute("""select date_trunc('month', OrderDate)::date, TotalAmount from orders_data
                               where OrderDate is not null and TotalAmount is not null""").fetchall():
        amounts.setdefault(m, []).append(float(a))
    for r in web.approx_order_amount_quantiles(spark, root).collect():
        values = sorted(amounts[r.month])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_visitors_are_dealt_so_that_no_task_holds_all_pages(spark, monkeypatch):
    monkeypatch.setattr(web, "SKETCHES_PER_TASK", 100)
    events = spark.range(8000).select(F.concat(F.lit("/"), F.col("id") % 2000).alias("page"), F.col("id").alias("user_id"))
    held = web.dealt_by_page(events).groupBy(F.spark_partition_id()).agg(F.count_distinct("page").alias("pages"), F.count("*").alias("rows"))
    rows = held.collect()
    assert sum(r.rows for r in rows) == 8000 and max(r.pages for r in rows) <= 200


def test_page_rank_makes_its_edges_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(edge):
        made.add(1)
        return edge
    edges = [("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 2.0)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(edges, 1).map(counted), "src string, dst string, weight double")
    ranks = {r.node: r.rank for r in pagerank(frame).collect()}
    assert made.value == len(edges) and abs(sum(ranks.values()) - 1) < 1e-8 and abs(ranks["c"] - 0.05) < 1e-8


def test_page_rank_is_the_fixed_point(spark):
    root = data_dir("sf0.01")
    ranks = {r.page: r.rank for r in web.page_rank(spark, root).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-8
    edges = [(r.from_page, r.to_page, r.transitions) for r in web.page_transitions(spark, root).collect()
             if r.from_page is not None and r.to_page is not None and r.from_page != r.to_page]
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0) + w
    n = len(ranks)
    dangling = sum(v for p, v in ranks.items() if p not in out)
    expect = {p: 0.15 / n + 0.85 * dangling / n for p in ranks}
    for a, b, w in edges:
        expect[b] += 0.85 * ranks[a] * w / out[a]
    assert max(abs(expect[p] - ranks[p]) for p in ranks) < 1e-8


def test_identity_clusters_match_union_find(spark):
    root = data_dir("sf0.01")
    rows = duck(root).execute("""select distinct CustomerID, nullif(lower(trim(Email)), '') from customers_data
                                 where CustomerID is not null""").fetchall()
    parent = {c: c for c, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_email = {}
    for c, e in rows:
        if e is not None:
            if e in by_email:
                a, b = find(c), find(by_email[e])
                parent[max(a, b)] = min(a, b)
            else:
                by_email[e] = c
    got = {r.CustomerID: (r.cluster_id, r.cluster_size) for r in web.customer_identity_clusters(spark, root).collect()}
    sizes = {}
    for c in parent:
        sizes[find(c)] = sizes.get(find(c), 0) + 1
    assert got == {c: (find(c), sizes[find(c)]) for c in parent}
