import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from castellan.functions import sale_records as sr
from castellan.plans.sales import analytics, coverage, feed
from castellan.plans.sales import sql_statements as sql

from conftest import assert_same_rows, data_dir, duck

CASES = [
    (feed.raw_to_staging, sql.STAGED_SALES_SQL),
    (feed.staging_rejects, sql.STAGING_REJECTS_SQL),
    (feed.load_audit, sql.LOAD_AUDIT_SQL),
    (analytics.daily_sales_totals, sql.DAILY_SALES_TOTALS_SQL),
    (analytics.product_revenue_ranking, sql.PRODUCT_REVENUE_RANKING_SQL),
    (analytics.late_sale_records, sql.LATE_SALE_RECORDS_SQL),
    (analytics.repeated_sale_records, sql.REPEATED_SALE_RECORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, statement):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder, statement))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_clients_ordered(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(analytics.top_clients_by_spend_ties(spark, folder),
                     duck(folder, sql.TOP_CLIENTS_BY_SPEND_TIES_SQL), ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_records_equal_json_values(spark, scale):
    folder = data_dir(scale)
    ours = feed.ingest_pages_to_raw(spark, folder).toPandas()
    theirs = duck(folder, f"WITH {sql._PIPELINE} SELECT shop, sale_date, run_id, page, pos, rec FROM records")
    key = ["shop", "sale_date", "run_id", "page", "pos"]
    a = {tuple(r[k] for k in key): json.loads(r["record"]) for _, r in ours.iterrows()}
    b = {tuple(r[k] for k in key): json.loads(r["rec"]) for _, r in theirs.iterrows()}
    assert len(a) == len(ours) and a == b


def _pages(spark, rows):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    out = []
    for i, (run_id, shop, day, page, status, body) in enumerate(rows):
        out.append((i, run_id, shop, day, page, status, base.replace(minute=i % 60, hour=run_id % 24), body))
    return {"api_pages": spark.createDataFrame(
        out, "fetch_id long, run_id long, shop string, sale_date string, page int, status int, "
             "fetched_at timestamp, body string")}


def _rec(client="c", date="2024-01-01", product="p", price=1, **extra):
    return {"client": client, "purchase_date": date, "product": product, "price": price, **extra}


def test_cores_share_the_pages_of_one_file(spark):
    # Made-up pages of eight runs.
    pages = _pages(spark, [row for run in range(8) for row in (
        (run, "s", f"2024-01-0{run + 1}", 1, 200, json.dumps([_rec()])), (run, "s", f"2024-01-0{run + 1}", 2, 200, "[]"))])
    one_file = pages["api_pages"].coalesce(1)
    assert feed.classified_pages(one_file).select(F.spark_partition_id()).distinct().count() > 1
    records = feed.raw_records(one_file)
    assert records.count() == 8 and records.select(F.spark_partition_id()).distinct().count() > 1


def test_run_outcomes_and_effective_run(spark):
    a = json.dumps([_rec(), _rec()])
    world = _pages(spark, [
        (1, "s", "2024-01-01", 1, 200, a), (1, "s", "2024-01-01", 2, 200, a), (1, "s", "2024-01-01", 3, 404, None),
        (2, "s", "2024-01-01", 1, 200, a), (2, "s", "2024-01-01", 2, 500, "{}"),       # later run fails
        (3, "s", "2024-01-02", 1, 200, json.dumps([_rec(price=2)])), (3, "s", "2024-01-02", 2, 200, "[]"),
        (4, "s", "2024-01-02", 1, 404, json.dumps({"message": "none"})),            # later run: nothing
        (5, "s", "2024-01-03", 1, 401, None),
        (6, "s", "2024-01-04", 1, 200, "not json"), (6, "s", "2024-01-04", 2, 404, None),
    ])
    raw = feed.ingest_pages_to_raw(spark, world)
    counts = {(r.sale_date, r.run_id): r["count"] for r in raw.groupBy("sale_date", "run_id").count().collect()}
    # Both pages of run 1, duplicates kept; run 4 (empty, latest) wins 2024-01-02.
    assert counts == {("2024-01-01", 1): 4}
    audit = {r.sale_date: r for r in feed.load_audit(spark, world).collect()}
    assert (audit["2024-01-01"].run_id, audit["2024-01-01"].pages, audit["2024-01-01"].records,
            audit["2024-01-01"].runs, audit["2024-01-01"].failed_runs) == (1, 2, 4, 2, 1)
    assert audit["2024-01-02"].run_id == 4 and audit["2024-01-02"].records == 0
    assert audit["2024-01-03"].run_id is None and audit["2024-01-03"].failed_runs == 1
    assert audit["2024-01-04"].run_id is None


def test_failure_reasons(spark):
    # Made-up records, each broken in one way.
    records = [
        (json.dumps(_rec()), None),
        (json.dumps(_rec(coupon="X")), None),
        (json.dumps(_rec(client="Ä 電気", product=" TV")), None),
        (json.dumps({"purchase_date": "d", "product": "p", "price": 1}), "missing"),
        (json.dumps(_rec(client=None)), "null"),
        (json.dumps(_rec(date=20240101)), "type"),
        (json.dumps(_rec(price="5")), "type"),
        (json.dumps(_rec(price=5.5)), "type"),
        ('{"client": "c", "purchase_date": "d", "product": "p", "price": 12.0}', "type"),
        (json.dumps(_rec(price=True)), "type"),
        (json.dumps(_rec(price=2147483648)), "range"),
        (json.dumps(_rec(price=-2147483648)), None),
        (json.dumps(_rec(price=10 ** 30)), "range"),
        (json.dumps(_rec(price=None)), "null"),
        ('"just text"', "type"),
        ("[1, 2]", "type"),
    ]
    frame = spark.createDataFrame([(r,) for r, _ in records], "record string")
    got = [r[0] for r in frame.select(sr.failure_reason(F.col("record"))).collect()]
    assert got == [reason for _, reason in records]


def test_sketches_within_bounds(spark):
    folder = data_dir("sf0.01")
    rows = feed.raw_to_staging(spark, folder).cache()
    exact = {r.purchase_date: r.n for r in rows.where(F.col("client").isNotNull())
             .groupBy("purchase_date").agg(F.countDistinct("client").alias("n")).collect()}
    est = {r.purchase_date: r.clients_est for r in analytics.approx_distinct_clients_per_date(spark, rows).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n
        if n <= 100:
            assert round(est[d]) == n
    prices = sorted(r.price for r in rows.select("price").collect())
    n = len(prices)
    for r in analytics.approx_price_quantiles(spark, rows).collect():
        ranks = [i for i, v in enumerate(prices) if v == r.price]
        assert ranks and min(abs(i - r.p * n) for i in ranks) <= 0.01 * n


def test_raw_records_keep_the_text_they_came_with(spark):
    # Invented page: one price with a fraction part, which the sale schema does not allow.
    good = '{"client":"Ann","purchase_date":"2024-01-01","product":"TV","price":12}'
    bad = '{"client":"Bo","purchase_date":"2024-01-01","product":"TV","price":12.0}'
    at = datetime(2024, 1, 2)
    pages = [(1, 1, "s", "2024-01-01", 1, 200, at, f'[{good}, {bad}, "text", null, 7]'),
             (2, 1, "s", "2024-01-01", 2, 404, at, None),
             (3, 2, "s", "2024-01-02", 1, 200, at, f"[{good}]"), (4, 2, "s", "2024-01-02", 2, 404, at, None)]
    source = {"api_pages": spark.createDataFrame(
        pages, "fetch_id long, run_id long, shop string, sale_date string, page int, status int, "
               "fetched_at timestamp, body string")}
    records = feed.ingest_pages_to_raw(spark, source).orderBy("sale_date", "pos").collect()
    assert [r.record for r in records] == [good, bad, '"text"', "null", "7", good]
    assert [r.sale_date for r in feed.raw_to_staging(spark, source).collect()] == ["2024-01-02"]


def test_repeated_field_name_loses_no_run(spark):
    # Made up: the first record names its price twice.
    body = '[{"client":"c","purchase_date":"2024-01-01","product":"p","price":1,"price":2},' + json.dumps(_rec()) + "]"
    world = _pages(spark, [(1, "s", "2024-01-01", 1, 200, body), (1, "s", "2024-01-01", 2, 404, None)])
    assert sorted(r.price for r in feed.raw_to_staging(spark, world).collect()) == [1, 2]


def test_gaps_are_the_longest_uncovered_stretches(spark):
    one = json.dumps([_rec()])
    world = _pages(spark, [
        (1, "s", "2024-01-03", 1, 200, one), (1, "s", "2024-01-03", 2, 404, None),
        (2, "s", "2024-01-04", 1, 404, None),                                       # no records, yet covered
        (3, "s", "2024-01-06", 1, 500, None),
        (4, "t", "2024-01-01", 1, 401, None),
        (5, "u", "someday", 1, 404, None)])
    found = sorted(tuple(r) for r in coverage.feed_gaps(spark, world).collect())
    assert found == [("s", "2024-01-01", "2024-01-02", 2), ("s", "2024-01-05", "2024-01-06", 2),
                     ("t", "2024-01-01", "2024-01-06", 6), ("u", "2024-01-01", "2024-01-06", 6)]
    assert [tuple(r) for r in coverage.feed_gaps(spark, world, "2024-01-03", "2024-01-05").where("shop = 's'").collect()
            ] == [("s", "2024-01-05", "2024-01-05", 1)]


def test_accepted_loads_of_a_key_are_numbered(spark):
    end = [2, 404, None]
    world = _pages(spark, [
        (3, "s", "2024-01-01", 1, 200, json.dumps([_rec(), _rec()])), (3, "s", "2024-01-01", *end),
        (5, "s", "2024-01-01", 1, 200, json.dumps([_rec(price="2")])), (5, "s", "2024-01-01", *end),  # rejected
        (6, "s", "2024-01-01", 1, 500, None),
        (7, "s", "2024-01-01", 1, 404, None)])
    found = sorted(tuple(r) for r in coverage.staging_key_history(spark, world).collect())
    assert found == [("s", "2024-01-01", 1, 3, 2), ("s", "2024-01-01", 2, 7, 0)]


def test_changes_between_loads(spark, scratch):
    end = [2, 404, None]
    first = [(3, "s", "2024-01-01", 1, 200, json.dumps([_rec(), _rec(), _rec(product="radio")])),
             (3, "s", "2024-01-01", *end)]
    later = [(5, "s", "2024-01-01", 1, 200, json.dumps([_rec(price="2")])), (5, "s", "2024-01-01", *end),  # rejected
             (6, "s", "2024-01-01", 1, 200, json.dumps([_rec(product="radio"), _rec(), _rec()])),          # the same
             (6, "s", "2024-01-01", *end),
             (7, "s", "2024-01-01", 1, 200, json.dumps([_rec(), _rec(product="radio", price=99)])),
             (7, "s", "2024-01-01", *end),
             (8, "s", "2024-01-01", 1, 404, None)]

    def changes(rows):
        found = coverage.sales_change_feed(spark, _pages(spark, rows), scratch)
        return sorted((r.version, r.product, r.price, r.change) for r in found.collect())

    thing, price = _rec()["product"], _rec()["price"]
    start = sorted([(1, thing, price, 2), (1, "radio", price, 1)])
    assert changes(first) == start
    whole = sorted(start + [(3, thing, price, -1), (3, "radio", price, -1), (3, "radio", 99, 1),
                            (4, thing, price, -1), (4, "radio", 99, -1)])
    assert changes(first + later) == whole
    assert changes(first + later) == whole  # nothing new, nothing twice


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_add_up_to_the_last_accepted_load(spark, scale):
    folder = data_dir(scale)
    key = [*feed.KEY, *sr.SALE_FIELDS]
    summed = coverage.sales_change_feed(spark, folder).groupBy(*key).agg(F.sum("change").alias("n")).where("n != 0")
    rejected = feed.staging_rejects(spark, folder).select(*feed.KEY)
    staged = feed.raw_to_staging(spark, folder).groupBy(*key).agg(F.count("*").alias("n"))
    # Where the latest load was rejected, nothing is staged, but the changes keep the load before it.
    assert_same_rows(summed.join(rejected, feed.KEY, "left_anti").select(*key, "n"), staged.toPandas())
