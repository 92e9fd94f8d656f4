import json
import os

import pytest
from castellan.sources import paged_feed, seeds


def test_seed_round_trip_and_failfast(spark, scratch):
    frame = spark.createDataFrame(
        [(5.1, 3.5, 1.4, 0.2, "setosa"), (None, 3.0, 1.2, None, None), (6.0, -0.1, 0.0, 1.8, "versicolor ")],
        seeds.MEASUREMENT_SEED_SCHEMA)
    path = os.path.join(scratch, "seed")
    seeds.write_csv_seed(frame, path)
    back = seeds.read_typed_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(frame.collect(), key=str)
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write("sepal_length,sepal_width,petal_length,petal_width,species\n5.1,abc,1.4,0.2,setosa\n")
    with pytest.raises(Exception):
        seeds.read_typed_csv(spark, bad).collect()


def _fetcher_of(pages):
    def fetch(shop, day, page):
        return pages.get((shop, day, page), (404, "{}"))
    return fetch


def test_pages_of_key_stops_and_fails():
    # Made-up pages of a replayed service.
    pages = {("s", "d", 1): (200, json.dumps([{"a": "ä"}, {"a": 1}])), ("s", "d", 2): (200, "[]")}
    rows = list(paged_feed.pages_of_key(_fetcher_of(pages), "s", "d", 10))
    assert rows == [(1, 1, '{"a": "ä"}'), (1, 2, '{"a": 1}')]
    assert list(paged_feed.pages_of_key(_fetcher_of({}), "s", "d", 10)) == []
    with pytest.raises(PermissionError):
        list(paged_feed.pages_of_key(_fetcher_of({("s", "d", 1): (401, "")}), "s", "d", 10))
    failing = {("s", "d", 1): (200, "[1]"), ("s", "d", 2): (500, "")}
    with pytest.raises(RuntimeError):
        list(paged_feed.pages_of_key(_fetcher_of(failing), "s", "d", 10))
    endless = {("s", "d", p): (200, "[1]") for p in range(1, 5)}
    with pytest.raises(RuntimeError):
        list(paged_feed.pages_of_key(_fetcher_of(endless), "s", "d", 3))


def test_source_plans_one_partition_per_key():
    reader = paged_feed.PagedFeedReader({"shops": '["a, b", "c"]', "start_date": "2024-01-30", "end_date": "2024-02-01"})
    keys = [(p.shop, p.sale_date) for p in reader.partitions()]
    assert len(keys) == 6 and ("a, b", "2024-02-01") in keys
    with pytest.raises(ValueError):
        paged_feed.PagedFeedReader({"shops": '["a"]', "start_date": "2024-02-01", "end_date": "2024-01-01"}).partitions()


def test_documented_options(spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "made_up_feed.py"))
    paged_feed.register(spark)
    reader = spark.read.format("paged_feed").option("fetcher", "made_up_feed:fetcher")
    ranged = reader.option("shops", '["s"]').option("start_date", "2024-01-01").option("end_date", "2024-01-02")
    assert ranged.load().select("shop", "sale_date").collect() == [("s", "2024-01-01")]
    keyed = spark.read.format("paged_feed").option("fetcher", "made_up_feed:fetcher")
    assert keyed.option("keys", '[["s", "2024-01-01"], ["s", "2024-01-02"]]').load().count() == 1
