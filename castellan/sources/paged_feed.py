"""A Spark data source that reads the paged sales feed straight from its HTTP service.

``spark.read.format("paged_feed")`` plans one input partition per (shop, sale date)
and pages through each key on the executors: GET page 1, 2, ... until a 404 or a 200
whose body is an empty JSON array. A 401 is an authorisation error and any other
non-200 status fails the read, so a partial key never reaches a table. Rows are
``shop, sale_date, page, pos, record`` with each element's JSON text (non-ASCII kept).

Options:
  shops           JSON array of shop names, such as ``["a", "b"]``
  start_date      first sale date, YYYY-MM-DD
  end_date        last sale date, inclusive (default: start_date)
  keys            instead of shops and dates: JSON array of ``[shop, "YYYY-MM-DD"]`` pairs
  url_template    e.g. ``https://host/sales?shop={shop}&date={date}&page={page}``
  token_env       name of the executor environment variable holding the token; the
                  token itself never enters the plan (default SALES_API_TOKEN)
  timeout         seconds per request (default 30)
  max_pages       a key with more pages fails the read (default: no limit)
  fetcher         ``module:function`` returning ``fetch(shop, date, page) -> (status,
                  body)`` for the given options, to replace HTTP (replays, tests)

Parallelism comes from keys: pages of one key are fetched in order by one task, and a
retried task fetches its key again from page 1.
"""

from __future__ import annotations

import importlib
import json
import os
import urllib.error
import urllib.request
from datetime import date, timedelta

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "shop STRING, sale_date STRING, page INT, pos INT, record STRING"


class FeedKey(InputPartition):
    def __init__(self, shop: str, sale_date: str):
        self.shop = shop
        self.sale_date = sale_date


def http_fetcher(options: dict):
    """fetch(shop, date, page) over HTTP with a bearer token from the environment."""
    template = options["url_template"]
    timeout = float(options.get("timeout", 30))
    token = os.environ.get(options.get("token_env", "SALES_API_TOKEN"), "")

    def fetch(shop: str, sale_date: str, page: int):
        request = urllib.request.Request(template.format(shop=shop, date=sale_date, page=page))
        if token:
            request.add_header("Authorization", token)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return fetch


def resolve_fetcher(options: dict):
    spec = options.get("fetcher")
    if not spec:
        return http_fetcher(options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


def pages_of_key(fetch, shop: str, sale_date: str, max_pages: int | None = None):
    """Yield (page, pos, record) of one key, stopping at a 404 or an empty page."""
    page = 1
    while True:
        if max_pages is not None and page > max_pages:
            raise RuntimeError(f"{shop} {sale_date}: more than {max_pages} pages")
        status, body = fetch(shop, sale_date, page)
        if status == 404:
            return
        if status == 401:
            raise PermissionError(f"{shop} {sale_date}: not authorised (401)")
        if status != 200:
            raise RuntimeError(f"{shop} {sale_date} page {page}: HTTP {status}")
        items = json.loads(body)
        if not isinstance(items, list):
            raise ValueError(f"{shop} {sale_date} page {page}: body is not a JSON array")
        if not items:
            return
        for pos, item in enumerate(items, start=1):
            yield page, pos, json.dumps(item, ensure_ascii=False)
        page += 1


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        if self.options.get("keys"):
            pairs = json.loads(self.options["keys"])
            return [FeedKey(shop, date.fromisoformat(day).isoformat()) for shop, day in pairs]
        shops = json.loads(self.options.get("shops", "[]"))
        start = date.fromisoformat(self.options["start_date"])
        end = date.fromisoformat(self.options.get("end_date", self.options["start_date"]))
        if end < start:
            raise ValueError("end_date is before start_date")
        days = [(start + timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
        return [FeedKey(shop, day) for shop in shops for day in days]

    def read(self, partition: FeedKey):
        fetch = resolve_fetcher(self.options)
        max_pages = int(self.options["max_pages"]) if "max_pages" in self.options else None
        for page, pos, record in pages_of_key(fetch, partition.shop, partition.sale_date, max_pages):
            yield partition.shop, partition.sale_date, page, pos, record


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedFeedSource)


def read_feed(spark, shops: list[str] | None = None, start_date: str | None = None,
              end_date: str | None = None, keys: list[tuple[str, str]] | None = None, **options):
    """The feed for the given shops and inclusive date range (or explicit keys)."""
    register(spark)
    reader = spark.read.format("paged_feed")
    if keys is not None:
        reader = reader.option("keys", json.dumps([list(key) for key in keys]))
    else:
        reader = (reader.option("shops", json.dumps(shops or [])).option("start_date", start_date)
                  .option("end_date", end_date or start_date))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
