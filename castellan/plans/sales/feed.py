"""From fetched feed pages to raw records, typed staging rows and load audits.

A fetch run asks one shop for one sale date, page 1, 2, ... in order. A run has
succeeded when it reaches an end page (404, or 200 with an empty JSON array) and
every page before it is a 200 whose body is a JSON array; anything else before the
end page means the run failed. For each (shop, sale_date) the effective run is the
successful run that started last (ties: larger run id). Failed runs never replace
data.

Everything is grouped aggregation and joins on (shop, sale_date) or run id; page
bodies are parsed as VARIANT inside the JVM. No key's records are ever gathered
into one task: a heavy key only makes its pages, which are already separate rows,
land on the same shuffle partition of a small per-run summary.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions import sale_records as sr
from castellan.session import spread
from castellan.sources.tables import tables

KEY = ["shop", "sale_date"]
STAGED_COLUMNS = ["shop", "sale_date", "client", "purchase_date", "product", "price"]


def parse_range(start_date: str | None, end_date: str | None) -> tuple[str | None, str | None]:
    """Check a YYYY-MM-DD range (inclusive); reject malformed or reversed ranges."""
    parsed = []
    for value in (start_date, end_date):
        if value is None:
            parsed.append(None)
            continue
        try:
            parsed.append(date.fromisoformat(value).isoformat())
        except (TypeError, ValueError):
            raise ValueError(f"not a YYYY-MM-DD date: {value!r}") from None
        if parsed[-1] != value:
            raise ValueError(f"not a YYYY-MM-DD date: {value!r}")
    if parsed[0] and parsed[1] and parsed[0] > parsed[1]:
        raise ValueError(f"reversed date range: {start_date} > {end_date}")
    return parsed[0], parsed[1]


def select_pages(pages: DataFrame, start_date: str | None = None, end_date: str | None = None,
                 shops: list[str] | None = None) -> DataFrame:
    """Pages of the keys in the range and shop list (filters reach the parquet scan)."""
    start_date, end_date = parse_range(start_date, end_date)
    if start_date:
        pages = pages.where(F.col("sale_date") >= start_date)
    if end_date:
        pages = pages.where(F.col("sale_date") <= end_date)
    if shops is not None:
        pages = pages.where(F.col("shop").isin(list(shops)))
    return pages


def classified_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``_items`` (array<variant> of a JSON-array body), ``_end`` and ``_bad``.

    Bodies compress well and take long to parse, so all cores share them whatever the number of files.
    """
    sr.accept_repeated_fields(pages.sparkSession)
    items = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    pages = spread(pages.select("run_id", "shop", "sale_date", "page", "status", "fetched_at", "body"), "run_id", "page")
    out = pages.select("run_id", "shop", "sale_date", "page", "status", "fetched_at", items.alias("_items"), "body")
    ok_array = (F.col("status") == 200) & F.col("_items").isNotNull()
    end = (F.col("status") == 404) | (ok_array & (F.size("_items") == 0))
    return out.withColumn("_end", end).withColumn("_bad", ~end & ~ok_array)


def run_outcomes(pages: DataFrame) -> DataFrame:
    """One row per run: shop, sale_date, run_id, started (first fetch), end_page, succeeded, and the
    pages and records before its end page.

    Every body is parsed once, for its number of records; only that goes on.
    """
    c = classified_pages(pages).select("run_id", "shop", "sale_date", "page", "fetched_at", "_end", "_bad",
                                       F.size("_items").alias("_n"))
    run = Window.partitionBy("run_id")
    c = c.withColumn("_last", F.min(F.when(F.col("_end"), F.col("page"))).over(run))
    data = F.col("page") < F.col("_last")
    runs = c.groupBy("run_id").agg(
        F.first("shop").alias("shop"), F.first("sale_date").alias("sale_date"),
        F.min("fetched_at").alias("started"), F.first("_last").alias("end_page"),
        F.min(F.when(F.col("_bad"), F.col("page"))).alias("first_bad"),
        F.count(F.when(data, 1)).alias("pages"), F.sum(F.when(data, F.col("_n"))).alias("records"))
    succeeded = F.col("end_page").isNotNull() & (
        F.col("first_bad").isNull() | (F.col("first_bad") > F.col("end_page")))
    return runs.select("shop", "sale_date", "run_id", "started", "end_page", succeeded.alias("succeeded"),
                       "pages", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def effective_runs(outcomes: DataFrame) -> DataFrame:
    """shop, sale_date, run_id, end_page of each key's latest successful run."""
    ok = outcomes.where("succeeded")
    best = F.max_by(F.struct("run_id", "end_page"), F.struct("started", "run_id"))
    return ok.groupBy(*KEY).agg(best.alias("_b")).select(
        *KEY, F.col("_b.run_id").alias("run_id"), F.col("_b.end_page").alias("end_page"))


def raw_elements(pages: DataFrame, effective: DataFrame | None = None) -> DataFrame:
    """The raw records plus ``_v``, each record as the VARIANT it was parsed into, so
    that validation does not parse the record text again."""
    if effective is None:
        effective = effective_runs(run_outcomes(pages))
    data = pages.drop(*KEY).join(effective, "run_id").where(F.col("page") < F.col("end_page"))
    return sr.record_texts(classified_pages(data), *KEY, "run_id", "page")


def raw_records(pages: DataFrame, effective: DataFrame | None = None) -> DataFrame:
    """shop, sale_date, run_id, page, pos, record: each element of the effective runs'
    arrays before their end page; repeated records are kept."""
    return raw_elements(pages, effective).drop("_v")


def ingest_pages_to_raw(spark: SparkSession, source, start_date: str | None = None,
                        end_date: str | None = None, shops: list[str] | None = None) -> DataFrame:
    """Raw records of the latest successful run of every key in the range."""
    pages = select_pages(tables(spark, source).api_pages, start_date, end_date, shops)
    return raw_records(pages)


def checked_records(raw: DataFrame) -> DataFrame:
    """Raw records with ``reason``: NULL for a valid Sale record, else the first failure,
    and ``_v``, the record as VARIANT (parsed here unless the frame already has it)."""
    sr.accept_repeated_fields(raw.sparkSession)
    parsed = raw if "_v" in raw.columns else raw.withColumn("_v", sr.parsed(F.col("record")))
    return parsed.withColumn("reason", sr.failure_reason_of(F.col("_v")))


def key_verdicts(checked: DataFrame) -> DataFrame:
    """shop, sale_date, record_count, bad_count per key with records."""
    return checked.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count("reason").alias("bad_count"))


def staged_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of every record of the keys whose records are all valid."""
    checked = checked_records(raw)
    rejected = key_verdicts(checked).where(F.col("bad_count") > 0).select(*KEY)
    accepted = checked.join(rejected, KEY, "left_anti")
    return accepted.select(*KEY, *sr.typed_sale_columns_of(F.col("_v")))


def _raw_with_values(spark: SparkSession, source, start_date=None, end_date=None, shops=None) -> DataFrame:
    pages = select_pages(tables(spark, source).api_pages, start_date, end_date, shops)
    return raw_elements(pages)


def raw_to_staging(spark: SparkSession, source, start_date: str | None = None,
                   end_date: str | None = None, shops: list[str] | None = None) -> DataFrame:
    """Typed staging rows of the accepted keys (all records valid) in the range."""
    return staged_rows(_raw_with_values(spark, source, start_date, end_date, shops))


def staging_rejects(spark: SparkSession, source) -> DataFrame:
    """Keys with at least one invalid raw record, with record and failure counts."""
    checked = checked_records(_raw_with_values(spark, source))
    return key_verdicts(checked).where(F.col("bad_count") > 0)


def record_quarantine(spark: SparkSession, source) -> DataFrame:
    """Each invalid raw record with the reason of its first failing field."""
    checked = checked_records(_raw_with_values(spark, source))
    return checked.where(F.col("reason").isNotNull()).select(
        *KEY, "page", "pos", "record", "reason")


def load_audit(spark: SparkSession, source) -> DataFrame:
    """Per key present in the feed: effective run, its data pages and records, and the
    numbers of runs and failed runs."""
    done = F.col("succeeded")
    best = F.max_by(F.struct("run_id", "pages", "records"), F.when(done, F.struct("started", "run_id")))
    runs = run_outcomes(tables(spark, source).api_pages).groupBy(*KEY).agg(
        best.alias("_b"), F.count(F.lit(1)).alias("runs"), F.count(F.when(~done, 1)).alias("failed_runs"))
    return runs.select(*KEY, "_b.run_id", F.coalesce("_b.pages", F.lit(0)).cast("bigint").alias("pages"),
                       F.coalesce("_b.records", F.lit(0)).cast("bigint").alias("records"), "runs", "failed_runs")
