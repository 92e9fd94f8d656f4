"""What the feed's loads cover: missing dates per shop, the versions of each key and what changed between them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions import sale_records as sr
from castellan.plans.sales import feed
from castellan.session import scratch_dir, written
from castellan.sources.keyed_zone import KeyedZone
from castellan.sources.tables import tables

SALE = [*sr.STRING_FIELDS, sr.PRICE_FIELD]
CHANGES_SCHEMA = ("shop STRING, sale_date STRING, version INT, client STRING, purchase_date STRING, product STRING, "
                  "price INT, change BIGINT")


def feed_gaps(spark: SparkSession, source, start_date: str | None = None,
              end_date: str | None = None) -> DataFrame:
    """Longest stretches of dates per shop that no successful fetch run covers.

    The range (inclusive) defaults to the earliest and latest sale date of the feed. A
    successful run without records covers its date. Texts that are no calendar date are ignored.
    """
    start_date, end_date = feed.parse_range(start_date, end_date)
    pages = tables(spark, source).api_pages
    day = F.when(F.col("sale_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("sale_date").try_cast("date"))
    if not (start_date and end_date):
        low, high = pages.agg(F.min(day).cast("string"), F.max(day).cast("string")).first()
        start_date, end_date = start_date or low, end_date or high
    start, end = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    covered = (feed.run_outcomes(pages).where("succeeded").select("shop", day.alias("day"))
               .where(F.col("day").between(start, end)))
    # The days just outside the range close the first and the last stretch.
    edges = pages.select("shop").distinct().select(
        "shop", F.explode(F.array(F.date_sub(start, 1), F.date_add(end, 1))).alias("day"))
    following = F.lead("day").over(Window.partitionBy("shop").orderBy("day"))
    missing = F.datediff("following", "day") - 1
    return (covered.unionByName(edges).distinct().withColumn("following", following).where(missing > 0)
            .select("shop", F.date_add("day", 1).cast("string").alias("first_date"),
                    F.date_sub("following", 1).cast("string").alias("last_date"), missing.alias("days")))


def _accepted_loads(loads: DataFrame, checked: DataFrame) -> DataFrame:
    """The loads without an invalid record, numbered per key in the order they started."""
    counted = checked.groupBy("run_id").agg(F.count("reason").alias("bad"))
    order = Window.partitionBy(*feed.KEY).orderBy("started", "run_id")
    return (loads.join(counted, "run_id", "left").where("coalesce(bad, 0) = 0")
            .select(*feed.KEY, F.row_number().over(order).alias("version"), "run_id",
                    F.col("records").alias("record_count")))


def staging_key_history(spark: SparkSession, source) -> DataFrame:
    """Every accepted load of each (shop, sale_date), numbered in the order the runs started.

    Each successful run is a load, also when a later one replaced it. A load with an invalid
    record is rejected and takes no number; one without records is accepted.
    """
    pages = tables(spark, source).api_pages
    loads = feed.run_outcomes(pages).where("succeeded")
    checked = feed.checked_records(feed.raw_elements(pages, loads.select(*feed.KEY, "run_id", "end_page")))
    return _accepted_loads(loads, checked)


def load_changes(spark: SparkSession, source) -> DataFrame:
    """How much more or less often each record occurs in an accepted load than in the key's load before it.

    Versions are those of :func:`staging_key_history`; the first is compared with nothing. Each record counts
    once for its own version and once against the next, so no two loads need to be joined.
    """
    pages = tables(spark, source).api_pages
    loads = written(feed.run_outcomes(pages).where("succeeded"), "loads")
    checked = feed.checked_records(feed.raw_elements(pages, loads.select(*feed.KEY, "run_id", "end_page")))
    records = written(checked.select("run_id", "reason", *sr.typed_sale_columns_of(F.col("_v"))), "load-records")
    following = F.lead("version").over(Window.partitionBy(*feed.KEY).orderBy("version"))
    versions = _accepted_loads(loads, records).select(*feed.KEY, "run_id", "version", following.alias("following"))
    moves = records.join(versions, "run_id").select(*feed.KEY, *SALE, F.inline(F.array(
        F.struct("version", F.lit(1).alias("change")),
        F.struct(F.col("following").alias("version"), F.lit(-1).alias("change")))))
    return (moves.where("version is not null").groupBy(*feed.KEY, "version", *SALE)
            .agg(F.sum("change").alias("change")).where("change != 0"))


def sales_change_feed(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Append the changes of versions newer than those in the table below ``root``, and return the whole table.

    Changes of one run become readable together, and rows already there stay as they are. This needs runs to
    arrive in the order they started. The default root is a fresh folder below the checkpoint folder.
    """
    table = KeyedZone(spark, root or scratch_dir(spark, "sales-changes"), CHANGES_SCHEMA, ["batch"])
    known = table.read().groupBy(*feed.KEY).agg(F.max("version").alias("known"))
    changes = (load_changes(spark, source).join(known, feed.KEY, "left").where("version > coalesce(known, 0)")
               .drop("known"))
    batch = uuid.uuid4().hex
    table.replace(changes.withColumn("batch", F.lit(batch)), spark.createDataFrame([(batch,)], "batch STRING"))
    return table.read().drop("batch")
