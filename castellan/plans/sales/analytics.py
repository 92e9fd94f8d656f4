"""Reports over the staged sales rows: daily totals, rankings, late and repeated
records, and sketch-based estimates.

Every report starts from the typed staging rows (accepted keys only, repeated
records kept). Sums are BIGINT; text keys are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators.positions import rank_by
from castellan.operators.ranking import top_k_with_ties
from castellan.plans.sales import feed

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000


def staged(spark: SparkSession, source) -> DataFrame:
    """Typed staging rows derived from the feed pages."""
    if isinstance(source, DataFrame):
        return source
    return feed.raw_to_staging(spark, source)


def daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum(F.col("price").cast("bigint")).alias("revenue"))


def daily_sales_totals(spark: SparkSession, source) -> DataFrame:
    """Staged sales and their price total per purchase date (late records count under
    their own purchase date)."""
    return daily_totals(staged(spark, source))


def product_revenue_ranking(spark: SparkSession, source) -> DataFrame:
    """Every product (exact text) with revenue, sales and rank by revenue (gaps after ties)."""
    per_product = staged(spark, source).groupBy("product").agg(
        F.sum(F.col("price").cast("bigint")).alias("revenue"), F.count(F.lit(1)).alias("sale_count"))
    return rank_by(per_product, "revenue").select("product", "revenue", "sale_count", "rnk")


def top_clients_by_spend_ties(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Clients of spend rank k or better, ties included, by spend then client."""
    per_client = staged(spark, source).groupBy("client").agg(
        F.sum(F.col("price").cast("bigint")).alias("spend"), F.count(F.lit(1)).alias("purchases"))
    kept = top_k_with_ties(per_client, k, "spend")
    return kept.orderBy(F.col("spend").desc_nulls_first(), F.col("client").asc_nulls_last())


def late_sale_records(spark: SparkSession, source) -> DataFrame:
    """Records requested under a later date than their purchase date, per sale date and delay."""
    rows = staged(spark, source).withColumn(
        "days_late", F.datediff(F.to_date("sale_date"), F.try_to_date(F.col("purchase_date"))))
    return (rows.where(F.col("days_late") > 0)
            .groupBy("sale_date", "days_late")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("price").cast("bigint")).alias("revenue"))
            .select("sale_date", F.col("days_late").cast("int").alias("days_late"), "records", "revenue"))


def repeated_sale_records(spark: SparkSession, source) -> DataFrame:
    """Identical staged records delivered more than once for the same key."""
    return (staged(spark, source).groupBy(*feed.STAGED_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def approx_distinct_clients_per_date(spark: SparkSession, source, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clients per purchase date from a mergeable HLL sketch.

    Each task builds a fixed-size sketch per date and only the sketches are shuffled
    and unioned, so a date with a very large share of the rows costs no more than any
    other. With 2^14 registers the standard error is about 0.8%, so the 5% bound is
    six standard errors. Small sets are held as exact hash coupons until the sketch
    switches to registers, so a date with few clients is counted exactly.
    """
    rows = staged(spark, source).where(F.col("client").isNotNull())
    # The sketch passes over empty texts, so every client gets a letter in front.
    sketch = rows.groupBy("purchase_date").agg(F.hll_sketch_agg(F.concat(F.lit("x"), "client"), lg_config_k).alias("_s"))
    return sketch.select("purchase_date", F.hll_sketch_estimate("_s").cast("double").alias("clients_est"))


def approx_price_quantiles(spark: SparkSession, source, ps=QUARTILES) -> DataFrame:
    """Price quartiles from the mergeable quantile sketch (rank error ≤ n / 10,000)."""
    rows = staged(spark, source)
    sketch = rows.agg(F.percentile_approx("price", [float(p) for p in ps], SKETCH_ACCURACY).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    return (sketch.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("q").alias("price"))).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.price").cast("int").alias("price")))
