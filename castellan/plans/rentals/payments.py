"""Order statistics of payment amounts: exact and approximate quartiles, tiles,
equal-count bins and dense codes.

Exact percentiles and codes use distributed positions of the distinct amounts
(``castellan.operators.positions``), tiles the payments at their borders, found by counting
(``castellan.operators.selection``). Approximate answers use Spark's mergeable
quantile sketch, whose partial states are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators import positions, selection
from castellan.sources.tables import tables

QUARTILES = (0.25, 0.5, 0.75)
# Relative rank error of the quantile sketch is 1 / accuracy.
SKETCH_ACCURACY = 10_000


def exact_percentiles(spark: SparkSession, source, ps=QUARTILES) -> DataFrame:
    """Exact, linearly interpolated percentiles of all non-NULL payment amounts."""
    t = tables(spark, source)
    out = positions.exact_percentiles(t.payment.select("amount"), ["amount"], list(ps))
    return out.select("p", "value")


def approx_percentiles(spark: SparkSession, source, ps=QUARTILES) -> DataFrame:
    """Quartiles from the quantile sketch: amounts that occur, rank error ≤ n / 10,000."""
    t = tables(spark, source)
    sketch = t.payment.agg(F.percentile_approx(
        "amount", F.array(*[F.lit(float(p)) for p in ps]), SKETCH_ACCURACY).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in ps])
    return (sketch.select(F.arrays_zip(probs.alias("p"), F.col("q").alias("value")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.value").cast("decimal(5,2)").alias("value")))


def ntile_payments(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """All payments cut into k tiles by amount (NULL last), then payment id."""
    t = tables(spark, source)
    key = [*selection.nulls_last(F.col("amount")), F.col("payment_id")]
    return t.payment.select("payment_id", selection.tiles(t.payment, {"amount": key}, k)["amount"].alias("tile"))


def approx_quantile_bins(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Equal-count bins 1..k of payment amounts from sketch boundaries.

    Only the k - 1 boundaries reach the driver; each row's bin is then a JVM-side
    comparison against them, with no sort or exchange of the rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    t = tables(spark, source)
    pay = t.payment.select("payment_id", "amount")
    bounds: list = []
    if k > 1:
        probs = [j / k for j in range(1, k)]
        row = pay.agg(F.percentile_approx("amount", probs, SKETCH_ACCURACY)).first()
        bounds = list(row[0] or [])
    above = [F.when(F.col("amount") > F.lit(b), 1).otherwise(0) for b in bounds]
    bin_expr = F.lit(1)
    for term in above:
        bin_expr = bin_expr + term
    return pay.select("payment_id",
                      F.when(F.col("amount").isNull(), F.lit(None)).otherwise(bin_expr).cast("int").alias("bin"))


def dense_rank_amounts(spark: SparkSession, source) -> DataFrame:
    """Payment amounts coded 0, 1, 2, ... by distinct value; NULL after the largest."""
    t = tables(spark, source)
    coded = positions.dense_codes(t.payment.select("payment_id", "amount"), "amount", "amount_code")
    return coded.select("payment_id", "amount_code")
