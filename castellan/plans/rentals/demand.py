"""How many copies of a film are out at the same time.

Rentals become changes of the number out, summed per film and moment. A film's changes are added
up hour by hour first and then over its hours, so that no task reads all rentals of a
very popular film in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.sources.tables import tables

HOUR_MICROS = 60 * 60 * 1_000_000


def _hour(moment: str):
    return F.floor(F.col(moment) / HOUR_MICROS).alias("hour")


def _starts(rentals: DataFrame) -> DataFrame:
    """Per copy and moment of a start: rentals going out, those without a return, and the copy's next start."""
    starts = rentals.groupBy("inventory_id", _hour("start"), "start").agg(
        F.count_if(F.expr("back is null or back > start")).alias("out"), F.count_if(F.col("back").isNull()).alias("open"))
    hours = starts.groupBy("inventory_id", "hour").agg(F.min("start").alias("first"))
    later = F.lead("first").over(Window.partitionBy("inventory_id").orderBy("hour"))
    following = F.lead("start").over(Window.partitionBy("inventory_id", "hour").orderBy("start"))
    return (starts.withColumn("following", following)
            .join(hours.select("inventory_id", "hour", later.alias("later")), ["inventory_id", "hour"])
            .select("inventory_id", "start", "out", "open", F.coalesce("following", "later").alias("next_start")))


def film_peak_demand(spark: SparkSession, source) -> DataFrame:
    """Copies of each film in stock, the most of its rentals out at one time, and the first such moment.

    A rental is out from its start until just before its return. Without a return it ends at the
    next later start of the same copy, or never. One returned at or before its start is never out.
    Rentals of one copy that overlap all count. A film never rented has a peak of 0 at no moment.
    """
    t = tables(spark, source)
    rentals = (t.rental.where("inventory_id is not null")
               .select("rental_id", "inventory_id", F.unix_micros("rental_date").alias("start"),
                       F.unix_micros("return_date").alias("back")).distinct())
    begun = _starts(rentals).select("inventory_id", F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.col("out").alias("change")),
        F.struct(F.col("next_start").alias("moment"), (-F.col("open")).alias("change")))))
    ended = rentals.where("back > start").select(
        "inventory_id", F.col("back").alias("moment"), F.lit(-1).cast("bigint").alias("change"))
    changes = (begun.where("moment is not null and change != 0").unionByName(ended)
               .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
               .groupBy("film_id", _hour("moment"), "moment").agg(F.sum("change").alias("change")))

    within = Window.partitionBy("film_id", "hour").orderBy("moment")
    # The largest number comes first, then the earliest moment.
    hours = (changes.withColumn("level", F.sum("change").over(within)).groupBy("film_id", "hour")
             .agg(F.sum("change").alias("net"), F.max(F.struct("level", (-F.col("moment")).alias("ago"))).alias("top")))
    earlier = Window.partitionBy("film_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (hours.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
             .groupBy("film_id").agg(F.max(F.struct((F.col("before") + F.col("top.level")).alias("peak"), "top.ago")).alias("top")))
    peak = F.coalesce("top.peak", F.lit(0)).cast("bigint")
    return (t.inventory.groupBy("film_id").agg(F.count("*").alias("copies")).join(peaks, "film_id", "left")
            .select("film_id", "copies", peak.alias("peak"), F.when(peak > 0, F.timestamp_micros(-F.col("top.ago"))).alias("peak_at")))


FILM_PEAK_DEMAND_SQL = """
WITH rented AS (
  SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental WHERE inventory_id IS NOT NULL
), starts AS (
  SELECT inventory_id, rental_date, lead(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date) AS next_start
  FROM (SELECT DISTINCT inventory_id, rental_date FROM rented)
), outs AS (
  SELECT i.film_id, r.rental_date AS start, coalesce(r.return_date, s.next_start, TIMESTAMPTZ '9999-01-01') AS back
  FROM rented r JOIN starts s USING (inventory_id, rental_date) JOIN inventory i USING (inventory_id)
), levels AS (
  SELECT m.film_id, m.start, count(*) AS level
  FROM (SELECT DISTINCT film_id, start FROM outs WHERE back > start) m
  JOIN outs o ON o.film_id = m.film_id AND o.start <= m.start AND o.back > m.start
  GROUP BY ALL
), peaks AS (
  SELECT film_id, level, start FROM levels QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY level DESC, start) = 1
)
SELECT i.film_id, count(*) AS copies, coalesce(any_value(p.level), 0) AS peak, any_value(p.start) AS peak_at
FROM inventory i LEFT JOIN peaks p USING (film_id) GROUP BY i.film_id
"""
