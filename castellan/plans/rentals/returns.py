"""Late returns, lost copies and the rental fact table.

A rental is due ``rental_days`` times 24 hours after its start; the days come from the terms
of the copy's film. Rentals exported twice are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.session import scratch_dir, session_time_zone
from castellan.sources.tables import tables

DAY_MICROS = 24 * 60 * 60 * 1_000_000
MONEY = "decimal(15,2)"


def _due_micros() -> Column:
    # Elapsed time, so that clock changes in the session's time zone don't matter.
    return F.unix_micros("rental_date") + F.col("rental_days").cast("bigint") * DAY_MICROS


def _copies_with_terms(t) -> DataFrame:
    terms = t.film_terms.where("rental_days is not null").select("film_id", "rental_days", "replacement_cost")
    return t.inventory.select("inventory_id", "film_id", "store_id").join(terms, "film_id")


def rental_late_returns(spark: SparkSession, source) -> DataFrame:
    """Returned and late rentals per store and UTC month of return.

    A return exactly at the due time is on time. Rentals of unknown copies or of films
    without a rental period are left out.
    """
    t = tables(spark, source)
    returned = (t.rental.where("return_date is not null and inventory_id is not null")
                .select("rental_id", "inventory_id", "rental_date", "return_date").dropDuplicates(["rental_id"]))
    month = F.date_format(F.to_utc_timestamp("return_date", session_time_zone(spark)), "yyyy-MM")
    late = F.unix_micros("return_date") > _due_micros()
    return (returned.join(_copies_with_terms(t), "inventory_id")
            .groupBy("store_id", month.alias("month"))
            .agg(F.count("*").alias("returned"), F.count_if(late).alias("late")))


def lost_copy_cost(spark: SparkSession, source) -> DataFrame:
    """Copies per store whose last rental is open and overdue, and the cost of replacing them.

    Overdue is judged at the latest rental start in the table. Unknown costs are skipped; a
    store with none known has a NULL cost.
    """
    t = tables(spark, source)
    now = t.rental.agg(F.max(F.unix_micros("rental_date"))).first()[0]
    last = (t.rental.where("inventory_id is not null").groupBy("inventory_id")
            .agg(F.max_by(F.struct("rental_date", "return_date"), F.struct("rental_date", "rental_id")).alias("last"))
            .select("inventory_id", "last.*").where("return_date is null"))
    return (last.join(_copies_with_terms(t), "inventory_id").where(_due_micros() < F.lit(now))
            .groupBy("store_id").agg(F.count("*").alias("lost_copies"),
                                     F.sum("replacement_cost").cast(MONEY).alias("cost")))


def rental_facts(spark: SparkSession, source) -> DataFrame:
    """One row per rental with its film, store, number of payments and amount paid.

    Payments are summed per rental before the join, so none counts twice. Film and store are
    NULL when the copy is unknown; ``paid`` is NULL when no amount is known.
    """
    t = tables(spark, source)
    paid = (t.payment.where("rental_id is not null").groupBy("rental_id")
            .agg(F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("paid")))
    return (t.rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .dropDuplicates(["rental_id"])
            .join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left")
            .join(paid, "rental_id", "left")
            .select("rental_id", "customer_id", "inventory_id", "film_id", "store_id", "rental_date", "return_date",
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "paid"))


def unmatched_payments(spark: SparkSession, source) -> DataFrame:
    """One row: number and sum of the payments that belong to no rental."""
    t = tables(spark, source)
    return (t.payment.join(t.rental.select("rental_id"), "rental_id", "left_anti")
            .agg(F.count("*").alias("payments"), F.sum("amount").cast(MONEY).alias("amount")))


def rental_fact_table(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Write the fact table and the report of unmatched payments below ``root``.

    They go to ``rental_facts`` and ``unmatched_payments`` (default root: a fresh folder below
    the session's checkpoint folder). Returns the written fact table.
    """
    root = root or scratch_dir(spark, "rental-facts")
    facts = rental_facts(spark, source)
    facts.write.mode("overwrite").parquet(f"{root}/rental_facts")
    unmatched_payments(spark, source).write.mode("overwrite").parquet(f"{root}/unmatched_payments")
    return spark.read.schema(facts.schema).parquet(f"{root}/rental_facts")


LATE_RETURNS_SQL = """
WITH returned AS (
  SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental WHERE return_date IS NOT NULL
)
SELECT i.store_id, strftime(r.return_date, '%Y-%m') AS month, count(*) AS returned,
       count(*) FILTER (WHERE r.return_date > r.rental_date + to_hours(24 * f.rental_days)) AS late
FROM returned r JOIN inventory i USING (inventory_id) JOIN film_terms f USING (film_id)
WHERE f.rental_days IS NOT NULL
GROUP BY ALL
"""

LOST_COPY_COST_SQL = """
WITH last AS (
  SELECT inventory_id, rental_date, return_date FROM rental WHERE inventory_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
)
SELECT i.store_id, count(*) AS lost_copies, CAST(sum(f.replacement_cost) AS DECIMAL(15,2)) AS cost
FROM last JOIN inventory i USING (inventory_id) JOIN film_terms f USING (film_id)
WHERE last.return_date IS NULL
  AND last.rental_date + to_hours(24 * f.rental_days) < (SELECT max(rental_date) FROM rental)
GROUP BY i.store_id
"""

RENTAL_FACTS_SQL = """
SELECT r.rental_id, r.customer_id, r.inventory_id, i.film_id, i.store_id, r.rental_date, r.return_date,
       (SELECT count(*) FROM payment p WHERE p.rental_id = r.rental_id) AS payments,
       (SELECT CAST(sum(amount) AS DECIMAL(15,2)) FROM payment p WHERE p.rental_id = r.rental_id) AS paid
FROM (SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date, return_date FROM rental) r
LEFT JOIN inventory i USING (inventory_id)
"""
