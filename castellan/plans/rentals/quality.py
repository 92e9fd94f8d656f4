"""Referential and data-quality checks on the rental database.

All checks are anti joins or grouped counts, which Spark plans as shuffle or
broadcast joins with no row ever routed through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.sources.tables import tables

# The foreign keys of the rental schema: (child table, column, parent table, key).
REFERENCES = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]

_RENTAL_COLUMNS = ["rental_id", "inventory_id", "customer_id", "rental_date"]


def rentals_without_payment(spark: SparkSession, source) -> DataFrame:
    """One row per rental id that no payment refers to."""
    t = tables(spark, source)
    paid = t.payment.select("rental_id").where(F.col("rental_id").isNotNull())
    return (t.rental.select(*_RENTAL_COLUMNS)
            .join(paid, "rental_id", "left_anti")
            .dropDuplicates(["rental_id"]))


def payments_without_rental(spark: SparkSession, source) -> DataFrame:
    """Payments whose rental id is NULL or names no rental."""
    t = tables(spark, source)
    return (t.payment.select("payment_id", "rental_id", "amount", "payment_date")
            .join(t.rental.select("rental_id"), "rental_id", "left_anti")
            .select("payment_id", "rental_id", "amount", "payment_date"))


def open_rentals(spark: SparkSession, source) -> DataFrame:
    """One row per rental id not yet returned."""
    t = tables(spark, source)
    return (t.rental.where(F.col("return_date").isNull())
            .select(*_RENTAL_COLUMNS).dropDuplicates(["rental_id"]))


def categories_without_films(spark: SparkSession, source) -> DataFrame:
    """Categories no film_category row links to."""
    t = tables(spark, source)
    return (t.category.select("category_id", "name")
            .join(t.film_category.select("category_id"), "category_id", "left_anti"))


def actors_without_films(spark: SparkSession, source) -> DataFrame:
    """Actors with no cast link."""
    t = tables(spark, source)
    return (t.actor.select("actor_id", "first_name", "last_name")
            .join(t.film_actor.select("actor_id"), "actor_id", "left_anti"))


def orphan_references(spark: SparkSession, source) -> DataFrame:
    """Per foreign key: rows naming a missing parent, and rows with a NULL reference."""
    t = tables(spark, source)
    parts = []
    for child, column, parent, key in REFERENCES:
        keys = t[parent].select(F.col(key).alias("_k"))
        refs = t[child].select(F.col(column).alias("_v"))
        unmatched = refs.join(keys, refs["_v"] == keys["_k"], "left_anti")
        parts.append(unmatched.agg(
            F.lit(f"{child}.{column}").alias("reference"),
            F.count("_v").cast("bigint").alias("orphan_rows"),
            F.sum(F.when(F.col("_v").isNull(), 1).otherwise(0)).cast("bigint").alias("null_rows"),
        ).select("reference", "orphan_rows", F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows")))
    return reduce(DataFrame.unionByName, parts)


def rental_duplicates(spark: SparkSession, source) -> DataFrame:
    """Rental ids exported more than once, with their number of rows."""
    t = tables(spark, source)
    return (t.rental.groupBy("rental_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
