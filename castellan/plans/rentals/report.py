"""All eight rental questions as one job, each answer set written to its own folder.

The rental and payment tables feed most questions, so their needed columns are read
once and kept in memory for the duration of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.plans.rentals import questions
from castellan.session import scratch_dir
from castellan.sources.tables import Tables, tables

QUESTIONS = [
    "films_per_category",
    "top_actors_by_rentals",
    "top_actors_by_rentals_ties",
    "top_category_by_revenue",
    "top_category_by_revenue_ties",
    "films_without_inventory",
    "top_actors_in_category",
    "top_actors_in_category_ties",
]


def rental_questions_report(spark: SparkSession, source, output_dir: str | None = None) -> DataFrame:
    """Write the answer of each question to ``output_dir/<question>`` (parquet, replaced
    on each run) and return one row per question with its row count and folder."""
    output_dir = output_dir or scratch_dir(spark, "rental-report")
    t = tables(spark, source)
    frames = {name: t[name] for name in ["category", "film_category", "film", "actor", "film_actor", "inventory"]}
    # The two large tables feed most questions: read them once and keep them in memory.
    frames["rental"] = t.rental.select("rental_id", "inventory_id").persist()
    frames["payment"] = t.payment.select("rental_id", "amount", "payment_date").persist()
    shared = Tables(spark, frames)
    rows = []
    try:
        for name in QUESTIONS:
            answer = getattr(questions, name)(spark, shared)
            path = f"{output_dir}/{name}"
            answer.write.mode("overwrite").parquet(path)
            rows.append((name, spark.read.parquet(path).count(), path))
    finally:
        frames["rental"].unpersist()
        frames["payment"].unpersist()
    return spark.createDataFrame(rows, "question STRING, rows BIGINT, path STRING").select(
        "question", F.col("rows").cast("bigint").alias("rows"), "path")
