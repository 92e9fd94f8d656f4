"""Films that the same customers rented, and what to recommend to each customer.

A customer has rented a film when one of their rentals is of a copy of it; how often and when
don't matter, and copies of films missing from the film table are left out.

The customers of every pair of films are counted through the customers' own lists of films. That
takes a list's length squared, so customers with very many films are counted another way: films
with the same set of such customers are alike to them, and only a few of each set can be among
the best partners of a film.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.session import written
from castellan.sources.tables import tables

PARTNERS = 5
# Customers with more films than this are counted by sets of films.
LONG_LIST = 500
# Pairs of films of one customer that one task lists or counts.
PAIRS_PER_TASK = 2_000_000


def rented_films(spark: SparkSession, source) -> DataFrame:
    """Distinct customer_id and film_id, stored because all steps below read them several times."""
    t = tables(spark, source)
    rented = (t.rental.select("customer_id", "inventory_id")
              .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(t.film.select("film_id"), "film_id", "left_semi"))
    return written(rented.select("customer_id", "film_id").distinct(), "rented-films")


def _best(df: DataFrame, k: int, group: str, *order: Column) -> DataFrame:
    """The first k rows of each group, numbered in ``rnk``; each task first keeps its own best k."""
    return df.withColumn("rnk", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rnk") <= k)


def _tasks(rented: DataFrame) -> int:
    """Short lists make many pairs, so the number of tasks follows the pairs and not the size of ``rented``."""
    films = rented.groupBy("customer_id").agg(F.count("*").alias("n"))
    n_pairs = films.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    return max(rented.sparkSession.sparkContext.defaultParallelism, 1 + n_pairs // PAIRS_PER_TASK)


def _pair_counts(rented: DataFrame, tasks: int | None = None) -> DataFrame:
    """film_id, other_film_id and the customers who rented both, in both directions."""
    tasks = tasks or _tasks(rented)
    lists = rented.repartition(tasks, "customer_id")
    pairs = (lists.join(lists.withColumnRenamed("film_id", "other_film_id"), "customer_id")
             .where("film_id < other_film_id").repartition(tasks, "film_id", "other_film_id")
             .groupBy("film_id", "other_film_id").agg(F.count("*").alias("customers")))
    return pairs.select(F.inline(F.array(
        F.struct("film_id", "other_film_id", "customers"),
        F.struct(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id"), "customers"))))


def _with_long_lists(pairs: DataFrame, rented: DataFrame, k: int) -> DataFrame:
    """``pairs`` with the customers of ``rented`` added, and those pairs that only they make and that can matter.

    ``fans`` stands for the set of these customers who rented a film, as 128 bits of hash. Films of one set
    have equally many of them in common with any other film, so beyond the k + 1 smallest ids of a
    set (one may be the film itself) a film is only among the best k when other customers link it too.
    """
    fans = F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), F.col("customer_id"))).alias(f"h{seed}") for seed in (1, 2)])
    films = written(rented.groupBy("film_id").agg(fans.alias("fans")), "fans")
    other_films = films.select(F.col("film_id").alias("other_film_id"), F.col("fans").alias("other_fans"))
    sets = rented.join(films, "film_id").select("customer_id", "fans").distinct()
    common = written(sets.join(sets.withColumnRenamed("fans", "other_fans"), "customer_id")
                     .groupBy("fans", "other_fans").agg(F.count("*").alias("common")), "common-fans")
    first = _best(other_films, k + 1, "other_fans", F.col("other_film_id")).drop("rnk")
    partners = _best(common.join(first, "other_fans"), k + 1, "fans", F.desc("common"), F.col("other_film_id"))
    added = (films.join(partners.select("fans", "other_film_id"), "fans").where("film_id != other_film_id")
             .select("film_id", "other_film_id", F.lit(0).cast("bigint").alias("customers")))
    return (pairs.unionByName(added).groupBy("film_id", "other_film_id").agg(F.sum("customers").alias("customers"))
            .join(films, "film_id", "left").join(other_films, "other_film_id", "left")
            .join(common, ["fans", "other_fans"], "left")
            .select("film_id", "other_film_id", (F.col("customers") + F.coalesce("common", F.lit(0))).alias("customers")))


def common_partners(rented: DataFrame, k: int = PARTNERS, long_list: int = LONG_LIST) -> DataFrame:
    """film_id, rnk, other_film_id, customers: the k films that most customers of a film also rented.

    Ties go to the smaller other_film_id. ``long_list`` changes how customers are counted, never the result.
    """
    if k < 1 or long_list < 1:
        raise ValueError("k and long_list must be positive")
    long_lists = (rented.groupBy("customer_id").agg(F.count("*").alias("films")).where(F.col("films") > long_list)
                  .select("customer_id"))
    many = written(rented.join(long_lists, "customer_id", "left_semi"), "long-lists")
    short = rented if many.isEmpty() else rented.join(long_lists, "customer_id", "left_anti")
    tasks = _tasks(short)
    pairs = _pair_counts(short, tasks)
    if short is not rented:
        pairs = _with_long_lists(pairs, many, k)
    # The more films there are, the fewer partners of one film meet in a task that counts pairs, and the more
    # rows are left to rank.
    return _best(pairs.repartition(tasks, "film_id"), k, "film_id", F.desc("customers"), F.col("other_film_id")).select(
        "film_id", "rnk", "other_film_id", "customers")


def films_rented_together(spark: SparkSession, source, k: int = PARTNERS) -> DataFrame:
    """For each film, the k other films that most of its customers also rented."""
    return common_partners(rented_films(spark, source), k)


def customer_film_recommendations(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """For each customer, the k films they haven't rented that go best with those they have.

    Each rented film proposes its five partners of :func:`films_rented_together` with their number of
    common customers; a proposed film's score is the sum. Ties go to the smaller film_id.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rented = rented_films(spark, source)
    proposed = rented.join(common_partners(rented).select("film_id", "other_film_id", "customers"), "film_id").select(
        "customer_id", F.col("other_film_id").alias("film_id"), F.col("customers").alias("score"), F.lit(False).alias("known"))
    known = rented.select("customer_id", "film_id", F.lit(0).cast("bigint").alias("score"), F.lit(True).alias("known"))
    scores = (proposed.unionByName(known).groupBy("customer_id", "film_id")
              .agg(F.sum("score").alias("score"), F.bool_or("known").alias("known")).where("not known"))
    return _best(scores, k, "customer_id", F.desc("score"), F.col("film_id")).select("customer_id", "rnk", "film_id", "score")


_TOGETHER = """
WITH rented AS (
  SELECT DISTINCT r.customer_id, i.film_id
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id
), together AS (
  SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY customers DESC, other_film_id) AS rnk,
         other_film_id, customers
  FROM (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS customers
        FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL)
  QUALIFY rnk <= 5
)
"""

FILMS_RENTED_TOGETHER_SQL = _TOGETHER + "SELECT * FROM together"

FILM_RECOMMENDATIONS_SQL = _TOGETHER + """
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, film_id) AS rnk, film_id, score
FROM (SELECT r.customer_id, t.other_film_id AS film_id, CAST(sum(t.customers) AS BIGINT) AS score
      FROM rented r JOIN together t USING (film_id) GROUP BY ALL) s
WHERE NOT EXISTS (SELECT 1 FROM rented r WHERE r.customer_id = s.customer_id AND r.film_id = s.film_id)
QUALIFY rnk <= 5
"""
