from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from castellan.operators.ranking import top_k, top_k_with_ties
from castellan.plans.rentals import payments, quality, returns
from castellan.plans.rentals import sql_statements as sql

from conftest import assert_same_rows, data_dir, duck

ORACLE_CASES = [
    (quality.rentals_without_payment, sql.RENTALS_WITHOUT_PAYMENT_SQL, False),
    (quality.payments_without_rental, sql.PAYMENTS_WITHOUT_RENTAL_SQL, False),
    (quality.open_rentals, sql.OPEN_RENTALS_SQL, False),
    (quality.categories_without_films, sql.CATEGORIES_WITHOUT_FILMS_SQL, False),
    (quality.actors_without_films, sql.ACTORS_WITHOUT_FILMS_SQL, False),
    (quality.orphan_references, sql.ORPHAN_REFERENCES_SQL, False),
    (quality.rental_duplicates, sql.RENTAL_DUPLICATES_SQL, False),
    (payments.exact_percentiles, sql.PAYMENT_AMOUNT_QUARTILES_SQL, False),
    (payments.ntile_payments, sql.PAYMENT_NTILE_SQL, False),
    (payments.dense_rank_amounts, sql.PAYMENT_AMOUNT_CODES_SQL, False),
    (returns.rental_late_returns, returns.LATE_RETURNS_SQL, False),
    (returns.lost_copy_cost, returns.LOST_COPY_COST_SQL, False),
    (returns.rental_fact_table, returns.RENTAL_FACTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, scale, job, statement, ordered):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder, statement), ordered=ordered)


def _frames(spark, category=(), film_category=(), film=(), actor=(), film_actor=(),
            inventory=(), rental=(), payment=()):
    return {
        "category": spark.createDataFrame(list(category), "category_id long, name string"),
        "film_category": spark.createDataFrame(list(film_category), "film_id long, category_id long"),
        "film": spark.createDataFrame(list(film), "film_id long, title string"),
        "actor": spark.createDataFrame(list(actor), "actor_id long, first_name string, last_name string"),
        "film_actor": spark.createDataFrame(list(film_actor), "actor_id long, film_id long"),
        "inventory": spark.createDataFrame(list(inventory), "inventory_id long, film_id long"),
        "rental": spark.createDataFrame(list(rental), "rental_id long, inventory_id long"),
        "payment": spark.createDataFrame(list(payment), "rental_id long, amount decimal(5,2), payment_date timestamp"),
    }


def _revenue_world(spark, amounts):
    """Category i has film i with one copy and one rental paid ``amounts[i]``."""
    n = len(amounts)
    return _frames(
        spark,
        category=[(i, f"cat{i}") for i in range(n)],
        film_category=[(i, i) for i in range(n)],
        film=[(i, f"film{i}") for i in range(n)],
        inventory=[(i, i) for i in range(n)],
        rental=[(i, i) for i in range(n)],
        payment=[(i, None if a is None else Decimal(a), None) for i, a in enumerate(amounts)],
    )


def test_top_k_and_ties_operators(spark):
    frame = spark.createDataFrame([(i, c) for i, c in enumerate([5, 4, 3, 3, 2])], "id long, n long")
    assert top_k(frame, 3, [F.col("n").desc(), F.col("id")]).count() == 3
    assert top_k_with_ties(frame, 3, "n").count() == 4
    flat = spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 5, 4])], "id long, n long")
    assert top_k_with_ties(flat, 3, "n").count() == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_quartiles_and_bins_within_rank_bounds(spark, scale):
    folder = data_dir(scale)
    amounts = sorted(r.amount for r in spark.read.parquet(f"{folder}/payment.parquet")
                     .where("amount IS NOT NULL").select("amount").collect())
    n = len(amounts)
    for r in payments.approx_percentiles(spark, folder).collect():
        ranks = [i for i, v in enumerate(amounts) if v == r.value]
        assert ranks, r
        assert min(abs(i - r.p * n) for i in ranks) <= 0.01 * n + 1
    bins = payments.approx_quantile_bins(spark, folder, k=10).join(
        spark.read.parquet(f"{folder}/payment.parquet").select("payment_id", "amount"), "payment_id").collect()
    assert all((r.bin is None) == (r.amount is None) for r in bins)
    valued = sorted((r.amount, r.bin) for r in bins if r.amount is not None)
    assert [b for _, b in valued] == sorted(b for _, b in valued)  # non-decreasing in amount
    by_amount = {}
    for a, b in valued:
        by_amount.setdefault(a, set()).add(b)
    assert all(len(s) == 1 for s in by_amount.values())  # equal amounts share a bin
    # A bin may differ from the exact equal-count bin only near a boundary: within the
    # sketch's rank error, widened by the row's tie group, which must move as a block.
    m = len(valued)
    ties = {a: sum(1 for x, _ in valued if x == a) for a in by_amount}
    for pos, (a, b) in enumerate(valued):
        if b != pos * 10 // m + 1:
            nearest = min(abs(pos - j * m / 10) for j in range(1, 10))
            assert nearest <= 0.01 * m + ties[a]


def test_many_ties_at_the_cut_stay_spread(spark):
    frame = spark.range(20_000).selectExpr("id", "if(id < 1500, 100000 - id, 7) AS n")
    kept = top_k_with_ties(frame, 2_000, "n", rank_col="rnk")
    assert kept.count() == 20_000
    assert kept.where("n = 7").agg(F.min("rnk"), F.max("rnk")).first() == (1501, 1501)
    assert top_k_with_ties(frame, 1_500, "n").count() == 1_500
    assert top_k_with_ties(frame, 0, "n").count() == 0


def test_fact_table_accounts_for_every_payment(spark, scratch):
    folder = data_dir("odd")
    facts = returns.rental_fact_table(spark, folder, scratch)
    apart = spark.read.parquet(f"{scratch}/unmatched_payments").first()
    total = spark.read.parquet(f"{folder}/payment.parquet").agg(F.sum("amount"), F.count("*")).first()
    paid = facts.agg(F.sum("paid"), F.sum("payments")).first()
    assert (paid[0] or 0) + (apart.amount or 0) == total[0]
    assert paid[1] + apart.payments == total[1]
