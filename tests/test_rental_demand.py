"""Films rented together, recommendations and peak demand, against SQL and small made-up rentals."""

from datetime import datetime

import pytest

from castellan.plans.rentals import demand, recommendations

from conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [
    (recommendations.films_rented_together, recommendations.FILMS_RENTED_TOGETHER_SQL),
    (recommendations.customer_film_recommendations, recommendations.FILM_RECOMMENDATIONS_SQL),
    (demand.film_peak_demand, demand.FILM_PEAK_DEMAND_SQL),
], ids=["together", "recommendations", "peak"])
def test_matches_sql(spark, scale, job, statement):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder, statement))


@pytest.mark.parametrize("long_list", [1, 20, 28])
def test_customers_with_long_lists_count_the_same(spark, long_list):
    folder = data_dir("sf0.01")
    rented = recommendations.rented_films(spark, folder)
    assert_same_rows(recommendations.common_partners(rented, long_list=long_list),
                     duck(folder, recommendations.FILMS_RENTED_TOGETHER_SQL))


def test_one_customer_with_every_film(spark):
    """Customer 0 links all films once; ties then go to the smallest ids."""
    rows = [(0, film) for film in range(60)] + [(1, 40), (1, 50)]
    rented = spark.createDataFrame(rows, "customer_id long, film_id long")
    got = {}
    for row in recommendations.common_partners(rented, k=2, long_list=10).collect():
        got.setdefault(row.film_id, {})[row.rnk] = (row.other_film_id, row.customers)
    assert len(got) == 60
    assert got[0] == {1: (1, 1), 2: (2, 1)} and got[1] == {1: (0, 1), 2: (2, 1)}
    assert got[40] == {1: (50, 2), 2: (0, 1)} and got[50] == {1: (40, 2), 2: (0, 1)}


def test_ranking_gets_more_tasks_with_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS_PER_TASK", 10)
    rented = spark.createDataFrame([(customer, film) for customer in range(8) for film in range(15)],
                                   "customer_id long, film_id long")
    assert recommendations.common_partners(rented).rdd.getNumPartitions() == 1 + 8 * 15 * 14 // 2 // 10


def _day(day, hour=0):
    return datetime(2024, 1, day, hour)


def _peaks(spark, rentals):
    source = {
        "inventory": spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "inventory_id long, film_id long"),
        "rental": spark.createDataFrame(
            rentals, "rental_id long, inventory_id long, rental_date timestamp, return_date timestamp"),
    }
    return {r.film_id: (r.copies, r.peak, r.peak_at) for r in demand.film_peak_demand(spark, source).collect()}


def test_peak_of_touching_open_and_impossible_rentals(spark):
    assert _peaks(spark, []) == {10: (2, 0, None), 11: (1, 0, None)}
    got = _peaks(spark, [
        (1, 1, _day(1), _day(3)), (1, 1, _day(1), _day(3)),  # exported twice
        (2, 2, _day(3), _day(5)),                             # starts as the first comes back
        (3, 1, _day(4), None), (4, 1, _day(6), None),         # the first open one ends as the next begins
        (5, 3, _day(2), _day(2)), (6, 3, _day(3), _day(1)),   # never out
        (7, None, _day(4), None), (8, 99, _day(4), None),     # no known copy
    ])
    assert got == {10: (2, 2, _day(4)), 11: (1, 0, None)}
    # Both open rentals begin together, so neither ends at the other's start.
    assert _peaks(spark, [(1, 3, _day(1), None), (2, 3, _day(1), None)])[11] == (1, 2, _day(1))


def test_tasks_follow_the_pairs_of_films(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS_PER_TASK", 100)
    rented = spark.range(50).selectExpr("id AS customer_id", "explode(sequence(1L, 20L)) AS film_id")
    pairs = recommendations._pair_counts(rented)
    assert pairs.rdd.getNumPartitions() >= 50 * 190 // 100
    assert {(r["customers"]) for r in pairs.collect()} == {50} and pairs.count() == 380
