"""Plain SQL statements of the rental questions, for checking the DataFrame jobs
against an independent engine (DuckDB) over the same tables.

Only questions whose answer is fully determined have a statement here; a top-k
whose ties at the cut may fall either way has none.
"""

RENTALS_WITHOUT_PAYMENT_SQL = """
SELECT DISTINCT r.rental_id, r.inventory_id, r.customer_id, r.rental_date
FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""

PAYMENTS_WITHOUT_RENTAL_SQL = """
SELECT p.payment_id, p.rental_id, p.amount, p.payment_date
FROM payment p
WHERE p.rental_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = p.rental_id)
"""

OPEN_RENTALS_SQL = """
SELECT DISTINCT rental_id, inventory_id, customer_id, rental_date
FROM rental WHERE return_date IS NULL
"""

CATEGORIES_WITHOUT_FILMS_SQL = """
SELECT c.category_id, c.name FROM category c
WHERE NOT EXISTS (SELECT 1 FROM film_category fc WHERE fc.category_id = c.category_id)
"""

ACTORS_WITHOUT_FILMS_SQL = """
SELECT a.actor_id, a.first_name, a.last_name FROM actor a
WHERE NOT EXISTS (SELECT 1 FROM film_actor fa WHERE fa.actor_id = a.actor_id)
"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{column}' AS reference,
  CAST(COUNT(*) FILTER (WHERE x.{column} IS NOT NULL AND NOT EXISTS
    (SELECT 1 FROM {parent} y WHERE y.{key} = x.{column})) AS BIGINT) AS orphan_rows,
  CAST(COUNT(*) FILTER (WHERE x.{column} IS NULL) AS BIGINT) AS null_rows
FROM {child} x"""
    for child, column, parent, key in [
        ("film_category", "film_id", "film", "film_id"),
        ("film_category", "category_id", "category", "category_id"),
        ("film_actor", "actor_id", "actor", "actor_id"),
        ("film_actor", "film_id", "film", "film_id"),
        ("inventory", "film_id", "film", "film_id"),
        ("rental", "inventory_id", "inventory", "inventory_id"),
        ("payment", "rental_id", "rental", "rental_id"),
    ])

RENTAL_DUPLICATES_SQL = """
SELECT rental_id, COUNT(*) AS copies FROM rental GROUP BY rental_id HAVING COUNT(*) >= 2
"""

PAYMENT_AMOUNT_QUARTILES_SQL = """
SELECT 0.25 AS p, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.25) AS DOUBLE) AS value FROM payment
UNION ALL
SELECT 0.5, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DOUBLE) FROM payment
UNION ALL
SELECT 0.75, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.75) AS DOUBLE) FROM payment
"""

PAYMENT_NTILE_SQL = """
SELECT payment_id,
       CAST(NTILE(10) OVER (ORDER BY amount ASC NULLS LAST, payment_id) AS INTEGER) AS tile
FROM payment
"""

PAYMENT_AMOUNT_CODES_SQL = """
WITH codes AS (
  SELECT amount, CAST(DENSE_RANK() OVER (ORDER BY amount) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT amount FROM payment WHERE amount IS NOT NULL))
SELECT p.payment_id,
       COALESCE(c.code, (SELECT COUNT(*) FROM codes)) AS amount_code
FROM payment p LEFT JOIN codes c ON p.amount = c.amount
"""

CUSTOMER_REVENUE_RANKING_SQL = """
WITH per_customer AS (
  SELECT customer_id, CAST(SUM(amount) AS DECIMAL(15,2)) AS total_paid, COUNT(*) AS payments
  FROM payment GROUP BY customer_id)
SELECT customer_id, total_paid, payments,
       RANK() OVER (ORDER BY total_paid DESC NULLS FIRST) AS rnk
FROM per_customer
"""
