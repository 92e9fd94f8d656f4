"""Plain SQL statements of the sales feed jobs, for checking the DataFrame jobs
against an independent engine (DuckDB and its JSON functions) over ``api_pages``.

Record texts are compared through their parsed values elsewhere; the statements
here cover the typed outputs, audits and reports.
"""

_PIPELINE = """
pages AS (
  SELECT *, (status = 200 AND coalesce(json_valid(body), false)
             AND json_type(body) = 'ARRAY') AS ok_array
  FROM api_pages),
classified AS (
  SELECT *, (status = 404 OR (ok_array AND json_array_length(body) = 0)) AS is_end FROM pages),
runs AS (
  SELECT run_id, any_value(shop) AS shop, any_value(sale_date) AS sale_date,
         min(fetched_at) AS started,
         min(CASE WHEN is_end THEN page END) AS end_page,
         min(CASE WHEN NOT is_end AND NOT ok_array THEN page END) AS first_bad
  FROM classified GROUP BY run_id),
outcomes AS (
  SELECT *, (end_page IS NOT NULL AND (first_bad IS NULL OR first_bad > end_page)) AS succeeded
  FROM runs),
effective AS (
  SELECT shop, sale_date, run_id, end_page FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY shop, sale_date ORDER BY started DESC, run_id DESC) AS rn
    FROM outcomes WHERE succeeded) WHERE rn = 1),
data_pages AS (
  SELECT c.shop, c.sale_date, c.run_id, c.page, c.body
  FROM classified c JOIN effective e ON c.run_id = e.run_id AND c.page < e.end_page),
records AS (
  SELECT shop, sale_date, run_id, page,
         unnest(json_extract(body, '$[*]')) AS rec,
         unnest(generate_series(1, CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM data_pages),
checked AS (
  SELECT *,
    (json_type(rec) = 'OBJECT'
     AND json_type(rec, '$.client') = 'VARCHAR'
     AND json_type(rec, '$.purchase_date') = 'VARCHAR'
     AND json_type(rec, '$.product') = 'VARCHAR'
     AND json_type(rec, '$.price') IN ('BIGINT', 'UBIGINT')
     AND TRY_CAST(json_extract(rec, '$.price') AS BIGINT) BETWEEN -2147483648 AND 2147483647
    ) AS valid
  FROM records),
verdicts AS (
  SELECT shop, sale_date, COUNT(*) AS record_count,
         COUNT(*) FILTER (WHERE NOT coalesce(valid, false)) AS bad_count
  FROM checked GROUP BY shop, sale_date),
staged AS (
  SELECT c.shop, c.sale_date,
         json_extract_string(c.rec, '$.client') AS client,
         json_extract_string(c.rec, '$.purchase_date') AS purchase_date,
         json_extract_string(c.rec, '$.product') AS product,
         CAST(json_extract(c.rec, '$.price') AS INTEGER) AS price
  FROM checked c JOIN verdicts v ON c.shop = v.shop AND c.sale_date = v.sale_date
  WHERE v.bad_count = 0)
"""

STAGED_SALES_SQL = f"WITH {_PIPELINE} SELECT * FROM staged"

RAW_RECORD_KEYS_SQL = f"WITH {_PIPELINE} SELECT shop, sale_date, run_id, page, pos FROM records"

STAGING_REJECTS_SQL = f"""WITH {_PIPELINE}
SELECT shop, sale_date, record_count, bad_count FROM verdicts WHERE bad_count > 0"""

LOAD_AUDIT_SQL = f"""WITH {_PIPELINE},
per_run AS (SELECT run_id, COUNT(*) AS pages, SUM(json_array_length(body)) AS records
            FROM data_pages GROUP BY run_id),
per_key AS (SELECT shop, sale_date, COUNT(*) AS runs,
                   COUNT(*) FILTER (WHERE NOT succeeded) AS failed_runs
            FROM outcomes GROUP BY shop, sale_date)
SELECT k.shop, k.sale_date, e.run_id,
       CAST(coalesce(r.pages, 0) AS BIGINT) AS pages,
       CAST(coalesce(r.records, 0) AS BIGINT) AS records,
       k.runs, k.failed_runs
FROM per_key k
LEFT JOIN effective e ON k.shop = e.shop AND k.sale_date = e.sale_date
LEFT JOIN per_run r ON e.run_id = r.run_id"""

DAILY_SALES_TOTALS_SQL = f"""WITH {_PIPELINE}
SELECT purchase_date, COUNT(*) AS sale_count, CAST(SUM(price) AS BIGINT) AS revenue
FROM staged GROUP BY purchase_date"""

PRODUCT_REVENUE_RANKING_SQL = f"""WITH {_PIPELINE},
per_product AS (SELECT product, CAST(SUM(price) AS BIGINT) AS revenue, COUNT(*) AS sale_count
                FROM staged GROUP BY product)
SELECT product, revenue, sale_count,
       RANK() OVER (ORDER BY revenue DESC NULLS FIRST) AS rnk
FROM per_product"""

TOP_CLIENTS_BY_SPEND_TIES_SQL = f"""WITH {_PIPELINE},
per_client AS (SELECT client, CAST(SUM(price) AS BIGINT) AS spend, COUNT(*) AS purchases
               FROM staged GROUP BY client),
ranked AS (SELECT *, RANK() OVER (ORDER BY spend DESC NULLS FIRST) AS rnk FROM per_client)
SELECT client, spend, purchases FROM ranked WHERE rnk <= 10
ORDER BY spend DESC NULLS FIRST, client NULLS LAST"""

LATE_SALE_RECORDS_SQL = f"""WITH {_PIPELINE},
late AS (SELECT *, CAST(date_diff('day', TRY_CAST(purchase_date AS DATE), CAST(sale_date AS DATE)) AS INTEGER)
                   AS days_late FROM staged)
SELECT sale_date, days_late, COUNT(*) AS records, CAST(SUM(price) AS BIGINT) AS revenue
FROM late WHERE days_late > 0 GROUP BY sale_date, days_late"""

REPEATED_SALE_RECORDS_SQL = f"""WITH {_PIPELINE}
SELECT shop, sale_date, client, purchase_date, product, price, COUNT(*) AS copies
FROM staged GROUP BY ALL HAVING COUNT(*) >= 2"""
