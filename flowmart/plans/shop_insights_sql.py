"""Reference SQL (DuckDB dialect) for products bought together and customer retention."""

from __future__ import annotations

BOUGHT_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT lower(order_id) AS o, product_id AS p FROM order_items WHERE product_id IN (SELECT id FROM catalog)
), t AS (
  SELECT a.p AS product_id, b.p AS partner_id, count(*) AS n
  FROM l a JOIN l b ON a.o = b.o AND a.p <> b.p GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, partner_id) AS place FROM t
)
SELECT product_id, partner_id, place, n AS orders_together,
       (SELECT count(*) FROM l WHERE l.p = r.product_id) AS product_orders
FROM r WHERE place <= 5
"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id AS c, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM shop_orders WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM accounts)
), f AS (SELECT c, min(month) AS cohort_month FROM m GROUP BY c),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, month) AS months_after, count(*) AS customers, cohort_size,
       CAST(CAST((20000 * count(*) + cohort_size) // (2 * cohort_size) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS retention
FROM m JOIN f USING (c) JOIN s USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

PRODUCT_RATINGS_SQL = """
WITH r AS (
  SELECT product_id, rank, EXISTS (
    SELECT 1 FROM shop_orders o JOIN order_items i ON lower(o.id) = lower(i.order_id)
    WHERE o.customer_id = v.customer_id AND i.product_id = v.product_id) AS verified
  FROM reviews v WHERE rank BETWEEN 1 AND 5
), t AS (
  SELECT c.id, c.name, count(rank) AS n, count(rank) FILTER (WHERE verified) AS nv, sum(rank) AS s, sum(rank) FILTER (WHERE verified) AS sv
  FROM catalog c LEFT JOIN r ON r.product_id = c.id GROUP BY c.id, c.name
)
SELECT id, name, n AS reviews, nv AS verified_reviews,
       CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(5,0)) * 0.01 AS DECIMAL(3,2)) AS avg_rank,
       CAST(CAST((200 * sv + nv) // (2 * nv) AS DECIMAL(5,0)) * 0.01 AS DECIMAL(3,2)) AS verified_avg_rank
FROM t
"""
