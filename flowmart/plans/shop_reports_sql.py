"""Reference SQL (DuckDB dialect) for the shop reports, used to test them.

Views carry the input tables' names: ``accounts``, ``catalog``, ``shop_orders``
and ``order_items``. Order ids are compared lower-cased.
"""

from __future__ import annotations

TOP_CUSTOMERS_SQL = """
SELECT a.name, a.id, count(*) AS total_orders, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM accounts a JOIN shop_orders o ON a.id = o.customer_id
GROUP BY a.id, a.name
ORDER BY total_orders DESC, a.id ASC
LIMIT 3
"""

ORDER_DETAILS_SQL = """
SELECT o.id AS order_id, o.order_date, a.name AS customer_name, a.email, p.name AS product_name,
       i.quantity, i.price, CAST(i.quantity * i.price AS DECIMAL(21,2)) AS line_total
FROM shop_orders o
JOIN accounts a ON o.customer_id = a.id
JOIN order_items i ON lower(o.id) = lower(i.order_id)
JOIN catalog p ON i.product_id = p.id
ORDER BY o.order_date DESC NULLS FIRST, o.id ASC
"""

SALES_BY_CATEGORY_SQL = """
SELECT p.category, count(DISTINCT lower(o.id)) AS order_count,
       CAST(sum(i.quantity) AS BIGINT) AS total_items_sold,
       CAST(sum(i.quantity * i.price) AS DECIMAL(31,2)) AS total_revenue
FROM shop_orders o
JOIN order_items i ON lower(o.id) = lower(i.order_id)
JOIN catalog p ON i.product_id = p.id
GROUP BY p.category
ORDER BY total_revenue DESC NULLS FIRST, p.category ASC NULLS LAST
"""

CUSTOMER_SUMMARY_SQL = """
SELECT a.name, a.email, count(o.customer_id) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS lifetime_value, max(o.order_date) AS last_order_date
FROM accounts a LEFT JOIN shop_orders o ON a.id = o.customer_id
WHERE a.deleted = FALSE
GROUP BY a.id, a.name, a.email
ORDER BY lifetime_value DESC NULLS LAST, a.id ASC
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT a.name FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.id)
"""

PRODUCT_POPULARITY_SQL = """
SELECT p.name, p.category, p.price, CAST(sum(i.quantity) AS BIGINT) AS total_sold
FROM catalog p LEFT JOIN order_items i ON p.id = i.product_id
GROUP BY p.id, p.name, p.category, p.price
ORDER BY total_sold DESC NULLS LAST, p.price DESC NULLS FIRST, p.id ASC
"""

ACCOUNT_DIRECTORY_SQL = "SELECT id, name FROM accounts"

PRODUCT_STOCK_LOOKUP_SQL = "SELECT id, stock_quantity FROM catalog WHERE id = 1"

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH h AS (SELECT lower(id) AS order_id, max(total_amount) AS total_amount FROM shop_orders GROUP BY 1),
     l AS (SELECT lower(order_id) AS order_id, CAST(sum(quantity * price) AS DECIMAL(31,2)) AS items_total,
                  count(*) AS line_count
           FROM order_items GROUP BY 1)
SELECT h.order_id, h.total_amount, l.items_total, coalesce(l.line_count, 0) AS line_count,
       CAST(h.total_amount - l.items_total AS DECIMAL(32,2)) AS difference
FROM h LEFT JOIN l ON h.order_id = l.order_id
WHERE h.total_amount IS NULL OR l.items_total IS NULL OR h.total_amount <> l.items_total
"""

PRICE_MISMATCH_LINES_SQL = """
SELECT i.order_id, i.product_id, i.quantity, i.price AS line_price, p.price AS catalog_price,
       CAST(i.price - p.price AS DECIMAL(11,2)) AS difference
FROM order_items i JOIN catalog p ON i.product_id = p.id
WHERE i.price IS NOT NULL AND p.price IS NOT NULL AND i.price <> p.price
"""
