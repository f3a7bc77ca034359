"""Reference SQL (DuckDB dialect) for the deterministic shop table changes, used to test them.

Views carry the input tables' names. Parameters are the registered jobs'
defaults: account 1 is soft-deleted, products 1 and 3 are restocked, product 1's
stock is read, and the unsold products are deleted.
"""

from __future__ import annotations

SHOP_TABLE_SETUP_SQL = """
SELECT 'catalog' AS table_name, count(*) AS row_count FROM catalog
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
"""

ASSIGN_SERIAL_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM accounts) + row_number() OVER (ORDER BY seq) AS id
FROM signups
"""

SOFT_DELETE_ACCOUNTS_SQL = """
SELECT id, name, email, passwd_hash, created_at, CASE WHEN id = 1 THEN TRUE ELSE deleted END AS deleted
FROM accounts
"""

UPDATE_STOCK_WHERE_SQL = """
SELECT id, name, description, category, price,
       CAST(CASE WHEN id = 1 THEN stock_quantity + 150 WHEN id = 3 THEN stock_quantity + 50
                 ELSE stock_quantity END AS INTEGER) AS stock_quantity
FROM catalog
"""

_NET_MOVES = """
SELECT product_id, sum(delta) AS net
FROM (SELECT DISTINCT move_id, product_id, delta FROM stock_moves) m
GROUP BY product_id
"""

ADJUST_STOCK_SQL = f"""
SELECT c.id, c.name, c.description, c.category, c.price,
       CAST(c.stock_quantity + coalesce(n.net, 0) AS INTEGER) AS stock_quantity
FROM catalog c LEFT JOIN ({_NET_MOVES}) n ON c.id = n.product_id
"""

STOCK_STREAM_APPLY_SQL = f"""
SELECT c.id, CAST(c.stock_quantity + coalesce(n.net, 0) AS INTEGER) AS stock_quantity
FROM catalog c LEFT JOIN ({_NET_MOVES}) n ON c.id = n.product_id
"""

PURGE_DELETED_ACCOUNTS_SQL = """
SELECT a.id, count(r.id) AS reviews_removed
FROM accounts a LEFT JOIN reviews r ON r.customer_id = a.id
WHERE a.deleted = TRUE AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.id)
GROUP BY a.id
"""

DELETE_PRODUCTS_CASCADE_SQL = """
SELECT p.id, count(r.id) AS reviews_removed
FROM catalog p LEFT JOIN reviews r ON r.product_id = p.id
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.id)
GROUP BY p.id
"""

PRODUCT_LOOKUP_BY_NAME_SQL = "SELECT id, name FROM catalog WHERE name = (SELECT name FROM catalog ORDER BY id LIMIT 1)"

INSERT_ITEMS_IF_ABSENT_SQL = """
SELECT order_id, product_id, quantity, price FROM order_items
UNION ALL
(SELECT order_id, product_id, quantity, price FROM added_items a
 WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE lower(i.order_id) = lower(a.order_id) AND i.product_id = a.product_id)
 QUALIFY row_number() OVER (PARTITION BY lower(order_id), product_id ORDER BY line_no) = 1)
"""
