"""Reference SQL (DuckDB dialect) for merging duplicate accounts."""

from __future__ import annotations

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH k AS (
  SELECT id, first_value(id) OVER (PARTITION BY email ORDER BY coalesce(deleted, false), id) AS kept_id FROM accounts
)
SELECT id, kept_id, (SELECT count(*) FROM shop_orders WHERE customer_id = k.id) AS orders_moved,
       (SELECT count(*) FROM reviews WHERE customer_id = k.id) AS reviews_moved
FROM k WHERE id <> kept_id
"""
