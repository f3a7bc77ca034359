"""Reference SQL (DuckDB dialect) for the data-quality checks, used to test them.

Written out per table and column from the declared rules, over views named
after the input tables.
"""

from __future__ import annotations

_REF = {
    "catalog": "CAST(id AS VARCHAR)",
    "accounts": "CAST(id AS VARCHAR)",
    "reviews": "CAST(id AS VARCHAR)",
    "shop_orders": "id",
    "order_items": "coalesce(order_id, '') || '/' || coalesce(CAST(product_id AS VARCHAR), '')",
}

_REQUIRED = {
    "catalog": ["id", "name", "description", "category", "price", "stock_quantity"],
    "accounts": ["id", "name", "email", "passwd_hash"],
    "reviews": ["id", "product_id", "customer_id", "review", "rank"],
    "shop_orders": ["id"],
    "order_items": ["order_id", "product_id"],
}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_REF[t]} AS row_ref, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t, cols in _REQUIRED.items()
    for c in cols
)

_RULES = [
    ("catalog", "category_in_list", "category IN ('coffee', 'mug', 't-shirt')"),
    ("catalog", "price_positive", "price > 0"),
    ("catalog", "stock_not_negative", "stock_quantity >= 0"),
    ("reviews", "rank_1_to_5", "rank BETWEEN 1 AND 5"),
    ("order_items", "quantity_positive", "quantity > 0"),
]

CHECK_PREDICATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_REF[t]} AS row_ref, '{r}' AS rule FROM {t} WHERE NOT ({p})"
    for t, r, p in _RULES
)

CHECK_UNIQUE_SQL = """
SELECT 'catalog' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM catalog WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'id', CAST(id AS VARCHAR), count(*) FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'email', email, count(*) FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'reviews', 'id', CAST(id AS VARCHAR), count(*) FROM reviews WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', 'id', lower(id), count(*) FROM shop_orders WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1
UNION ALL
SELECT 'order_items', 'order_id,product_id', lower(order_id) || '/' || CAST(product_id AS VARCHAR), count(*)
FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY lower(order_id), product_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = f"""
SELECT 'reviews' AS table_name, {_REF['reviews']} AS row_ref, 'product_id' AS column_name,
       CAST(product_id AS VARCHAR) AS missing_value
FROM reviews r WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog p WHERE p.id = r.product_id)
UNION ALL
SELECT 'reviews', {_REF['reviews']}, 'customer_id', CAST(customer_id AS VARCHAR)
FROM reviews r WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.customer_id)
UNION ALL
SELECT 'shop_orders', {_REF['shop_orders']}, 'customer_id', CAST(customer_id AS VARCHAR)
FROM shop_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = o.customer_id)
UNION ALL
SELECT 'order_items', {_REF['order_items']}, 'order_id', order_id
FROM order_items i WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE lower(o.id) = lower(i.order_id))
UNION ALL
SELECT 'order_items', {_REF['order_items']}, 'product_id', CAST(product_id AS VARCHAR)
FROM order_items i WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog p WHERE p.id = i.product_id)
"""

_UUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"


def _amount(col: str) -> str:
    return f"(abs({col}) >= 100000000 OR {col} <> round({col}, 2))"


CHECK_TYPE_BOUNDS_SQL = f"""
SELECT 'catalog' AS table_name, {_REF['catalog']} AS row_ref, 'name' AS column_name, 'name_length' AS rule
FROM catalog WHERE length(name) > 100
UNION ALL
SELECT 'catalog', {_REF['catalog']}, 'price', 'amount_range' FROM catalog WHERE {_amount('price')}
UNION ALL
SELECT 'shop_orders', {_REF['shop_orders']}, 'total_amount', 'amount_range' FROM shop_orders WHERE {_amount('total_amount')}
UNION ALL
SELECT 'shop_orders', {_REF['shop_orders']}, 'id', 'uuid_shape' FROM shop_orders WHERE NOT regexp_full_match(id, {_UUID})
UNION ALL
SELECT 'order_items', {_REF['order_items']}, 'price', 'amount_range' FROM order_items WHERE {_amount('price')}
UNION ALL
SELECT 'order_items', {_REF['order_items']}, 'order_id', 'uuid_shape' FROM order_items
WHERE NOT regexp_full_match(order_id, {_UUID})
"""

SHOP_QUALITY_AUDIT_SQL = f"""
SELECT check_name, table_name, detail, count(*) AS violations FROM (
  SELECT 'not_null' AS check_name, table_name, column_name AS detail FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT 'predicate', table_name, rule FROM ({CHECK_PREDICATE_SQL})
  UNION ALL SELECT 'unique', table_name, key_columns FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT 'foreign_key', table_name, column_name FROM ({CHECK_FOREIGN_KEY_SQL})
  UNION ALL SELECT 'type_bounds', table_name, column_name FROM ({CHECK_TYPE_BOUNDS_SQL})
) v
GROUP BY 1, 2, 3
"""
