"""DuckDB reference queries for the price jobs that produce exact results."""

from loadbay.jobs.tables_sql import FEED_RECORDS, json_value

UNIFY_PRICE_HISTORY = f"""
WITH seen AS (
    SELECT 'table' AS origin, store_code, sku, price_month AS observed_on, price FROM price_history
    UNION ALL
    SELECT 'feed', {json_value("store_code", "VARCHAR")}, {json_value("sku", "VARCHAR")},
           {json_value("seen_at", "TIMESTAMP")}::DATE, {json_value("price", "DECIMAL(8,2)")}
    FROM {FEED_RECORDS}
    UNION ALL
    SELECT 'receipt', store_code, item.sku, sold_at::DATE, item.unit_price
    FROM (SELECT *, unnest(line_items) AS item FROM receipt_docs)
)
SELECT origin, upper(trim(store_code, ' ')) AS store_code, upper(trim(sku, ' ')) AS sku,
       observed_on, price
FROM seen
WHERE trim(store_code, ' ') <> '' AND trim(sku, ' ') <> '' AND observed_on IS NOT NULL AND price > 0
"""

PRICE_ELASTICITY = """
WITH centred AS (
    SELECT sku, store_code, ln(price) - avg(ln(price)) OVER series AS x,
           ln(units_sold) - avg(ln(units_sold)) OVER series AS y,
           min(price) OVER series < max(price) OVER series AS varies
    FROM price_history WHERE units_sold > 0 AND price > 0 AND price <= 100
    WINDOW series AS (PARTITION BY sku, store_code)
)
SELECT sku, count(*) AS observations, count(DISTINCT store_code) AS stores,
       if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY sku
"""
