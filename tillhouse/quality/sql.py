"""The quality checks, restated as plain DuckDB SQL over the input tables for the tests to compare."""

import string

from tillhouse.feeds import FEEDS
from tillhouse.operators.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_INVENTORY,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_PRODUCTS,
    INVENTORY_FACT,
    LATEST_ORDERS,
    ORDER_FACT,
    PRICED_ORDERS,
    VALID_PRODUCTS,
    as_date,
    as_integer,
    as_number,
    money_sum,
    as_utc,
)
from tillhouse.sources.sql import FILE_CREATED_EVENTS_SQL, PARSED_FILES_SQL

FILE_VERDICTS = f"""
SELECT file_path, verdict, if(verdict IN ('ok', 'drifted'), len(data), NULL) AS data_lines,
       if(verdict IN ('ok', 'drifted'), len(list_filter(data, lambda f: len(f) <> len(header))), NULL) AS ragged_lines
FROM ({PARSED_FILES_SQL})"""

DELIVERY_STATUS = f"""
SELECT file_path,
       CASE WHEN arrived_at IS NULL THEN 'missing_file' WHEN count(notice_id) = 0 THEN 'unannounced'
            WHEN count(notice_id) > 1 THEN 'repeated' ELSE 'ok' END AS status,
       count(notice_id) AS notice_count, min(noticed_at) AS first_noticed_at, arrived_at
FROM ({FILE_CREATED_EVENTS_SQL})
FULL JOIN (SELECT file_path, {as_utc("arrived_at")} AS arrived_at FROM landing_files) USING (file_path)
GROUP BY file_path, arrived_at"""

CONVERSIONS = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, {column} AS raw_value, ({number})::DOUBLE AS number_value,
       ({day})::DATE AS date_value, count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, number, day in [
        ("raw_products", "price", as_number("price"), "NULL"),
        ("raw_orders", "quantity", as_integer("quantity"), "NULL"),
        ("raw_orders", "order_date", "NULL", as_date("order_date")),
        ("raw_inventory", "stock_quantity", as_integer("stock_quantity"), "NULL"),
        ("raw_inventory", "reorder_level", as_integer("reorder_level"), "NULL"),
        ("raw_inventory", "last_updated", "NULL", as_date("last_updated")),
    ]
)

FEED_PROFILE = " UNION ALL ".join(f"""
SELECT '{feed.name}' AS feed, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_count,
       count(*) FILTER (replace({column}, ' ', '') = '') AS blank_count,
       count(*) FILTER (replace({column}, ' ', '') <> '' AND ({column} LIKE ' %' OR {column} LIKE '% '))
           AS padded_count,
       count(DISTINCT {column}) AS distinct_count, max(length({column}))::INTEGER AS max_length
FROM raw_{feed.name}""" for feed in FEEDS for column in feed.columns)

DUPLICATE_KEYS = " UNION ALL ".join(f"""
SELECT '{feed.name}' AS feed, {feed.key} AS business_key, count(*) AS row_count,
       count(DISTINCT fields) AS variant_count,
       count(DISTINCT fields) FILTER (arrived_at = latest) AS latest_variants,
       {as_utc("max(arrived_at)")} AS last_arrived_at
FROM (SELECT *, [{", ".join(feed.columns)}] AS fields, max(arrived_at) OVER (PARTITION BY {feed.key}) AS latest
      FROM raw_{feed.name} WHERE {feed.key} IS NOT NULL)
GROUP BY {feed.key} HAVING count(*) > 1""" for feed in FEEDS)

ROW_DISPOSITION = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, {as_utc("arrived_at")}::DATE AS arrival_date, disposition, count(*) AS row_count
FROM (
    SELECT arrived_at,
           coalesce(fault, if(row_number() OVER (PARTITION BY {needed[0]}, fault ORDER BY arrived_at DESC) = 1,
                              'loaded', 'superseded')) AS disposition
    FROM (SELECT *, CASE WHEN {" OR ".join(name + " IS NULL" for name in needed)} THEN 'missing_field'
                         WHEN ({faults}) IS NULL THEN 'unparsable'
                         WHEN ({faults}) > 0 THEN 'out_of_range' END AS fault
          FROM raw_{feed}))
GROUP BY ALL"""
    for feed, needed, faults in [
        ("customers", ["customer_id", "customer_name", "email"], "0"),
        (
            "products",
            ["product_id", "product_name", "category", "price"],
            f"({as_number('price')} <= 0)::INT",
        ),
        (
            "orders",
            ["order_id", "customer_id", "product_id", "quantity"],
            f"({as_integer('quantity')} <= 0)::INT",
        ),
        ("payments", ["payment_id", "order_id", "payment_status", "payment_mode"], "0"),
        (
            "inventory",
            [
                "inventory_id",
                "product_id",
                "warehouse_id",
                "stock_quantity",
                "reorder_level",
            ],
            f"({as_integer('stock_quantity')} < 0)::INT + ({as_integer('reorder_level')} < 0)::INT",
        ),
    ]
)

SCD2_VIOLATIONS = """
WITH versions AS (
    SELECT customer_id, current_flag = 'Y' AS is_current, effective_start_date AS starts, effective_end_date AS ends,
           lead(starts) OVER (PARTITION BY customer_id ORDER BY starts, ends NULLS LAST) AS next_starts
    FROM customer_history),
findings AS (
    SELECT customer_id, count(*) AS version_count,
           count(*) FILTER (is_current) > 1 AS many_current,
           count(*) FILTER (is_current) = 0 AS no_current,
           bool_or(is_current = (ends IS NOT NULL)) AS flag_mismatch,
           bool_or(ends < starts) AS ends_before_start,
           bool_or(coalesce(ends, 'infinity'::DATE) > next_starts) AS overlap,
           bool_or(ends < next_starts) AS gap
    FROM versions GROUP BY customer_id)
SELECT customer_id, problem, version_count
FROM (UNPIVOT findings ON many_current, no_current, flag_mismatch, ends_before_start, overlap, gap
      INTO NAME problem VALUE found)
WHERE found"""

GRAIN_VIOLATIONS = f"""
SELECT 'fact_orders' AS table_name, order_id, NULL::VARCHAR AS product_id, NULL::VARCHAR AS warehouse_id,
       count(*) AS row_count
FROM ({ORDER_FACT}) GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_inventory', NULL, product_id, warehouse_id, count(*)
FROM ({INVENTORY_FACT}) GROUP BY product_id, warehouse_id HAVING count(*) > 1"""

_RELATIONS = [
    ("order_customer", "customer_id", CLEAN_ORDERS, CLEAN_CUSTOMERS, "raw_customers"),
    ("order_product", "product_id", CLEAN_ORDERS, CLEAN_PRODUCTS, "raw_products"),
    ("payment_order", "order_id", CLEAN_PAYMENTS, CLEAN_ORDERS, "raw_orders"),
    (
        "inventory_product",
        "product_id",
        CLEAN_INVENTORY,
        CLEAN_PRODUCTS,
        "raw_products",
    ),
]

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, {key} AS missing_key, count(*) AS row_count,
       {key} IN (SELECT {key} FROM {raw_parent} WHERE {key} IS NOT NULL) AS in_raw_feed
FROM ({child}) ANTI JOIN ({parent}) USING ({key}) GROUP BY {key}"""
    for relation, key, child, parent, raw_parent in _RELATIONS
)


def _normalize_text(text: str) -> str:
    return f"translate(trim({text}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


MISSPELLED_KEYS = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, missing_key, min({key}) AS suggested_key, row_count
FROM (SELECT {key} AS missing_key, count(*) AS row_count FROM ({child}) ANTI JOIN ({parent}) USING ({key}) GROUP BY 1)
JOIN ({parent}) ON {_normalize_text(key)} = {_normalize_text("missing_key")}
GROUP BY missing_key, row_count HAVING count(*) = 1"""
    for relation, key, child, parent, _ in _RELATIONS
)


def _unloaded_keys_sql(feed: str, clean: str, present: str, **numbers: str) -> str:
    checks = {name: f"{name} IS NOT NULL" for name in present.split()} | numbers
    key = next(iter(checks))
    faults = ", ".join(f"if({check}, NULL, '{name}')" for name, check in checks.items())
    return f"""
SELECT '{feed}' AS feed, {key} AS business_key, count(*) OVER (PARTITION BY {key}) AS row_count,
       {as_utc("arrived_at")} AS arrived_at, source_file, concat_ws(',', {faults}) AS faulty_columns
FROM raw_{feed} ANTI JOIN ({clean}) USING ({key}) WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, source_file DESC, faulty_columns DESC) = 1"""


UNLOADED_KEYS = " UNION ALL ".join(
    [
        _unloaded_keys_sql(
            "customers", CLEAN_CUSTOMERS, "customer_id customer_name email"
        ),
        _unloaded_keys_sql(
            "products",
            CLEAN_PRODUCTS,
            "product_id product_name category",
            price=f"{as_number('price')} > 0",
        ),
        _unloaded_keys_sql(
            "orders",
            CLEAN_ORDERS,
            "order_id customer_id product_id",
            quantity=f"{as_integer('quantity')} > 0",
        ),
        _unloaded_keys_sql(
            "payments",
            CLEAN_PAYMENTS,
            "payment_id order_id payment_status payment_mode",
        ),
        _unloaded_keys_sql(
            "inventory",
            CLEAN_INVENTORY,
            "inventory_id product_id warehouse_id",
            **{
                name: f"{as_integer(name)} >= 0"
                for name in ("stock_quantity", "reorder_level")
            },
        ),
    ]
)

LATE_ORDERS = f"""
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS total_orders,
       count(*) FILTER (days > 0) AS late_orders, count(*) FILTER (days > 7) AS over_a_week_late,
       coalesce({money_sum("if(days > 0, quantity * price, NULL)")}, 0) AS late_revenue,
       greatest(max(days), 0)::INTEGER AS days_until_final
FROM (SELECT *, arrived_at::DATE - last_day(order_date) AS days FROM ({LATEST_ORDERS}) WHERE order_date IS NOT NULL)
LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id) GROUP BY 1, 2"""

REVENUE_RECONCILIATION = f"""
SELECT year, month, coalesce({money_sum("total_amount")}, 0) AS reported_revenue,
       coalesce({money_sum("if(nth = 1, total_amount, NULL)")}, 0) AS order_revenue,
       coalesce({money_sum("if(nth > 1, total_amount, NULL)")}, 0) AS repeated_revenue,
       coalesce({money_sum("if(nth = 1 AND payment_status = 'SUCCESS', total_amount, NULL)")}, 0) AS paid_revenue,
       count(DISTINCT order_id) FILTER (total_amount IS NULL) AS unpriced_orders
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_status = 'SUCCESS' DESC) AS nth
      FROM ({ORDER_FACT}))
GROUP BY year, month"""

REVENUE_RESTATEMENT = f"""
WITH daily_prices AS (
    SELECT product_id, arrived_at::DATE AS since, price AS price_then FROM ({VALID_PRODUCTS})
    QUALIFY row_number() OVER (
        PARTITION BY product_id, since ORDER BY arrived_at DESC, product_name, category, price, brand) = 1)
SELECT year, month, count(*) AS total_orders, count(*) FILTER (price <> price_then) AS repriced_orders,
       {money_sum("quantity * price_then")} AS revenue_then, {money_sum("total_amount")} AS revenue_now
FROM ({PRICED_ORDERS}) o ASOF JOIN daily_prices p ON o.product_id = p.product_id AND o.order_date >= p.since
WHERE order_date IS NOT NULL
GROUP BY year, month"""

VOLUME_ANOMALIES = """
WITH runs AS (
    SELECT * FROM reconciliation_history
    QUALIFY row_number() OVER (PARTITION BY job_name, entity_name, run_id
                               ORDER BY reconciliation_timestamp DESC, source_count DESC) = 1),
compared AS (
    SELECT job_name, entity_name, run_id, source_count, (median(source_count) OVER recent)::BIGINT AS usual_count
    FROM runs
    WINDOW recent AS (PARTITION BY job_name, entity_name ORDER BY reconciliation_timestamp, run_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 5)
SELECT *, if(2 * source_count < usual_count, 'drop', 'jump') AS anomaly
FROM compared WHERE 2 * source_count < usual_count OR 2 * source_count > 3 * usual_count"""

IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT customer_id, email FROM raw_customers UNION SELECT customer_id, email FROM customer_history)
    WHERE customer_id IS NOT NULL AND email IS NOT NULL),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b FROM uses WHERE address LIKE '%@%'),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id"""
