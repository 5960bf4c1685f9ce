"""DuckDB reference queries over the input tables, used by tests to verify the output of the batch jobs."""

from tillhouse.operators.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_INVENTORY,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_PRODUCTS,
    ORDER_FACT,
    RUN_TIME,
    money_sum,
    as_utc,
)
from tillhouse.reports.sql import BUSINESS_REPORTS


def _rejected_rows_sql(table: str, entity: str, required_columns: str) -> str:
    null_predicate = " OR ".join(f"{name} IS NULL" for name in required_columns.split())
    return f"""
SELECT * EXCLUDE (arrived_at), 'Missing required {entity} fields' AS reject_reason, {RUN_TIME} AS rejected_timestamp
FROM {table} WHERE {null_predicate}"""


def _filter_by_arrival(query: str, condition: str, *tables: str) -> str:
    """Rewrite ``query`` to read only the rows of ``tables`` whose arrival time satisfies ``condition``."""
    for table in tables:
        query = query.replace(
            f"FROM {table}",
            f"FROM (FROM {table} WHERE {as_utc('arrived_at')} {condition})",
        )
    return query


REJECTED_CUSTOMERS = _rejected_rows_sql(
    "raw_customers", "customer", "customer_id customer_name email"
)
REJECTED_PRODUCTS = _rejected_rows_sql(
    "raw_products", "product", "product_id product_name category price"
)
REJECTED_ORDERS = _rejected_rows_sql(
    "raw_orders", "order", "order_id customer_id product_id quantity order_date"
)
REJECTED_PAYMENTS = _rejected_rows_sql(
    "raw_payments", "payment", "payment_id order_id payment_status payment_mode"
)
REJECTED_INVENTORY = _rejected_rows_sql(
    "raw_inventory",
    "inventory",
    "inventory_id product_id warehouse_id stock_quantity reorder_level last_updated",
)

FEED_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS entity_name, (SELECT count(*) FROM raw_{feed}) AS source_count,
       (SELECT count(*) FROM ({clean_sql})) AS valid_count, (SELECT count(*) FROM ({rejected_sql})) AS reject_count"""
    for feed, clean_sql, rejected_sql in [
        ("customers", CLEAN_CUSTOMERS, REJECTED_CUSTOMERS),
        ("products", CLEAN_PRODUCTS, REJECTED_PRODUCTS),
        ("orders", CLEAN_ORDERS, REJECTED_ORDERS),
        ("payments", CLEAN_PAYMENTS, REJECTED_PAYMENTS),
        ("inventory", CLEAN_INVENTORY, REJECTED_INVENTORY),
    ]
)

REFRESHED_PRODUCTS = (
    f"SELECT *, {RUN_TIME} AS processed_timestamp FROM ({CLEAN_PRODUCTS})"
)

UPSERTED_PRODUCTS = f"""
WITH earlier AS ({_filter_by_arrival(CLEAN_PRODUCTS, "< '2025-01-01'", "raw_products")}),
     feed AS ({_filter_by_arrival(CLEAN_PRODUCTS, ">= '2025-01-01'", "raw_products")})
SELECT *, 'kept' AS change_type FROM earlier ANTI JOIN feed USING (product_id)
UNION ALL SELECT *, 'inserted' FROM feed ANTI JOIN earlier USING (product_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM feed INTERSECT FROM earlier)
UNION ALL SELECT *, 'updated' FROM (FROM feed EXCEPT FROM earlier) SEMI JOIN earlier USING (product_id)"""

_EARLIER_ORDER_FACT = _filter_by_arrival(
    ORDER_FACT,
    "< '2025-12-01'",
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_payments",
)

ORDER_FACT_CHANGES = f"""
WITH earlier AS ({_EARLIER_ORDER_FACT}), later AS ({ORDER_FACT})
SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.payment_id, b.payment_id) AS payment_id,
       CASE WHEN a.order_id IS NULL THEN 'insert' WHEN b.order_id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       a.total_amount AS old_amount, b.total_amount AS new_amount
FROM (FROM earlier EXCEPT FROM later) a FULL JOIN (FROM later EXCEPT FROM earlier) b
  ON a.order_id = b.order_id AND a.payment_id IS NOT DISTINCT FROM b.payment_id"""

REPORT_CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, {money_sum(last_column)} AS control_total FROM ({query})"
    for name, (query, last_column) in BUSINESS_REPORTS.items()
)

RUN_ALERTS = f"""
SELECT run_id, job_name, alert, entity_name, {as_utc("min(logged_at)")} AS alert_timestamp
FROM (
    SELECT run_id, job_name, 'LOAD_FAILED' AS alert, entity_name, audit_timestamp AS logged_at
    FROM audit_history WHERE job_status = 'FAILED'
    UNION ALL
    SELECT run_id, job_name, 'RECONCILIATION_FAILED', entity_name, reconciliation_timestamp
    FROM reconciliation_history WHERE reconciliation_status = 'FAIL'
    UNION ALL
    SELECT run_id, job_name, 'AUDIT_MISSING', NULL, reconciliation_timestamp
    FROM reconciliation_history WHERE run_id NOT IN (SELECT run_id FROM audit_history))
GROUP BY run_id, job_name, alert, entity_name"""
