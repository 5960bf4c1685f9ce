"""DuckDB reference queries over the input tables, used by the tests to verify the reports."""

from tillhouse.operators.sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDERS,
    CLEAN_PAYMENTS,
    CLEAN_PRODUCTS,
    STOCK_COUNT_ORDER,
    INVENTORY_FACT,
    ORDER_FACT,
    PRICED_ORDERS,
    RUN_DATE,
    STOCK_POSITIONS,
    VALID_CUSTOMERS,
    VALID_INVENTORY,
    daily_changes,
    exact_sum,
    money_sum,
    rounded_money_sum,
)

_REVENUE = f"{rounded_money_sum('total_amount')} AS revenue"
_ORDER_COUNT = "count(*) AS total_orders"
_FACT = f"({ORDER_FACT})"
_KNOWN_PRODUCT_ORDERS = f"{_FACT} JOIN (SELECT product_id, brand FROM ({CLEAN_PRODUCTS})) USING (product_id)"
_KNOWN_CUSTOMER_ORDERS = f"{_FACT} JOIN (SELECT customer_id, gender FROM ({CLEAN_CUSTOMERS})) USING (customer_id)"
_SALES = f"(SELECT * FROM ({PRICED_ORDERS}) WHERE price IS NOT NULL)"


def _by_revenue(keys: str, measures: str, source: str = _FACT) -> str:
    return f"SELECT {keys}, {measures} FROM {source} GROUP BY ALL ORDER BY revenue DESC NULLS LAST, {keys}"


def _round_quotient(quotient: str) -> str:
    return f"round(CAST({quotient} AS DECIMAL(38, 10)), 2)::VARCHAR::DOUBLE"


TOTAL_REVENUE = (
    f"SELECT {rounded_money_sum('total_amount')} AS total_revenue FROM {_FACT}"
)
TOTAL_ORDERS = f"SELECT {_ORDER_COUNT} FROM {_FACT}"
AVERAGE_ORDER_VALUE = f"SELECT {_round_quotient(money_sum('total_amount') + ' / count(total_amount)')} AS average_order_value FROM {_FACT}"
MONTHLY_REVENUE = (
    f"SELECT year, month, {_REVENUE} FROM {_FACT} GROUP BY ALL ORDER BY ALL"
)
HIGHEST_REVENUE_MONTH = f"{_by_revenue('year, month', _REVENUE)} LIMIT 1"
ORDERS_BY_YEAR = f"SELECT year, {_ORDER_COUNT} FROM {_FACT} GROUP BY ALL ORDER BY ALL"
TOP_CUSTOMERS = f"SELECT customer_id, revenue AS customer_spend FROM ({_by_revenue('customer_id', _REVENUE)} LIMIT 10)"
REVENUE_BY_CITY = _by_revenue("city", _REVENUE)
CITY_REVENUE_SHARE = f"""
SELECT city, {_round_quotient("100 * amount / sum(amount) OVER ()")} AS revenue_percentage
FROM (SELECT city, {exact_sum("total_amount")} AS amount FROM {_FACT} GROUP BY city)
ORDER BY 2 DESC NULLS LAST, 1"""
REVENUE_BY_STATE = _by_revenue("state", _REVENUE, _KNOWN_CUSTOMER_ORDERS)
CUSTOMER_DEMOGRAPHICS = _by_revenue(
    "gender",
    f"count(DISTINCT customer_id) AS total_customers, {_REVENUE}",
    _KNOWN_CUSTOMER_ORDERS,
)
REVENUE_BY_CATEGORY = _by_revenue(
    "category", f"{_REVENUE}, {_ORDER_COUNT}", _KNOWN_PRODUCT_ORDERS
)
REVENUE_BY_BRAND = _by_revenue(
    "brand", f"{_REVENUE}, {_ORDER_COUNT}", _KNOWN_PRODUCT_ORDERS
)
TOP_PRODUCTS = (
    _by_revenue("product_name", f"{_ORDER_COUNT}, {_REVENUE}", _KNOWN_PRODUCT_ORDERS)
    + " LIMIT 10"
)
REVENUE_BY_PRODUCT = _by_revenue(
    "product_name", f"{money_sum('total_amount')} AS revenue"
)
REVENUE_BY_PAYMENT_METHOD = _by_revenue(
    "payment_method",
    f"{_ORDER_COUNT}, {_REVENUE}",
    f"(SELECT *, payment_mode AS payment_method FROM {_FACT})",
)
ORDERS_BY_PAYMENT_STATUS = (
    f"SELECT payment_status, {_ORDER_COUNT} FROM {_FACT} GROUP BY ALL"
)
LOW_STOCK = f"""
SELECT product_name, warehouse_id, stock_quantity FROM ({INVENTORY_FACT}) WHERE stock_quantity < reorder_level"""

# Maps each standard report to its query and the name of its last column.
BUSINESS_REPORTS = {
    "total_revenue": (TOTAL_REVENUE, "total_revenue"),
    "total_orders": (TOTAL_ORDERS, "total_orders"),
    "average_order_value": (AVERAGE_ORDER_VALUE, "average_order_value"),
    "monthly_revenue": (MONTHLY_REVENUE, "revenue"),
    "highest_revenue_month": (HIGHEST_REVENUE_MONTH, "revenue"),
    "orders_by_year": (ORDERS_BY_YEAR, "total_orders"),
    "top_customers": (TOP_CUSTOMERS, "customer_spend"),
    "revenue_by_city": (REVENUE_BY_CITY, "revenue"),
    "city_revenue_share": (CITY_REVENUE_SHARE, "revenue_percentage"),
    "revenue_by_state": (REVENUE_BY_STATE, "revenue"),
    "customer_demographics": (CUSTOMER_DEMOGRAPHICS, "revenue"),
    "revenue_by_category": (REVENUE_BY_CATEGORY, "total_orders"),
    "revenue_by_brand": (REVENUE_BY_BRAND, "total_orders"),
    "top_products": (TOP_PRODUCTS, "revenue"),
    "revenue_by_product": (REVENUE_BY_PRODUCT, "revenue"),
    "revenue_by_payment_method": (REVENUE_BY_PAYMENT_METHOD, "revenue"),
    "orders_by_payment_status": (ORDERS_BY_PAYMENT_STATUS, "total_orders"),
    "low_stock": (LOW_STOCK, "stock_quantity"),
}

REVENUE_ROLLUP = f"""
SELECT ['month', 'year', 'all'][1 + grouping(month) + grouping(year)] AS period_level,
       grouping(category) = 1 AS all_categories, grouping(state) = 1 AS all_states, year, month, category, state,
       count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers, sum(quantity)::BIGINT AS units,
       {money_sum("total_amount")} AS revenue
FROM ({PRICED_ORDERS}) LEFT JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
GROUP BY ROLLUP (year, month), CUBE (category, state) HAVING count(*) > 0"""

CATEGORY_GROWTH = f"""
WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, {money_sum("total_amount")} AS revenue
    FROM {_SALES} WHERE order_date IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT category, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sold GROUP BY category),
filled AS (
    SELECT category, month_start, coalesce(revenue, 0) AS revenue
    FROM calendar LEFT JOIN sold USING (category, month_start))
SELECT f.*,
       (SELECT {money_sum("e.revenue")} FROM filled e WHERE e.category = f.category
           AND e.month_start BETWEEN date_trunc('year', f.month_start) AND f.month_start) AS year_to_date,
       f.revenue / m.revenue AS month_ratio, f.revenue / y.revenue AS year_ratio
FROM filled f
LEFT JOIN sold m ON m.category = f.category AND m.month_start = f.month_start - INTERVAL 1 MONTH
LEFT JOIN sold y ON y.category = f.category AND y.month_start = f.month_start - INTERVAL 1 YEAR"""

TOP_PRODUCTS_BY_STATE = f"""
SELECT state, year,
       (row_number() OVER (PARTITION BY state, year ORDER BY revenue DESC, product_id))::INTEGER AS sales_rank,
       product_id, product_name, units, revenue
FROM (SELECT state, year, product_id, product_name, sum(quantity)::BIGINT AS units, {_REVENUE}
      FROM {_SALES} JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
      WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 5"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(amount) OVER best AS so_far, sum(amount) OVER () AS total
    FROM (SELECT product_id, coalesce(round({exact_sum("quantity * price")}, 2), 0) AS amount
          FROM ({CLEAN_PRODUCTS}) LEFT JOIN ({CLEAN_ORDERS}) USING (product_id) GROUP BY product_id)
    WINDOW best AS (ORDER BY amount DESC, product_id))
SELECT product_id, amount::VARCHAR::DOUBLE AS revenue, sales_rank,
       (100 * so_far)::DOUBLE / nullif(100 * total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN so_far - amount < 0.8 * total THEN 'A' WHEN so_far - amount < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked"""

PRODUCT_AFFINITY = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM ({CLEAN_ORDERS})))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_customers,
       a.buyers AS customers_a, b.buyers AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING count(*) >= 5"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (SELECT customer_id, ({RUN_DATE} - max(order_date))::INTEGER AS recency_days, count(*) AS frequency,
             {rounded_money_sum("total_amount")} AS monetary
      FROM {_SALES} WHERE order_date < {RUN_DATE} GROUP BY customer_id)"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({CLEAN_ORDERS}) WHERE order_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM dated JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
     USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

UNPAID_ORDER_AGEING = f"""
WITH payments AS ({CLEAN_PAYMENTS}), aged AS (SELECT *, {RUN_DATE} - order_date AS age FROM ({PRICED_ORDERS}))
SELECT customer_id,
       CASE WHEN age > 365 THEN 'over_365' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            WHEN age >= 0 THEN '0-30' WHEN age < 0 THEN 'future' ELSE 'undated' END AS age_band,
       count(*) AS open_orders,
       count(*) FILTER (order_id IN (SELECT order_id FROM payments)) AS attempted_orders,
       {money_sum("total_amount")} AS open_amount
FROM aged
WHERE order_id NOT IN (SELECT order_id FROM payments WHERE payment_status IN ('SUCCESS', 'REFUNDED'))
GROUP BY customer_id, age_band"""

DAYS_OF_COVER = f"""
SELECT product_id, coalesce(in_stock, 0)::BIGINT AS stock_units, coalesce(sold, 0)::BIGINT AS sold_units,
       90 * stock_units / nullif(sold_units, 0) AS days_of_cover, stock_units * price AS stock_value
FROM ({CLEAN_PRODUCTS})
LEFT JOIN (SELECT product_id, sum(stock_quantity) AS in_stock FROM ({STOCK_POSITIONS}) GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM ({CLEAN_ORDERS})
           WHERE order_date BETWEEN '2025-10-03' AND '2025-12-31' GROUP BY ALL) USING (product_id)"""

MONTH_END_STOCK = f"""
WITH in_force AS (
    SELECT * FROM (SELECT last_day(DATE '2023-01-01' + to_months(range::INTEGER)) AS month_end FROM range(36))
    JOIN ({VALID_INVENTORY}) ON last_updated <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, product_id, warehouse_id ORDER BY {STOCK_COUNT_ORDER}) = 1)
SELECT month_end, warehouse_id, count(*) AS positions,
       count(*) FILTER (stock_quantity < reorder_level) AS low_positions,
       sum(stock_quantity)::BIGINT AS stock_units, {money_sum("stock_quantity * price")} AS stock_value
FROM in_force LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id) GROUP BY ALL"""

TRANSFER_PLAN = f"""
WITH queued AS (
    SELECT product_id, warehouse_id, sign(stock_quantity - reorder_level) AS side,
           abs(stock_quantity - reorder_level) AS size,
           sum(size) OVER (PARTITION BY product_id, side ORDER BY size DESC, warehouse_id) AS upto
    FROM ({STOCK_POSITIONS}))
SELECT product_id, spare.warehouse_id AS from_warehouse, need.warehouse_id AS to_warehouse,
       (least(spare.upto, need.upto) - greatest(spare.upto - spare.size, need.upto - need.size))::BIGINT AS units
FROM queued spare JOIN queued need USING (product_id)
WHERE spare.side = 1 AND need.side = -1 AND units > 0"""

REPLENISHMENT_PLAN = f"""
SELECT product_id, warehouse_id, reorder_level - stock_quantity AS shortfall,
       coalesce(moved, 0)::BIGINT AS transfer_units, shortfall - transfer_units AS purchase_units
FROM ({STOCK_POSITIONS})
LEFT JOIN (SELECT product_id, to_warehouse AS warehouse_id, sum(units) AS moved FROM ({TRANSFER_PLAN}) GROUP BY ALL)
USING (product_id, warehouse_id)
WHERE stock_quantity < reorder_level"""

STATE_MOVES = f"""
SELECT year(day)::INTEGER AS year, previous AS from_state, state AS to_state, count(*) AS moves
FROM ({daily_changes(VALID_CUSTOMERS, "customer_id", "state", "customer_name, email, city, state")})
WHERE previous <> state GROUP BY ALL"""

PAYMENT_RECOVERY = f"""
WITH payments AS ({CLEAN_PAYMENTS}), successes AS (SELECT * FROM payments WHERE payment_status = 'SUCCESS'),
failures AS (
    SELECT DISTINCT order_id, payment_mode, order_id IN (SELECT order_id FROM successes) AS paid,
           EXISTS (FROM successes s WHERE s.order_id = f.order_id AND s.payment_mode = f.payment_mode) AS same
    FROM payments f WHERE payment_status = 'FAILED')
SELECT payment_mode, count(*) AS failed_orders, count(*) FILTER (same) AS paid_in_same_mode,
       count(*) FILTER (paid AND NOT same) AS paid_in_other_mode, count(*) FILTER (NOT paid) AS unpaid_orders,
       {money_sum("if(paid, NULL, total_amount)")} AS unpaid_amount
FROM failures JOIN ({PRICED_ORDERS}) USING (order_id) GROUP BY payment_mode"""
