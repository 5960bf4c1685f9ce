"""Reference implementations of the operators in DuckDB SQL, run over the input tables to get expected test results.

Timestamps are returned as timezone-naive UTC values.
"""

RUN_TIME = "TIMESTAMP '2026-01-01 00:00:00'"
RUN_DATE = "DATE '2026-01-01'"
RECORD_HASH = "sha256(concat_ws('||', customer_name, email, city, state))"


def as_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def as_integer(column: str) -> str:
    return f"TRY_CAST(regexp_extract({column}, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)"


def as_number(column: str) -> str:
    pattern = "^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$"
    number = f"TRY_CAST(regexp_extract({column}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def as_date(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"""TRY_CAST(CASE
        WHEN {trimmed} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({trimmed}, '[0-9]{{4}}') THEN {trimmed} || '-1-1'
        WHEN regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9][0-9]?') THEN {trimmed} || '-1'
        ELSE regexp_extract({trimmed}, '^([0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?)([ T]|$)', 1) END AS DATE)"""


def exact_sum(amount: str) -> str:
    return f"sum(CAST({amount} AS DECIMAL(28, 8)))"


def money_sum(amount: str) -> str:
    return f"CAST({exact_sum(amount)} AS VARCHAR)::DOUBLE"


def rounded_money_sum(amount: str) -> str:
    return f"CAST(round({exact_sum(amount)}, 2) AS VARCHAR)::DOUBLE"


VALID_CUSTOMERS = f"""
SELECT customer_id, customer_name, email, city, state, gender, {as_utc("arrived_at")} AS arrived_at
FROM raw_customers
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL"""

VALID_PRODUCTS = f"""
SELECT * FROM (
    SELECT product_id, product_name, category, {as_number("price")} AS price, brand,
           {as_utc("arrived_at")} AS arrived_at
    FROM raw_products)
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND price > 0"""

VALID_ORDERS = f"""
SELECT * FROM (
    SELECT order_id, customer_id, product_id, {as_integer("quantity")} AS quantity,
           {as_date("order_date")} AS order_date, {as_utc("arrived_at")} AS arrived_at
    FROM raw_orders)
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0"""

VALID_PAYMENTS = f"""
SELECT payment_id, order_id, payment_status, payment_mode, {as_utc("arrived_at")} AS arrived_at
FROM raw_payments
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL
  AND payment_status IS NOT NULL AND payment_mode IS NOT NULL"""

VALID_INVENTORY = f"""
SELECT * FROM (
    SELECT inventory_id, product_id, warehouse_id, {as_integer("stock_quantity")} AS stock_quantity,
           {as_integer("reorder_level")} AS reorder_level, {as_date("last_updated")} AS last_updated,
           {as_utc("arrived_at")} AS arrived_at
    FROM raw_inventory)
WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
  AND stock_quantity >= 0 AND reorder_level >= 0"""

CLEAN_CUSTOMERS = f"""
SELECT * EXCLUDE (arrived_at) FROM ({VALID_CUSTOMERS})
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY arrived_at DESC, customer_name, email, city, state, gender) = 1"""

LATEST_PRODUCTS = f"""
SELECT * FROM ({VALID_PRODUCTS})
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY arrived_at DESC, product_name, category, price, brand) = 1"""

CLEAN_PRODUCTS = f"SELECT * EXCLUDE (arrived_at) FROM ({LATEST_PRODUCTS})"

LATEST_ORDERS = f"""
SELECT * FROM ({VALID_ORDERS})
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY arrived_at DESC, customer_id, product_id, quantity, order_date) = 1"""

CLEAN_ORDERS = f"SELECT * EXCLUDE (arrived_at) FROM ({LATEST_ORDERS})"

LATEST_PAYMENTS = f"""
SELECT * FROM ({VALID_PAYMENTS})
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY arrived_at DESC, order_id, payment_status, payment_mode) = 1"""

CLEAN_PAYMENTS = f"SELECT * EXCLUDE (arrived_at) FROM ({LATEST_PAYMENTS})"

CLEAN_INVENTORY = f"""
SELECT * EXCLUDE (arrived_at) FROM ({VALID_INVENTORY})
QUALIFY row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY arrived_at DESC, product_id, warehouse_id, stock_quantity, reorder_level, last_updated) = 1"""

OPEN_CUSTOMER_VERSIONS = f"""
SELECT *, {RECORD_HASH} AS record_hash, {RUN_DATE} AS effective_start_date,
       NULL::DATE AS effective_end_date, 'Y' AS current_flag, {RUN_TIME} AS processed_timestamp
FROM ({CLEAN_CUSTOMERS})"""

STORED_CUSTOMER_VERSIONS = f"""
SELECT customer_id, customer_name, email, city, state, gender, {RECORD_HASH} AS record_hash,
       effective_start_date, effective_end_date, current_flag,
       {as_utc("processed_timestamp")} AS processed_timestamp
FROM customer_history"""

CUSTOMER_CHANGE_SET = f"""
WITH compared AS (
    SELECT customer_id, count(h.current_flag) AS versions, count(*) FILTER (h.current_flag = 'Y') AS open,
           CASE WHEN count(f.record_hash) = 0 THEN 'absent'
                WHEN open = 0 THEN 'new'
                WHEN bool_or(h.current_flag = 'Y' AND h.record_hash <> f.record_hash) THEN 'changed'
                ELSE 'unchanged' END AS change_type
    FROM ({STORED_CUSTOMER_VERSIONS}) h FULL JOIN ({OPEN_CUSTOMER_VERSIONS}) f USING (customer_id)
    GROUP BY customer_id)
SELECT customer_id, change_type, if(change_type = 'changed', open, 0) AS versions_closed,
       (change_type IN ('new', 'changed'))::BIGINT AS versions_opened,
       versions - versions_closed AS versions_untouched
FROM compared"""


def merge_actions(history_query: str, incoming_query: str) -> str:
    """Return SQL that merges the open versions from ``incoming_query`` into the history from ``history_query``."""
    return f"""
WITH history AS ({history_query}), incoming AS ({incoming_query}),
marked AS (
    SELECT h.*, f.effective_start_date AS merged_on,
           h.current_flag = 'Y' AND coalesce(bool_or(h.current_flag = 'Y' AND h.record_hash <> f.record_hash)
                                             OVER (PARTITION BY customer_id), false) AS closes
    FROM history h LEFT JOIN incoming f USING (customer_id))
SELECT * EXCLUDE (merged_on, closes)
         REPLACE (if(closes, merged_on, effective_end_date) AS effective_end_date,
                  if(closes, 'N', current_flag) AS current_flag),
       if(closes, 'closed', 'kept') AS merge_action
FROM marked
UNION ALL
SELECT *, 'changed' FROM incoming WHERE customer_id IN (SELECT customer_id FROM marked WHERE closes)
UNION ALL
SELECT *, 'new' FROM incoming
WHERE customer_id NOT IN (SELECT customer_id FROM history WHERE current_flag = 'Y')"""


CUSTOMER_MERGE_ACTIONS = merge_actions(STORED_CUSTOMER_VERSIONS, OPEN_CUSTOMER_VERSIONS)

MERGED_CUSTOMERS = f"SELECT * EXCLUDE (merge_action) FROM ({CUSTOMER_MERGE_ACTIONS})"

CURRENT_CUSTOMERS = f"""
SELECT customer_id, customer_name, email, city, state, gender, effective_start_date
FROM ({MERGED_CUSTOMERS}) WHERE current_flag = 'Y'"""

REPLAYED_CUSTOMERS = f"""
WITH deliveries AS (
    SELECT *, {RECORD_HASH} AS record_hash FROM ({VALID_CUSTOMERS})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, arrived_at ORDER BY customer_name, email, city, state, gender) = 1),
changes AS (
    SELECT * FROM deliveries
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY customer_id ORDER BY arrived_at))
SELECT * EXCLUDE (arrived_at), arrived_at::DATE AS effective_start_date,
       lead(arrived_at::DATE) OVER (PARTITION BY customer_id ORDER BY arrived_at) AS effective_end_date,
       if(effective_end_date IS NULL, 'Y', 'N') AS current_flag, arrived_at AS processed_timestamp
FROM changes"""

REPAIRED_CUSTOMERS = f"""
WITH openings AS (
    SELECT * FROM ({STORED_CUSTOMER_VERSIONS})
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_start_date, processed_timestamp
                               ORDER BY customer_name, email, city, state, gender) = 1),
changes AS (
    SELECT * FROM openings
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (
        PARTITION BY customer_id ORDER BY effective_start_date, processed_timestamp))
SELECT * REPLACE (lead(effective_start_date) OVER in_order AS effective_end_date,
                  if(lead(effective_start_date) OVER in_order IS NULL, 'Y', 'N') AS current_flag)
FROM changes WINDOW in_order AS (PARTITION BY customer_id ORDER BY effective_start_date, processed_timestamp)"""


def daily_changes(
    valid_query: str, key: str, value_column: str, tiebreakers: str
) -> str:
    """Return SQL for changes in each key's end-of-day value, with ``day``, ``previous`` and a ``first_day`` flag."""
    return f"""
SELECT *, lag({value_column}) OVER in_order AS previous, row_number() OVER in_order = 1 AS first_day
FROM (SELECT {key}, {value_column}, arrived_at::DATE AS day FROM ({valid_query})
      QUALIFY row_number() OVER (PARTITION BY {key}, day ORDER BY arrived_at DESC, {tiebreakers}) = 1)
WINDOW in_order AS (PARTITION BY {key} ORDER BY day)
QUALIFY first_day OR {value_column} IS DISTINCT FROM previous"""


PRICE_HISTORY = f"""
SELECT product_id, price, day AS effective_start_date,
       lead(day) OVER (PARTITION BY product_id ORDER BY day) AS effective_end_date
FROM ({daily_changes(VALID_PRODUCTS, "product_id", "price", "product_name, category, price")})"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
SELECT order_id, o.customer_id, order_date, customer_name, city, state, effective_start_date
FROM ({CLEAN_ORDERS}) o LEFT JOIN ({REPLAYED_CUSTOMERS}) v
  ON o.customer_id = v.customer_id AND effective_start_date <= order_date
 AND order_date < coalesce(effective_end_date, 'infinity'::DATE)"""


def order_fact(customers_query: str) -> str:
    """Return SQL for the order fact table, taking customer details from ``customers_query``."""
    return f"""
SELECT order_id, customer_id, customer_name, email, city, state, product_id, product_name, category, price,
       quantity, quantity * price AS total_amount, payment_id, payment_status, payment_mode, order_date,
       year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       {RUN_TIME} AS processed_timestamp
FROM ({CLEAN_ORDERS})
LEFT JOIN ({CLEAN_PAYMENTS}) USING (order_id)
LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)
LEFT JOIN ({customers_query}) USING (customer_id)"""


ORDER_FACT = order_fact(CLEAN_CUSTOMERS)

INVENTORY_FACT = f"""
SELECT inventory_id, product_id, product_name, category, price, warehouse_id, stock_quantity, reorder_level,
       last_updated, {RUN_TIME} AS processed_timestamp
FROM ({CLEAN_INVENTORY}) LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)"""

PRICED_ORDERS = f"""
SELECT *, quantity * price AS total_amount, year(order_date)::INTEGER AS year,
       month(order_date)::INTEGER AS month
FROM ({CLEAN_ORDERS}) LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)"""

ORDERS_WITH_ONE_PAYMENT = f"""
SELECT order_id, customer_id, product_id, quantity, order_date, total_amount, payment_id, payment_status,
       payment_mode, count(payment_id) OVER (PARTITION BY order_id) AS payment_count
FROM ({PRICED_ORDERS}) LEFT JOIN ({LATEST_PAYMENTS}) USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY payment_status = 'SUCCESS' DESC, arrived_at DESC, payment_id DESC) = 1"""

STOCK_COUNT_ORDER = "last_updated DESC NULLS LAST, arrived_at DESC, inventory_id, stock_quantity, reorder_level"

STOCK_POSITIONS = f"""
SELECT product_id, warehouse_id, inventory_id, stock_quantity, reorder_level, last_updated
FROM ({VALID_INVENTORY})
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY {STOCK_COUNT_ORDER}) = 1"""
