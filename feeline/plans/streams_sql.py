"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from feeline.plans.inputs_sql import (
    EDITED_RULES,
    FEE_COLUMNS,
    PAYMENT_COLUMNS,
    RATING_CTE,
    EFFECTIVE_END_DATE,
    build_rating_cte,
    total_sql,
    volume_total_sql,
)

FEES_PER_ROW = f"{RATING_CTE} SELECT payment_id, total_volume, priority_name, {FEE_COLUMNS} FROM rated"

FEES_AS_KNOWN_ON_ARRIVAL = f"""{build_rating_cte(condition="recorded_at <= received_at")}
    SELECT payment_id, total_volume, priority_name, pricing_id, total_fee FROM rated
"""

PARSED_MESSAGES = r"""
    WITH fields AS (
        SELECT message_id, json_type(body) AS kind, body ->> 'payment_id' AS id,
               body ->> 'customer_id' AS customer, body ->> 'payment_method_id' AS method,
               body ->> 'payment_date' AS day, body ->> 'total_volume' AS volume
        FROM (SELECT message_id, try_cast(payload AS JSON) AS body FROM payment_feed))
    SELECT message_id,
           CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN id IS NULL OR id = '' THEN 'missing_id'
                WHEN try_cast(day AS DATE) IS NULL
                     OR NOT regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN 'bad_date'
                WHEN NOT regexp_full_match(volume, '-?\d{1,16}(\.\d\d?)?') THEN 'bad_volume'
                ELSE 'ok' END AS status,
           if(status = 'ok', id, NULL) AS payment_id,
           if(status = 'ok', customer, NULL) AS customer_id,
           if(status = 'ok', method, NULL) AS payment_method_id,
           if(status = 'ok', day, NULL)::DATE AS payment_date,
           if(status = 'ok', volume, NULL)::DECIMAL(18,2) AS total_volume
    FROM fields
"""

_LATEST_MESSAGES = f"""
    (FROM ({PARSED_MESSAGES}) WHERE status = 'ok'
     QUALIFY message_id = max(message_id) OVER (PARTITION BY payment_id))
"""

FEES_OF_LATEST_MESSAGES = f"""{build_rating_cte(_LATEST_MESSAGES)}
    SELECT {PAYMENT_COLUMNS}, message_id, total_fee FROM rated
"""

DAILY_REVENUE = f"""{build_rating_cte(f"(SELECT DISTINCT {PAYMENT_COLUMNS} FROM payments)")}
    SELECT payment_date, payment_method_id,
           count(*) AS n_payments, count(*) - count(priority_id) AS n_unpriced,
           {volume_total_sql()} AS total_volume, {total_sql("total_fee")} AS total_fee
    FROM rated WHERE payment_date IS NOT NULL GROUP BY ALL
"""

UNBILLED_PAYMENTS = """
    SELECT *, if(billed_at IS NULL, 'missing', 'late') AS status
    FROM (SELECT payment_id, min(received_at) AS received_at, min(billed_at) AS billed_at
          FROM payments LEFT JOIN billed_fees USING (payment_id)
          WHERE payment_id IS NOT NULL GROUP BY ALL)
    WHERE billed_at IS NULL OR billed_at > received_at + INTERVAL 168 HOURS
"""

EDITED_PRICES_AT_END_OF_2024 = f"""
    SELECT customer_id, payment_method_id, pricing_id, starts_at, ends_at, fixed_rate, variable_rate
    FROM {EDITED_RULES}
    WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL
      AND starts_at <= DATE '2024-12-31' AND DATE '2024-12-31' < {EFFECTIVE_END_DATE}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, payment_method_id ORDER BY starts_at DESC, pricing_id DESC) = 1
"""
