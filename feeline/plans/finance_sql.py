"""DuckDB reference queries for the billing, revenue and lifecycle jobs."""

from feeline.plans.inputs_sql import (
    CHARGED_FEE,
    DELIVERY_RANK,
    LATEST_DELIVERIES,
    PAYMENT_MONTH,
    RATING_CTE,
    fee_sql,
    build_rating_cte,
    total_sql,
    volume_total_sql,
)
from feeline.plans.rating_sql import FX_RATE

_INVOICEABLE_PAYMENTS = f"""
    (FROM {LATEST_DELIVERIES}
     WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND currency IS NOT NULL)
"""

INVOICES = f"""{build_rating_cte(_INVOICEABLE_PAYMENTS)},
    lines AS (
        SELECT *, if(priority_id IS NULL, NULL, {CHARGED_FEE} * {FX_RATE}) AS amount
        FROM rated AS p)
    SELECT customer_id, {PAYMENT_MONTH} AS month, currency,
           count(amount) AS n_billed, count(*) - count(amount) AS n_held,
           round(ifnull(sum(amount), 0), 2)::DECIMAL(38,2) AS amount_due
    FROM lines GROUP BY ALL
"""

BILLING_RECONCILIATION = f"""{RATING_CTE},
    computed AS (
        SELECT payment_id, fact_id, total_fee FROM rated
        QUALIFY row_number() OVER (
            PARTITION BY payment_id ORDER BY received_at DESC, total_fee DESC NULLS LAST) = 1),
    billed AS (
        SELECT payment_id, count(*) AS n_lines, sum(billed_fee)::DECIMAL(28,2) AS billed_fee
        FROM (SELECT DISTINCT * FROM billed_fees) GROUP BY ALL)
    SELECT payment_id, total_fee, billed_fee, (billed_fee - total_fee)::DECIMAL(38,6) AS difference,
           CASE WHEN fact_id IS NULL THEN 'orphan' WHEN n_lines IS NULL THEN 'unbilled'
                WHEN difference BETWEEN -0.01 AND 0.01 THEN 'match' ELSE 'mismatch' END AS status
    FROM computed FULL JOIN billed USING (payment_id) WHERE payment_id IS NOT NULL
"""

FEE_LEDGER = f"""{RATING_CTE},
    days AS (
        SELECT customer_id, payment_date, count(*) AS n_payments,
               {total_sql("total_fee", "total_fee > 0")} AS charges,
               {total_sql("-total_fee", "total_fee < 0")} AS credits
        FROM rated
        WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND total_fee IS NOT NULL
        GROUP BY ALL)
    SELECT *,
           sum(charges - credits)
               OVER (PARTITION BY customer_id, {PAYMENT_MONTH} ORDER BY payment_date)
               AS month_to_date,
           sum(charges - credits) OVER (PARTITION BY customer_id ORDER BY payment_date) AS balance
    FROM days
"""

MONTHLY_REVENUE = f"""{RATING_CTE}
    SELECT customer_id, payment_method_id, {PAYMENT_MONTH} AS month,
           count(*) AS n_payments, count(*) - count(priority_id) AS n_unpriced,
           {volume_total_sql()} AS total_volume,
           {total_sql("total_fixed_fee", data_type="DECIMAL(20,4)")} AS total_fixed_fee,
           {total_sql("total_variable_fee")} AS total_variable_fee,
           {total_sql("total_fee")} AS total_fee
    FROM rated GROUP BY ALL
"""

REVENUE_CUBE = f"""{RATING_CTE}
    SELECT grouping(month, payment_method_id, priority_name)::INT AS level,
           month, payment_method_id, priority_name, count(*) AS n_payments,
           {volume_total_sql()} AS total_volume, {total_sql("total_fee")} AS total_fee,
           sum(total_fee)::DOUBLE / nullif(sum(total_volume), 0)::DOUBLE AS take_rate
    FROM (SELECT *, {PAYMENT_MONTH} AS month FROM rated)
    GROUP BY CUBE (month, payment_method_id, priority_name) HAVING count(*) > 0
"""

_COSTING_CTE = f"""{RATING_CTE},
    costed AS (
        SELECT p.*, if(cost_id IS NULL, NULL, {fee_sql("fixed_cost", "variable_cost")}) AS outlay
        FROM rated AS p
        LEFT JOIN method_costs AS c
               ON c.payment_method_id = p.payment_method_id AND c.starts_at <= payment_date
              AND payment_date < ifnull(c.ends_at, DATE '9999-12-31')
        QUALIFY row_number() OVER (
            PARTITION BY fact_id ORDER BY c.starts_at DESC, cost_id DESC) = 1)
"""

MARGINS = f"""{_COSTING_CTE}
    SELECT customer_id, {PAYMENT_MONTH} AS month,
           count(*) AS n_payments, count(*) - count(outlay) AS n_uncosted,
           {total_sql("total_fee", "outlay IS NOT NULL")} AS revenue, {total_sql("outlay")} AS cost,
           {total_sql("total_fee - outlay")} AS margin, count(*) FILTER (total_fee < outlay) AS n_losses
    FROM costed GROUP BY ALL
"""

REVENUE_BRIDGE_TO_2024 = f"""{RATING_CTE},
    pairs AS (
        SELECT customer_id, payment_method_id,
               sum(total_volume) FILTER (year(payment_date) = 2023) AS v0,
               sum(total_fee) FILTER (year(payment_date) = 2023) AS f0,
               sum(total_volume) FILTER (year(payment_date) = 2024) AS v1,
               sum(total_fee) FILTER (year(payment_date) = 2024) AS f1
        FROM rated
        WHERE year(payment_date) IN (2023, 2024) AND total_volume > 0
          AND customer_id IS NOT NULL AND payment_method_id IS NOT NULL
        GROUP BY ALL)
    SELECT payment_method_id, {total_sql("f0")} AS fee_before, {total_sql("f1")} AS fee_after,
           {total_sql("f1", "v0 IS NULL")} AS new_effect, {total_sql("-f0", "v1 IS NULL")} AS lost_effect,
           {total_sql("(v1 - v0) * f0::DOUBLE / v0", data_type="DOUBLE")} AS volume_effect,
           {total_sql("f1 - v1 * f0::DOUBLE / v0", data_type="DOUBLE")} AS price_effect
    FROM pairs GROUP BY ALL
"""

CUSTOM_PRICING_CONVERSION = f"""{RATING_CTE},
    history AS (
        SELECT c.customer_id, contract_start, payment_date, total_fee,
               min(payment_date) FILTER (priority_id = 1)
                   OVER (PARTITION BY c.customer_id) AS reached
        FROM customer_contracts AS c
        LEFT JOIN rated AS p ON p.customer_id = c.customer_id AND payment_date >= contract_start
        WHERE contract_start IS NOT NULL)
    SELECT customer_id, min(payment_date) AS first_payment_date, reached AS first_custom_date,
           (reached - contract_start)::INT AS days_to_custom,
           count(payment_date) FILTER (reached IS NULL OR payment_date < reached) AS n_before,
           {total_sql("total_fee", "reached IS NULL OR payment_date < reached")} AS fee_before
    FROM history GROUP BY ALL
"""

COHORTS = f"""{RATING_CTE},
    members AS (
        SELECT *, date_trunc('month', contract_start)::DATE AS cohort,
               count(*) OVER (PARTITION BY cohort) AS cohort_size
        FROM customer_contracts)
    SELECT cohort, date_diff('month', cohort, payment_date)::INT AS age_months, cohort_size,
           count(DISTINCT customer_id) AS n_active,
           count(DISTINCT customer_id) FILTER (priority_id = 1) AS n_custom,
           {total_sql("total_fee")} AS total_fee
    FROM rated JOIN members USING (customer_id) WHERE payment_date >= contract_start GROUP BY ALL
"""

CUSTOM_DISCOUNTS = f"""{RATING_CTE},
    listed AS (
        SELECT fact_id, {fee_sql()} AS standard FROM facts JOIN candidates USING (fact_id)
        WHERE priority_id = 2
        QUALIFY row_number() OVER (
            PARTITION BY fact_id ORDER BY starts_at DESC, pricing_id DESC) = 1)
    SELECT customer_id, count(*) AS n_payments, sum(total_fee) AS custom_fee,
           sum(standard) AS list_fee, sum(standard - total_fee) AS discount,
           count(*) FILTER (total_fee > standard) AS n_above_list
    FROM rated JOIN listed USING (fact_id)
    WHERE priority_id = 1 AND total_volume IS NOT NULL GROUP BY ALL
"""

_RECENT_PAYMENT_FILTER = "payment_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'"
_PAIR_DATE_SPINE = f"""
    (SELECT *, DATE '2024-12-31' + unnest(range(91))::INT AS day
     FROM (SELECT customer_id, payment_method_id,
                  count(total_volume) FILTER ({_RECENT_PAYMENT_FILTER}) AS n_payments,
                  {volume_total_sql(_RECENT_PAYMENT_FILTER)} AS total_volume
           FROM (FROM payments UNION ALL BY NAME FROM custom_pricing)
           WHERE customer_id || payment_method_id IS NOT NULL
           GROUP BY ALL))
"""

PRICE_CHANGES_EARLY_2025 = f"""{build_rating_cte(_PAIR_DATE_SPINE, "day")}
    SELECT customer_id, payment_method_id, day AS moves_on,
           a.priority_name AS old_priority_name, a.total_fixed_fee AS old_fixed_rate,
           ifnull(a.variable_rate, 0.0) AS old_variable_rate,
           b.priority_name AS new_priority_name, b.total_fixed_fee AS new_fixed_rate,
           ifnull(b.variable_rate, 0.0) AS new_variable_rate, b.n_payments, b.total_volume,
           (b.n_payments * (b.total_fixed_fee - a.total_fixed_fee)
            + b.total_variable_fee - a.total_variable_fee)::DECIMAL(38,6) AS fee_delta
    FROM (SELECT * REPLACE (day + 1 AS day) FROM rated) AS a
    JOIN rated AS b USING (customer_id, payment_method_id, day)
    WHERE old_fixed_rate <> new_fixed_rate OR old_variable_rate <> new_variable_rate
"""

# Binary search over rate steps, between the sentinels -1 (too low) and 10001 (no solution).
REVENUE_NEUTRAL_RATES = f"""
    WITH RECURSIVE sales AS MATERIALIZED (
        {RATING_CTE} FROM rated WHERE priority_id IS NOT NULL AND total_volume > 0),
    search AS (
        SELECT payment_method_id, count(*) AS n_payments, sum({CHARGED_FEE}) AS actual_fee,
               -1 AS low, 10001 AS high, NULL::DECIMAL(38,6) AS neutral_fee
        FROM sales GROUP BY payment_method_id
        UNION ALL
        SELECT payment_method_id, n_payments, actual_fee, if(earned >= actual_fee, low, middle),
               if(earned >= actual_fee, middle, high), if(earned >= actual_fee, earned, neutral_fee)
        FROM (SELECT s.*, sum(least(greatest({fee_sql(variable="middle * 0.0001")}, min_fee), max_fee))
                              AS earned
              FROM (SELECT *, (low + high) // 2 AS middle FROM search WHERE high - low > 1) AS s
              JOIN sales USING (payment_method_id)
              GROUP BY ALL))
    SELECT payment_method_id, n_payments, actual_fee,
           (nullif(high, 10001) * 0.0001)::DECIMAL(10,4) AS neutral_rate, neutral_fee
    FROM search WHERE high - low = 1
"""

_MONTHLY_VOLUMES = f"""
    (SELECT customer_id, payment_method_id, {PAYMENT_MONTH} + 14 AS day,
            sum(total_volume) AS total_volume
     FROM payments WHERE total_volume > 0 AND customer_id IS NOT NULL GROUP BY ALL)
"""

PRICE_ELASTICITIES = f"""{build_rating_cte(_MONTHLY_VOLUMES, "day")},
    centred AS (
        SELECT customer_id, payment_method_id,
               ln(variable_rate) - avg(ln(variable_rate)) OVER pair AS x,
               ln(total_volume) - avg(ln(total_volume)) OVER pair AS y,
               count(DISTINCT variable_rate) OVER pair AS n_rates
        FROM rated WHERE variable_rate > 0
        WINDOW pair AS (PARTITION BY customer_id, payment_method_id))
    SELECT payment_method_id, count(*) AS n_observations,
           count(DISTINCT customer_id) AS n_customers,
           if(max(n_rates) > 1, sum(x * y) / sum(x * x), NULL) AS elasticity
    FROM centred GROUP BY ALL
"""

_SHIFTED_RATE = (
    "ifnull(variable_rate, 0.0) + if(priority_id = 1, custom_shift, default_shift)"
)

MARGINS_UNDER_SHIFTED_RATES = f"""{_COSTING_CTE},
    shifts AS (SELECT unnest([-0.0025, 0, 0.0025])::DECIMAL(10,4) AS shift),
    charges AS (
        SELECT custom_shift, default_shift, payment_method_id, customer_id, count(*) AS n,
               sum(least(greatest({fee_sql(variable=_SHIFTED_RATE)}, min_fee), max_fee)) AS charged,
               sum(outlay) AS spent
        FROM costed, shifts AS c(custom_shift), shifts AS d(default_shift)
        WHERE priority_id IS NOT NULL AND outlay IS NOT NULL GROUP BY ALL)
    SELECT custom_shift, default_shift, payment_method_id, sum(n)::BIGINT AS n_payments,
           sum(charged) AS revenue, sum(spent) AS cost, sum(charged - spent) AS margin,
           count(customer_id) FILTER (charged < spent) AS n_loss_customers
    FROM charges GROUP BY ALL
"""

CLOSED_MONTHS = f"""{RATING_CTE},
    classed AS (
        SELECT *, {CHARGED_FEE} AS charged,
               CASE WHEN customer_id || payment_date || total_fee IS NULL THEN NULL
                    WHEN payment_id IS NULL THEN 'unidentified'
                    WHEN {DELIVERY_RANK} > 1 THEN 'superseded'
                    WHEN priority_id IS NULL OR {FX_RATE} IS NULL THEN 'withheld'
                    ELSE 'invoiced' END AS class
        FROM rated AS p)
    SELECT {PAYMENT_MONTH} AS month, count(*) AS n_payments,
           {total_sql("total_fee", "class IS NOT NULL")} AS ledger_fee,
           {total_sql("total_fee", "class = 'unidentified'")} AS unidentified_fee,
           {total_sql("total_fee", "class = 'superseded'")} AS superseded_fee,
           {total_sql("total_fee", "class = 'withheld'")} AS withheld_fee,
           {total_sql("charged - total_fee", "class = 'invoiced'")} AS bounds_effect,
           count(*) FILTER (class = 'invoiced') AS n_invoiced,
           {total_sql("charged", "class = 'invoiced'")} AS invoiced_fee
    FROM classed GROUP BY ALL
"""
