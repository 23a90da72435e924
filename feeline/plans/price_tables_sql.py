"""DuckDB reference queries for the price table jobs."""

from feeline.plans.inputs_sql import (
    ALL_RULES,
    APPLICABLE_RULES,
    RULE_PRECEDENCE_ORDER,
    PAYMENT_MONTH,
    RATING_CTE,
    EFFECTIVE_END_DATE,
    fee_sql,
    build_ranking_cte,
    total_sql,
)

_PAIR_KEYS = "customer_id, payment_method_id"
_PAIR_DAY_WINDOW = f"(PARTITION BY {_PAIR_KEYS} ORDER BY day)"

_KNOWN_PAIRS = f"""
    (FROM (SELECT {_PAIR_KEYS} FROM payments UNION SELECT {_PAIR_KEYS} FROM custom_pricing)
     WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL)
"""

# All rule start and end dates for each customer/method pair, from its first custom rule onward.
_BOUNDARY_DATES = f"""
    (WITH pairs AS (SELECT {_PAIR_KEYS}, min(starts_at) AS origin FROM custom_pricing GROUP BY ALL)
     SELECT {_PAIR_KEYS}, day
     FROM (SELECT pairs.*, unnest([starts_at, ends_at]) AS day
           FROM pairs JOIN custom_pricing USING ({_PAIR_KEYS})
           UNION
           SELECT pairs.*, unnest([starts_at, ends_at])
           FROM pairs JOIN default_pricing USING (payment_method_id))
     WHERE customer_id IS NOT NULL AND origin <= day AND day < DATE '9999-12-31')
"""

PRICES_AT_MID_2024 = f"""{build_ranking_cte(_KNOWN_PAIRS, "DATE '2024-06-30'")}
    SELECT {_PAIR_KEYS}, priority_name, pricing_id, starts_at, ends_at, fixed_rate, variable_rate
    FROM facts LEFT JOIN winners USING (fact_id)
"""

DISJOINT_CUSTOM_RULES = f"""{build_ranking_cte(_BOUNDARY_DATES, "day")},
    runs AS (
        SELECT *, if(priority_id = 1, pricing_id, NULL) AS owner
        FROM facts LEFT JOIN winners USING (fact_id)
        QUALIFY owner IS DISTINCT FROM lag(owner) OVER {_PAIR_DAY_WINDOW})
    SELECT {_PAIR_KEYS}, day AS starts_at, lead(day) OVER {_PAIR_DAY_WINDOW} AS ends_at,
           pricing_id, fixed_rate, variable_rate
    FROM runs QUALIFY owner IS NOT NULL
"""

PRICE_CALENDAR = f"""{build_ranking_cte(_BOUNDARY_DATES, "day")},
    runs AS (
        SELECT {_PAIR_KEYS}, day,
               struct_pack(priority_name := ifnull(priority_name, 'none'),
                           fixed_rate := ifnull(fixed_rate, 0.0),
                           variable_rate := ifnull(variable_rate, 0.0)) AS price
        FROM facts LEFT JOIN winners USING (fact_id)
        QUALIFY price IS DISTINCT FROM lag(price) OVER {_PAIR_DAY_WINDOW})
    SELECT {_PAIR_KEYS}, day AS starts_at, lead(day) OVER {_PAIR_DAY_WINDOW} AS ends_at,
           price.priority_name, price.fixed_rate, price.variable_rate
    FROM runs
"""

RULES_BY_MONTH = f"""
    SELECT src, pricing_id, month, {_PAIR_KEYS}, greatest(starts_at, month) AS valid_from,
           least(until, last_day(month) + 1) AS valid_to, fixed_rate, variable_rate
    FROM {APPLICABLE_RULES}
    JOIN (SELECT DISTINCT {PAYMENT_MONTH} AS month FROM payments)
      ON starts_at <= last_day(month) AND month < until
"""

# The keyed rules without the surrogate key column, whose exact values are unspecified.
NUMBERED_VERSIONS = f"""
    SELECT src, {_PAIR_KEYS}, row_number() OVER (
               PARTITION BY src, {_PAIR_KEYS}
               ORDER BY starts_at, {EFFECTIVE_END_DATE}, fixed_rate NULLS FIRST, variable_rate NULLS FIRST,
                        ends_at) AS version_no,
           starts_at, ends_at, fixed_rate, variable_rate
    FROM {ALL_RULES}
"""

VALIDATED_RULES = f"""{RATING_CTE},
    screened AS (
        SELECT src, src || '_pricing' AS priority_name, pricing_id,
               CASE WHEN payment_method_id IS NULL OR starts_at IS NULL
                      OR src = 'custom' AND customer_id IS NULL THEN 'incomplete'
                    WHEN {EFFECTIVE_END_DATE} <= starts_at THEN 'bad_range'
                    WHEN coalesce(fixed_rate, variable_rate) IS NULL THEN 'no_rates'
                    WHEN fixed_rate NOT BETWEEN 0 AND 0.6 THEN 'bad_fixed_rate'
                    WHEN variable_rate NOT BETWEEN 0 AND 0.1 THEN 'bad_variable_rate'
                    ELSE 'published' END AS status
        FROM {ALL_RULES}),
    rerated AS (
        SELECT fact_id, {fee_sql()} AS new_fee
        FROM candidates JOIN screened USING (priority_name, pricing_id) JOIN facts USING (fact_id)
        WHERE status = 'published'
        QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY {RULE_PRECEDENCE_ORDER}) = 1)
    SELECT src, pricing_id, status, count(fact_id) AS n_won,
           {total_sql("ifnull(new_fee, 0) - total_fee")} AS fee_delta
    FROM screened LEFT JOIN rated USING (priority_name, pricing_id)
    LEFT JOIN rerated USING (fact_id)
    GROUP BY ALL
"""
