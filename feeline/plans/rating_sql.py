"""DuckDB reference queries for the rating jobs."""

from feeline.plans.inputs_sql import (
    RULE_PRECEDENCE_ORDER,
    CHARGED_FEE,
    FEE_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_MONTH,
    RATING_CTE,
    fee_sql,
    fee_columns_sql,
    build_rating_cte,
)

_MATCHES = f"""{RATING_CTE}
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume,
           starts_at, ends_at, fixed_rate, variable_rate, priority_id, priority_name
    FROM facts JOIN candidates USING (fact_id)
"""

_WITH_PRIOR_VOLUME = f"""
    (SELECT *, CASE WHEN customer_id || payment_method_id || payment_date IS NOT NULL THEN
                   ifnull(sum(total_volume) OVER (
                       PARTITION BY customer_id, payment_method_id, {PAYMENT_MONTH}
                       ORDER BY payment_date, paid_at NULLS LAST
                       RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)
               END::DECIMAL(28,2) AS prior_volume
     FROM payments)
"""

_TIERED = f"""
    (SELECT * REPLACE ({fee_sql(variable="ifnull(band.variable_rate, variable_rate)")} AS total_fee),
            band.tier AS tier
     FROM (SELECT *, (SELECT arg_max(t, tier_id) FROM volume_tiers AS t
                      WHERE t.payment_method_id = rated.payment_method_id
                        AND lo <= prior_volume AND (hi IS NULL OR prior_volume < hi)) AS band
           FROM rated))
"""

FX_RATE = """
    (SELECT arg_max(q.fx_rate, (quoted_on, quote_id)) FROM fx_rates AS q
     WHERE q.currency = p.currency AND quoted_on <= payment_date AND q.fx_rate IS NOT NULL)
"""

FEES_BY_PAYMENT_ID = f"""{RATING_CTE},
    shared AS (
        SELECT payment_id, fixed_rate, variable_rate FROM facts JOIN candidates USING (fact_id)
        QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY {RULE_PRECEDENCE_ORDER}) = 1)
    SELECT payment_id, total_volume, {fee_columns_sql()}
    FROM payments LEFT JOIN shared USING (payment_id)
"""

CUSTOM_MATCHES = f"{_MATCHES} WHERE priority_id = 1"

DEFAULT_MATCHES = f"{_MATCHES} WHERE priority_id = 2"

WINNING_MATCHES = f"""{_MATCHES}
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY {RULE_PRECEDENCE_ORDER}, payment_date DESC, total_volume DESC, customer_id DESC) = 1
"""

EXPLAINED_FEES = f"""{RATING_CTE}
    SELECT {PAYMENT_COLUMNS}, priority_name, pricing_id, fixed_rate, variable_rate, {FEE_COLUMNS} FROM rated
"""

_WITH_BILLING_DATE = """
    (SELECT *, (paid_at AT TIME ZONE 'America/New_York')::DATE AS billing_date FROM payments)
"""

FEES_IN_NEW_YORK_TIME = f"""{build_rating_cte(_WITH_BILLING_DATE, "billing_date")}
    SELECT payment_id, billing_date, total_volume, {FEE_COLUMNS} FROM rated
"""

TIERED_FEES = f"""{build_rating_cte(_WITH_PRIOR_VOLUME)}
    SELECT payment_id, total_volume, prior_volume, tier, total_fee FROM {_TIERED}
"""

BOUNDED_FEES = f"""{RATING_CTE}
    SELECT payment_id, total_volume, total_fee, {CHARGED_FEE} AS charged_fee,
           CASE sign(charged_fee - total_fee) WHEN 1 THEN 'min' WHEN -1 THEN 'cap' ELSE 'none' END
               AS applied
    FROM rated
"""

CONVERTED_FEES = f"""{RATING_CTE}
    SELECT payment_id, payment_date, currency, total_fee, fx_rate,
           round(total_fee * fx_rate, 2)::DECIMAL(30,2) AS converted_fee
    FROM (SELECT *, {FX_RATE} AS fx_rate FROM rated AS p)
"""

FEES_WITH_PARTNER_TERMS = f"""{build_rating_cte(partners=True)}
    SELECT payment_id, total_volume, priority_name, pricing_id, {FEE_COLUMNS} FROM rated
"""

FEES_WITH_ALL_TERMS = f"""{build_rating_cte(_WITH_PRIOR_VOLUME, partners=True)}
    SELECT payment_id, total_volume, currency, priority_name, tier, total_fee,
           {CHARGED_FEE} AS charged_fee, fx_rate,
           round(charged_fee * fx_rate, 2)::DECIMAL(30,2) AS converted_fee
    FROM (SELECT *, {FX_RATE} AS fx_rate FROM {_TIERED} AS p)
"""
