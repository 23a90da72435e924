"""DuckDB reference queries for the price change jobs."""

from feeline.plans.inputs_sql import (
    CHANGED_VERSIONS,
    DATED_CHANGES,
    RATING_CTE,
    VERSIONS,
    fee_sql,
    total_sql,
    volume_total_sql,
)

_CHANGE_COLUMNS = (
    "c.pricing_id, c.customer_id, c.payment_method_id, c.pricing_updated_at"
)
_PAIR_JOIN_CONDITION = (
    "c.customer_id = p.customer_id AND c.payment_method_id = p.payment_method_id"
)
_OLD_AND_NEW_RATE_COLUMNS = """
    fixed_rate AS new_fixed_rate, variable_rate AS new_variable_rate,
    prior.fixed_rate AS old_fixed_rate, prior.variable_rate AS old_variable_rate
"""

IDENTIFIED_CHANGE_EVENTS = f"SELECT {_CHANGE_COLUMNS}, {_OLD_AND_NEW_RATE_COLUMNS} FROM {CHANGED_VERSIONS} AS c"

CHANGE_EVENTS = f"SELECT * EXCLUDE (pricing_id) FROM ({IDENTIFIED_CHANGE_EVENTS})"

CHANGE_EVENTS_THROUGH_2023 = f"{CHANGE_EVENTS} WHERE year(pricing_updated_at) <= 2023"

VERSIONS_WITH_OLD_RATES = f"""
    SELECT customer_id, payment_method_id, starts_at, ends_at, {_OLD_AND_NEW_RATE_COLUMNS} FROM {VERSIONS}
"""

AUDIT_TRAIL = f"""
    SELECT pricing_id, customer_id, payment_method_id, starts_at,
           prior.pricing_id AS prev_pricing_id,
           CASE WHEN prior IS NULL THEN 'first'
                WHEN fixed_delta <> 0 OR variable_delta <> 0 THEN 'rate_change'
                WHEN min_fee IS DISTINCT FROM prior.min_fee THEN 'bounds_change'
                WHEN max_fee IS DISTINCT FROM prior.max_fee THEN 'bounds_change'
                ELSE 'no_change' END AS event,
           if(prior IS NULL, NULL, fixed_delta) AS fixed_delta,
           if(prior IS NULL, NULL, variable_delta) AS variable_delta,
           changed_by, reason,
           (greatest((recorded_at AT TIME ZONE 'UTC')::DATE, starts_at) - starts_at)::INT
               AS days_backdated
    FROM {VERSIONS}
"""

MONTHLY_RISES_AND_CUTS = f"""
    SELECT date_trunc('month', starts_at)::DATE AS month, payment_method_id,
           if(trim(c.reason, ' ') <> '', lower(trim(c.reason, ' ')), 'unknown') AS reason,
           count(*) AS n_changes,
           count(DISTINCT customer_id) AS n_customers,
           count(*) FILTER (fixed_delta >= 0 AND variable_delta >= 0) AS n_rises,
           count(*) FILTER (fixed_delta <= 0 AND variable_delta <= 0) AS n_cuts,
           count(*) FILTER (sign(fixed_delta) * sign(variable_delta) < 0) AS n_mixed
    FROM {DATED_CHANGES} AS c GROUP BY ALL
"""

MOST_CHANGED_CUSTOMERS = f"""
    SELECT *,
           row_number() OVER (PARTITION BY year ORDER BY n_changes DESC, customer_id)::INT AS rank
    FROM (SELECT year(starts_at)::INT AS year, customer_id, count(*) AS n_changes
          FROM {DATED_CHANGES} GROUP BY ALL)
    QUALIFY rank <= 10
"""

CHANGES_BY_DISTANCE_TO_RENEWAL = f"""
    SELECT CASE WHEN contract_start IS NULL THEN 'unknown' WHEN distance > 90 THEN '91+'
                WHEN distance > 30 THEN '31-90' WHEN distance > 7 THEN '8-30'
                ELSE '0-7' END AS bucket,
           count(*) AS n_changes,
           avg(abs(fixed_delta)) AS avg_abs_fixed_delta,
           avg(abs(variable_delta)) AS avg_abs_variable_delta
    FROM (SELECT *, list_min([
                     abs(starts_at - (contract_start + to_years(n::INT))::DATE)
                     FOR n IN range(1, abs(year(starts_at) - year(contract_start)) + 3)
                 ]) AS distance
          FROM {DATED_CHANGES} LEFT JOIN customer_contracts USING (customer_id))
    GROUP BY ALL
"""

PRICING_INSTABILITY = f"""
    SELECT customer_id, count(*) AS n_changes, avg(wait) AS avg_days,
           stddev_samp(variable_delta) AS delta_stddev
    FROM (SELECT *, starts_at - lag(starts_at) OVER (PARTITION BY customer_id ORDER BY starts_at)
                        AS wait
          FROM {DATED_CHANGES})
    GROUP BY ALL
"""

CHANGE_ALERTS = f"""
    SELECT {_CHANGE_COLUMNS}, fixed_delta, variable_delta,
           abs(variable_delta) > 0.01 OR abs(fixed_delta) > 0.25 AS too_large,
           ifnull(abs(variable_delta - avg(variable_delta) OVER method)
                  > 3 * nullif(stddev_samp(variable_delta) OVER method, 0), false) AS outlier,
           count(*) OVER (PARTITION BY customer_id, payment_method_id ORDER BY starts_at
                          RANGE INTERVAL 29 DAYS PRECEDING) > 3 AS too_frequent
    FROM {DATED_CHANGES} AS c
    WINDOW method AS (PARTITION BY payment_method_id)
    QUALIFY too_large OR outlier OR too_frequent
"""

CLIPPED_OUTLIERS = f"""
    WITH RECURSIVE passes AS (
        SELECT {_CHANGE_COLUMNS}, variable_delta, 0 AS found_in_round, false AS removed
        FROM {DATED_CHANGES} AS c WHERE variable_delta <> 0
        UNION ALL
        SELECT {_CHANGE_COLUMNS}, variable_delta, found_in_round + 1,
               ifnull(abs(variable_delta - avg(variable_delta) OVER method)
                      > 4 * nullif(stddev_samp(variable_delta) OVER method, 0), false)
        FROM (FROM passes
              QUALIFY bool_or(removed OR found_in_round = 0) OVER (PARTITION BY payment_method_id)
                  AND NOT removed) AS c
        WINDOW method AS (PARTITION BY payment_method_id))
    SELECT * EXCLUDE (removed) FROM passes WHERE removed
"""

VOLUME_AROUND_CHANGES = f"""
    SELECT {_CHANGE_COLUMNS}, variable_delta,
           count(*) FILTER (payment_date < starts_at) AS n_before,
           {volume_total_sql("payment_date < starts_at")} AS volume_before,
           count(*) FILTER (payment_date >= starts_at) AS n_after,
           {volume_total_sql("payment_date >= starts_at")} AS volume_after
    FROM {DATED_CHANGES} AS c
    LEFT JOIN payments AS p
           ON {_PAIR_JOIN_CONDITION} AND payment_date >= starts_at - 90 AND payment_date < starts_at + 90
    GROUP BY ALL
"""

RATE_AND_VOLUME_CORRELATION = f"""
    SELECT payment_method_id, count(*) AS n,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS corr
    FROM (SELECT payment_method_id, variable_delta AS x, volume_after - volume_before AS y
          FROM ({VOLUME_AROUND_CHANGES}))
    GROUP BY ALL
"""

CHECKOUTS_AROUND_CHANGES = f"""
    SELECT *, paid_after / nullif(n_after, 0) - paid_before / nullif(n_before, 0) AS conversion_lift
    FROM (SELECT {_CHANGE_COLUMNS},
                 count(*) FILTER (checkout_date < starts_at) AS n_before,
                 count(*) FILTER (checkout_date < starts_at AND outcome = 'paid') AS paid_before,
                 count(*) FILTER (checkout_date < starts_at AND outcome = 'fraud') AS fraud_before,
                 count(*) FILTER (checkout_date >= starts_at) AS n_after,
                 count(*) FILTER (checkout_date >= starts_at AND outcome = 'paid') AS paid_after,
                 count(*) FILTER (checkout_date >= starts_at AND outcome = 'fraud') AS fraud_after
          FROM {DATED_CHANGES} AS c JOIN (SELECT DISTINCT * FROM checkouts) AS p ON {_PAIR_JOIN_CONDITION}
          WHERE outcome IS NOT NULL AND checkout_date - starts_at BETWEEN -30 AND 29
          GROUP BY ALL)
"""

FEES_EARNED_BY_CHANGES = f"""{RATING_CTE},
    won AS (SELECT pricing_id, total_volume FROM rated WHERE priority_id = 1)
    SELECT {_CHANGE_COLUMNS}, count(total_volume) AS n_payments, {volume_total_sql()} AS total_volume,
           {total_sql(f"{fee_sql()} - {fee_sql('prior.fixed_rate', 'prior.variable_rate')}")} AS fee_effect
    FROM {DATED_CHANGES} AS c LEFT JOIN won USING (pricing_id)
    GROUP BY ALL
"""

CHANGE_HISTORY_OF_PAYMENTS = f"""
    WITH changes AS {DATED_CHANGES}
    SELECT payment_id, customer_id, payment_method_id, payment_date,
           (SELECT min(payment_date - starts_at) FROM changes AS c
            WHERE {_PAIR_JOIN_CONDITION} AND starts_at <= payment_date)::INT AS days_since_change,
           (SELECT count(*) FROM changes AS c
            WHERE {_PAIR_JOIN_CONDITION} AND payment_date - starts_at BETWEEN 0 AND 89) AS changes_90d
    FROM payments AS p
"""
