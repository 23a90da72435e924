"""DuckDB reference queries for the data quality checks."""

from feeline.plans.inputs_sql import (
    ALL_RULES,
    APPLICABLE_RULES,
    PAYMENT_COLUMNS,
    RATING_CTE,
    EFFECTIVE_END_DATE,
    VERSIONS,
    fee_sql,
    build_rating_cte,
    total_sql,
    volume_total_sql,
)
from feeline.plans.rating_sql import FEES_BY_PAYMENT_ID

_PAIR_KEYS = "customer_id, payment_method_id"
_RULE_COLUMNS = f"{_PAIR_KEYS}, starts_at, ends_at, fixed_rate, variable_rate"


def _overlapping_or_adjacent_ranges_sql(table: str, keys: str) -> str:
    left_sql, right_sql = (
        f"(SELECT {keys}, starts_at AS {side}_starts_at, {EFFECTIVE_END_DATE} AS {side}_ends_at FROM {table})"
        for side in "ab"
    )
    return f"""
        FROM {left_sql} JOIN {right_sql} USING ({keys})
        WHERE a_starts_at <= b_ends_at AND b_starts_at <= a_ends_at
          AND NOT (a_starts_at = b_starts_at AND a_ends_at = b_ends_at)
    """


def _duplicate_starts_sql(table: str, keys: str) -> str:
    return f"SELECT {keys}, starts_at, count(*) AS cnt FROM {table} GROUP BY ALL HAVING cnt > 1"


def _gaps_sql(table: str, keys: str) -> str:
    return f"""
        SELECT {keys}, starts_at, {EFFECTIVE_END_DATE} AS ends_at_norm,
               lag(ends_at_norm) OVER (PARTITION BY {keys} ORDER BY starts_at, pricing_id)
                   AS prev_end
        FROM {table} QUALIFY starts_at - prev_end > 1
    """


OVERLAPPING_OR_ADJACENT_CUSTOM_RANGES = _overlapping_or_adjacent_ranges_sql(
    "custom_pricing", _PAIR_KEYS
)
OVERLAPPING_OR_ADJACENT_DEFAULT_RANGES = _overlapping_or_adjacent_ranges_sql(
    "default_pricing", "payment_method_id"
)
DUPLICATE_CUSTOM_STARTS = _duplicate_starts_sql("custom_pricing", _PAIR_KEYS)
DUPLICATE_DEFAULT_STARTS = _duplicate_starts_sql("default_pricing", "payment_method_id")
CUSTOM_GAPS = _gaps_sql("custom_pricing", _PAIR_KEYS)
DEFAULT_GAPS = _gaps_sql("default_pricing", "payment_method_id")

INVERTED_RANGES = (
    f"SELECT src, {_RULE_COLUMNS} FROM {ALL_RULES} WHERE starts_at > ends_at"
)

INVERTED_CUSTOM_RANGES = (
    f"SELECT pricing_id, {_RULE_COLUMNS} FROM custom_pricing WHERE starts_at > ends_at"
)

NEGATIVE_RATES = f"SELECT {_RULE_COLUMNS} FROM {ALL_RULES} WHERE least(fixed_rate, variable_rate) < 0"

INVERTED_FEE_BOUNDS = f"""
    SELECT src, pricing_id, {_PAIR_KEYS}, starts_at, ends_at, min_fee, max_fee
    FROM {ALL_RULES} WHERE max_fee < min_fee
"""

RULES_WITHOUT_RATES = f"""
    SELECT pricing_id, {_RULE_COLUMNS} FROM custom_pricing WHERE ifnull(fixed_rate, variable_rate) IS NULL
"""

UNCHANGED_VERSIONS = f"""
    SELECT {_PAIR_KEYS}, starts_at, fixed_rate, variable_rate,
           prior.fixed_rate AS prev_fixed, prior.variable_rate AS prev_variable
    FROM {VERSIONS} WHERE prev_fixed IS NOT NULL AND fixed_delta = 0 AND variable_delta = 0
"""

STRICT_OVERLAPS = f"""
    SELECT src, a.pricing_id AS a_pricing_id, b.pricing_id AS b_pricing_id,
           a.customer_id, payment_method_id,
           greatest(a.starts_at, b.starts_at) AS overlap_start,
           least(a.until, b.until) AS overlap_end,
           ifnull(a.fixed_rate, 0) <> ifnull(b.fixed_rate, 0)
               OR ifnull(a.variable_rate, 0) <> ifnull(b.variable_rate, 0) AS rates_differ
    FROM {APPLICABLE_RULES} AS a JOIN {APPLICABLE_RULES} AS b USING (src, payment_method_id)
    WHERE a.customer_id IS NOT DISTINCT FROM b.customer_id
      AND a.pricing_id < b.pricing_id AND overlap_start < overlap_end
"""

COVERAGE_GAPS = f"""
    WITH gaps AS (
        SELECT src, {_PAIR_KEYS},
               max(until) OVER (PARTITION BY src, {_PAIR_KEYS} ORDER BY starts_at, pricing_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
               starts_at AS gap_end
        FROM {APPLICABLE_RULES} QUALIFY gap_start < gap_end),
    days AS (
        SELECT 'custom' AS src, {_PAIR_KEYS}, payment_date FROM payments
        UNION ALL
        SELECT 'default', NULL, payment_method_id, payment_date FROM payments)
    SELECT g.*, (gap_end - gap_start)::INT AS n_days, count(payment_date) AS n_payments
    FROM gaps AS g
    LEFT JOIN days AS d
           ON d.src = g.src AND d.payment_method_id = g.payment_method_id
          AND d.customer_id IS NOT DISTINCT FROM g.customer_id
          AND gap_start <= payment_date AND payment_date < gap_end
    GROUP BY ALL
"""

UNPRICED_PAYMENTS = f"""{RATING_CTE}
    SELECT {PAYMENT_COLUMNS}
    FROM payments ANTI JOIN (FROM facts SEMI JOIN candidates USING (fact_id)) USING (payment_id)
"""

OVERMATCHED_PAYMENTS = f"""{RATING_CTE},
    counts AS (
        SELECT payment_id, count(*) FILTER (priority_id = 1) AS custom_cnt,
               count(*) FILTER (priority_id = 2) AS default_cnt, count(*) AS total_matches
        FROM facts JOIN candidates USING (fact_id) GROUP BY ALL)
    SELECT counts.* FROM payments JOIN counts USING (payment_id) WHERE total_matches > 2
"""

AMBIGUOUS_MATCHES = f"""{RATING_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY fact_id ORDER BY priority_id, starts_at DESC) = 1
                      AS finalist
        FROM facts JOIN candidates USING (fact_id))
    SELECT payment_id, total_volume,
           count(*) FILTER (priority_id = 1) AS custom_cnt,
           count(*) FILTER (priority_id = 2) AS default_cnt,
           count(*) FILTER (finalist) AS n_finalists,
           min({fee_sql()}) FILTER (finalist) AS low_fee,
           max({fee_sql()}) FILTER (finalist) AS high_fee
    FROM ranked GROUP BY fact_id, payment_id, total_volume
    HAVING custom_cnt > 1 OR default_cnt > 1
"""

NEGATIVE_FEES = f"""
    FROM ({FEES_BY_PAYMENT_ID}) WHERE least(total_fixed_fee, total_variable_fee, total_fee) < 0
"""

DUPLICATE_PAYMENT_IDS = f"""
    SELECT payment_id, count(*) AS n_rows,
           count(DISTINCT ({_PAIR_KEYS}, payment_date, total_volume)) AS n_versions,
           count(DISTINCT ({_PAIR_KEYS}, payment_date)) > 1 AS rule_conflict
    FROM payments WHERE payment_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

STALE_QUOTES = f"""
    SELECT {PAYMENT_COLUMNS}, p.currency, quoted_on, (payment_date - quoted_on)::INT AS age_days,
           CASE WHEN p.currency IS NULL THEN 'no_currency' WHEN payment_date IS NULL THEN 'no_date'
                WHEN quoted_on IS NULL THEN 'no_quote' ELSE 'stale_quote' END AS reason
    FROM payments AS p
    ASOF LEFT JOIN (FROM fx_rates WHERE fx_rate IS NOT NULL) AS q
           ON p.currency = q.currency AND payment_date >= quoted_on
    WHERE ifnull(payment_date - quoted_on > 4, true)
"""

_PAYMENTS_WITH_CAUSE = f"""(
    WITH spellings AS (
        SELECT payment_method_id AS usual, strip_accents(lower(trim(usual, ' '))) AS loose,
               count(*) AS n, min(starts_at) AS opens, max(until) AS closes
        FROM {APPLICABLE_RULES} WHERE src = 'default' GROUP BY ALL),
    schedules AS (
        FROM spellings QUALIFY rank() OVER (PARTITION BY loose ORDER BY n DESC, usual DESC) = 1)
    SELECT customer_id, payment_date, total_volume, p.payment_method_id AS written,
           ifnull(usual, written) AS payment_method_id, nullif(usual, written) AS suggested_method,
           CASE WHEN payment_id IS NULL THEN 'no_payment_id'
                WHEN written IS NULL THEN 'no_method' WHEN payment_date IS NULL THEN 'no_date'
                WHEN usual IS NULL THEN 'no_schedule' WHEN usual <> written THEN 'misspelt_method'
                WHEN payment_date < opens THEN 'before_schedule'
                WHEN payment_date < closes THEN 'schedule_gap' ELSE 'after_schedule' END AS cause
    FROM ({UNPRICED_PAYMENTS}) AS p
    LEFT JOIN schedules ON loose = strip_accents(lower(trim(payment_method_id, ' '))))
"""

CAUSES_OF_UNPRICED_PAYMENTS = f"""{build_rating_cte(_PAYMENTS_WITH_CAUSE)}
    SELECT written AS payment_method_id, cause, suggested_method,
           count(*) AS n_payments, {volume_total_sql()} AS total_volume,
           {total_sql("total_fee")} AS recoverable_fee
    FROM rated GROUP BY ALL
"""

RULE_USAGE = f"""{RATING_CTE},
    usage AS (
        SELECT replace(c.priority_name, '_pricing', '') AS src, c.pricing_id, total_fee,
               c.priority_id = r.priority_id AND c.pricing_id = r.pricing_id AS won
        FROM candidates AS c JOIN rated AS r USING (fact_id))
    SELECT src, pricing_id, count(won) AS n_matched, count(*) FILTER (won) AS n_won,
           {total_sql("total_fee", "won")} AS won_fee,
           CASE WHEN count(until) = 0 THEN 'invalid' WHEN n_matched = 0 THEN 'unused'
                WHEN n_won = 0 THEN 'shadowed' ELSE 'used' END AS status
    FROM {ALL_RULES}
    LEFT JOIN {APPLICABLE_RULES} USING (src, pricing_id)
    LEFT JOIN usage USING (src, pricing_id)
    GROUP BY src, pricing_id
"""
