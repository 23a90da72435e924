"""Shared SQL fragments for the jobs' DuckDB reference queries.

The queries favour clarity over performance: they join all candidate rules and then rank them.
"""

EFFECTIVE_END_DATE = "ifnull(ends_at, DATE '9999-12-31')"
PAYMENT_COLUMNS = (
    "payment_id, customer_id, payment_method_id, payment_date, total_volume"
)
FEE_COLUMNS = "total_fixed_fee, total_variable_fee, total_fee"
RULE_PRECEDENCE_ORDER = "priority_id, starts_at DESC, pricing_id DESC"
PAYMENT_MONTH = "date_trunc('month', payment_date)::DATE"
CHARGED_FEE = (
    "if(total_fee IS NULL, NULL, least(greatest(total_fee, min_fee), max_fee))"
)

ALL_RULES = """
    (SELECT 'custom' AS src, * FROM custom_pricing
     UNION ALL BY NAME
     SELECT 'default' AS src, * FROM default_pricing)
"""

APPLICABLE_RULES = f"""
    (SELECT *, {EFFECTIVE_END_DATE} AS until FROM {ALL_RULES}
     WHERE payment_method_id IS NOT NULL AND (src = 'default' OR customer_id IS NOT NULL)
       AND starts_at < {EFFECTIVE_END_DATE})
"""

EDITED_RULES = """
    (SELECT *, false AS edited FROM custom_pricing ANTI JOIN pricing_edits USING (pricing_id)
     UNION ALL BY NAME
     SELECT * EXCLUDE (edit_id, op), true AS edited FROM pricing_edits
     QUALIFY row_number() OVER (PARTITION BY pricing_id ORDER BY edit_id DESC) = 1
         AND op <> 'delete')
"""

DELIVERY_RANK = """
    row_number() OVER (
        PARTITION BY payment_id
        ORDER BY received_at DESC, total_volume DESC, payment_date DESC, customer_id DESC,
                 payment_method_id DESC, currency DESC, paid_at DESC)
"""

LATEST_DELIVERIES = (
    f"(FROM payments WHERE payment_id IS NOT NULL QUALIFY {DELIVERY_RANK} = 1)"
)

VERSIONS = """
    (SELECT *,
            ifnull(fixed_rate, 0.0) - ifnull(prior.fixed_rate, 0.0) AS fixed_delta,
            ifnull(variable_rate, 0.0) - ifnull(prior.variable_rate, 0.0) AS variable_delta
     FROM (SELECT *, lag(version) OVER (
                         PARTITION BY customer_id, payment_method_id
                         ORDER BY starts_at NULLS LAST, pricing_id) AS prior
           FROM custom_pricing AS version))
"""

CHANGED_VERSIONS = f"""
    (SELECT *, starts_at AS pricing_updated_at FROM {VERSIONS}
     WHERE prior.fixed_rate IS NOT NULL AND (fixed_delta <> 0 OR variable_delta <> 0))
"""

DATED_CHANGES = f"""
    (FROM {CHANGED_VERSIONS}
     WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL AND starts_at IS NOT NULL)
"""


def fee_sql(fixed: str = "fixed_rate", variable: str = "variable_rate") -> str:
    widened_volume = "total_volume::DECIMAL(20,2)"
    return f"(ifnull({fixed}, 0) + ifnull({variable}, 0) * {widened_volume})::DECIMAL(30,6)"


def fee_columns_sql() -> str:
    return f"""
        ifnull(fixed_rate, 0)::DECIMAL(10,4) AS total_fixed_fee,
        {fee_sql(fixed="0")}::DECIMAL(29,6) AS total_variable_fee,
        {fee_sql()} AS total_fee
    """


def total_sql(
    amount: str, condition: str = "true", data_type: str = "DECIMAL(38,6)"
) -> str:
    return f"ifnull(sum({amount}) FILTER ({condition}), 0)::{data_type}"


def volume_total_sql(condition: str = "true") -> str:
    return total_sql("total_volume", condition, "DECIMAL(28,2)")


def build_ranking_cte(
    rows: str = "payments",
    day: str = "payment_date",
    custom: str = "custom_pricing",
    condition: str = "true",
    partners: bool = False,
) -> str:
    """Build a WITH clause that numbers ``rows`` as ``facts`` and ranks their matching rules.

    ``candidates`` holds every rule in effect for each fact; ``winners`` holds the top-ranked one.
    """
    pair_keys = "customer_id, payment_method_id"
    partner_rules = "(FROM partner_pricing JOIN customer_contracts USING (partner_id))"
    sources = [
        ("custom_pricing", custom, pair_keys),
        *([("partner_pricing", partner_rules, pair_keys)] if partners else []),
        ("default_pricing", "default_pricing", "payment_method_id"),
    ]
    candidates_sql = " UNION ALL BY NAME ".join(f"""
        SELECT fact_id, {priority} AS priority_id, '{name}' AS priority_name, r.* EXCLUDE ({join_keys})
        FROM facts JOIN {rules} AS r USING ({join_keys})
        WHERE starts_at <= {day} AND {day} < {EFFECTIVE_END_DATE} AND {condition}
        """ for priority, (name, rules, join_keys) in enumerate(sources, start=1))
    return f"""
        WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS fact_id FROM {rows}),
        candidates AS ({candidates_sql}),
        winners AS (
            FROM candidates
            QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY {RULE_PRECEDENCE_ORDER}) = 1)
    """


def build_rating_cte(
    rows: str = "payments", day: str = "payment_date", **options: str | bool
) -> str:
    """Extend ``build_ranking_cte`` with a ``rated`` CTE holding each fact's rule and fees."""
    return f"""{build_ranking_cte(rows, day, **options)},
        rated AS (
            SELECT * REPLACE (ifnull(priority_name, 'none') AS priority_name), {fee_columns_sql()}
            FROM facts LEFT JOIN winners USING (fact_id))
    """


RATING_CTE = build_rating_cte()
