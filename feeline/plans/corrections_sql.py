"""DuckDB reference queries for the correction jobs."""

from feeline.plans.inputs_sql import (
    EDITED_RULES,
    LATEST_DELIVERIES,
    PAYMENT_COLUMNS,
    PAYMENT_MONTH,
    RATING_CTE,
    build_rating_cte,
    total_sql,
)

_WITH_STORED_FEE = f"({RATING_CTE} SELECT {PAYMENT_COLUMNS}, received_at, total_fee AS stored_fee FROM rated)"

MERGED_PAYMENTS = (
    f"SELECT {PAYMENT_COLUMNS}, currency, paid_at, received_at FROM {LATEST_DELIVERIES}"
)

MERGED_RULES = f"""
    SELECT pricing_id, customer_id, payment_method_id, starts_at, ends_at,
           fixed_rate, variable_rate, min_fee, max_fee, edited
    FROM {EDITED_RULES}
"""

FEES_UNDER_EDITED_RULES = f"{build_rating_cte(custom=EDITED_RULES)} SELECT {PAYMENT_COLUMNS}, total_fee FROM rated"

FEES_CHANGED_BY_EDITS = f"""{build_rating_cte(_WITH_STORED_FEE, custom=EDITED_RULES)}
    SELECT {PAYMENT_COLUMNS}, stored_fee AS old_fee, total_fee AS new_fee, new_fee - old_fee AS fee_delta
    FROM rated WHERE fee_delta <> 0
"""

BACKDATING_CORRECTIONS = f"""{build_rating_cte(_WITH_STORED_FEE, condition="recorded_at <= received_at")}
    SELECT customer_id, {PAYMENT_MONTH} AS month, count(*) AS n_payments,
           {total_sql("stored_fee - total_fee", "stored_fee > total_fee")} AS undercharged,
           {total_sql("total_fee - stored_fee", "stored_fee < total_fee")} AS overcharged
    FROM rated WHERE stored_fee <> total_fee GROUP BY ALL
"""
