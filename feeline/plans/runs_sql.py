"""DuckDB reference queries for the summaries returned by the multi-table jobs."""

from collections.abc import Mapping

from feeline.plans import quality_sql
from feeline.plans.changes_sql import CHANGE_EVENTS
from feeline.plans.inputs_sql import total_sql
from feeline.plans.rating_sql import FEES_BY_PAYMENT_ID
from feeline.sources.schemas import CUSTOM_PRICING, DEFAULT_PRICING, PAYMENTS

_SHARED_CHECKS = {
    "qc_custom_overlaps": quality_sql.OVERLAPPING_OR_ADJACENT_CUSTOM_RANGES,
    "qc_custom_duplicate_starts": quality_sql.DUPLICATE_CUSTOM_STARTS,
}
_RATING_CHECKS = {
    **_SHARED_CHECKS,
    "qc_default_overlaps": quality_sql.OVERLAPPING_OR_ADJACENT_DEFAULT_RANGES,
    "qc_default_duplicate_starts": quality_sql.DUPLICATE_DEFAULT_STARTS,
    "qc_inverted_ranges": quality_sql.INVERTED_RANGES,
    "qc_unpriced_payments": quality_sql.UNPRICED_PAYMENTS,
    "qc_multiple_matches": quality_sql.OVERMATCHED_PAYMENTS,
    "qc_negative_fees": quality_sql.NEGATIVE_FEES,
    "qc_rate_bounds": quality_sql.NEGATIVE_RATES,
    "qc_default_gaps": quality_sql.DEFAULT_GAPS,
}
_TIMELINE_CHECKS = {
    **_SHARED_CHECKS,
    "qc_custom_inverted_ranges": quality_sql.INVERTED_CUSTOM_RANGES,
    "qc_null_rates": quality_sql.RULES_WITHOUT_RATES,
    "qc_noop_changes": quality_sql.UNCHANGED_VERSIONS,
    "qc_custom_gaps": quality_sql.CUSTOM_GAPS,
}

# Queries for the tables written by the full pricing run, keyed by table name.
STORED_OUTPUTS = {
    "rate_payments": FEES_BY_PAYMENT_ID,
    "detect_pricing_changes": CHANGE_EVENTS,
    **_RATING_CHECKS,
    **_TIMELINE_CHECKS,
}


def _check_results_sql(checks: Mapping[str, str]) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, count(*) AS n_rows FROM ({query})"
        for name, query in checks.items()
    )
    return f"""
        SELECT *, CASE WHEN check_name LIKE '%inverted_ranges' THEN 'error'
                       WHEN check_name = 'qc_noop_changes' THEN 'info'
                       ELSE 'warning' END AS severity,
               n_rows = 0 OR severity = 'info' AS passed
        FROM ({counts_sql})
    """


RATING_CHECK_RESULTS = _check_results_sql(_RATING_CHECKS)
TIMELINE_CHECK_RESULTS = _check_results_sql(_TIMELINE_CHECKS)
ALL_CHECK_RESULTS = _check_results_sql(_RATING_CHECKS | _TIMELINE_CHECKS)

OUTPUT_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS output_name, count(*) AS n_rows,
           {total_sql("total_fee") if name in ("rate_payments", "qc_negative_fees") else "NULL"}
               AS total_fee
    FROM ({query})
    """ for name, query in STORED_OUTPUTS.items())

NULL_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
           count(*) AS n_rows, count(*) FILTER ({column} IS NULL) AS n_null
    FROM {table.name}
    """
    for table in (PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
    for column in table.required
)
