"""Reference queries for every job whose result can be expressed in SQL."""

from feeline.plans import (
    changes,
    changes_sql,
    corrections,
    corrections_sql,
    finance,
    finance_sql,
    price_tables,
    price_tables_sql,
    quality,
    quality_sql,
    rating,
    rating_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    rating.rate_payments: rating_sql.FEES_BY_PAYMENT_ID,
    rating.match_custom_pricing: rating_sql.CUSTOM_MATCHES,
    rating.match_default_pricing: rating_sql.DEFAULT_MATCHES,
    rating.select_active_pricing: rating_sql.WINNING_MATCHES,
    rating.explain_payment_fees: rating_sql.EXPLAINED_FEES,
    rating.rate_timestamped_payments: rating_sql.FEES_IN_NEW_YORK_TIME,
    rating.rate_tiered: rating_sql.TIERED_FEES,
    rating.rate_with_min_and_cap: rating_sql.BOUNDED_FEES,
    rating.convert_fees_fx: rating_sql.CONVERTED_FEES,
    rating.rate_with_partner_overrides: rating_sql.FEES_WITH_PARTNER_TERMS,
    rating.rate_with_all_terms: rating_sql.FEES_WITH_ALL_TERMS,
    changes.detect_pricing_changes: changes_sql.CHANGE_EVENTS,
    changes.pricing_changes_as_of: changes_sql.CHANGE_EVENTS_THROUGH_2023,
    changes.pricing_timeline: changes_sql.VERSIONS_WITH_OLD_RATES,
    changes.pricing_audit_trail: changes_sql.AUDIT_TRAIL,
    changes.audit_dashboard_totals: changes_sql.MONTHLY_RISES_AND_CUTS,
    changes.top_customers_by_changes: changes_sql.MOST_CHANGED_CUSTOMERS,
    changes.changes_near_renewal: changes_sql.CHANGES_BY_DISTANCE_TO_RENEWAL,
    changes.unstable_pricing: changes_sql.PRICING_INSTABILITY,
    changes.change_alerts: changes_sql.CHANGE_ALERTS,
    changes.robust_change_outliers: changes_sql.CLIPPED_OUTLIERS,
    changes.change_impact: changes_sql.VOLUME_AROUND_CHANGES,
    changes.volume_rate_correlation: changes_sql.RATE_AND_VOLUME_CORRELATION,
    changes.change_checkout_effect: changes_sql.CHECKOUTS_AROUND_CHANGES,
    changes.change_fee_effect: changes_sql.FEES_EARNED_BY_CHANGES,
    changes.change_features: changes_sql.CHANGE_HISTORY_OF_PAYMENTS,
    quality.qc_custom_overlaps: quality_sql.OVERLAPPING_OR_ADJACENT_CUSTOM_RANGES,
    quality.qc_default_overlaps: quality_sql.OVERLAPPING_OR_ADJACENT_DEFAULT_RANGES,
    quality.qc_strict_overlaps: quality_sql.STRICT_OVERLAPS,
    quality.qc_custom_duplicate_starts: quality_sql.DUPLICATE_CUSTOM_STARTS,
    quality.qc_default_duplicate_starts: quality_sql.DUPLICATE_DEFAULT_STARTS,
    quality.qc_inverted_ranges: quality_sql.INVERTED_RANGES,
    quality.qc_custom_inverted_ranges: quality_sql.INVERTED_CUSTOM_RANGES,
    quality.qc_rate_bounds: quality_sql.NEGATIVE_RATES,
    quality.qc_contradictory_bounds: quality_sql.INVERTED_FEE_BOUNDS,
    quality.qc_null_rates: quality_sql.RULES_WITHOUT_RATES,
    quality.qc_noop_changes: quality_sql.UNCHANGED_VERSIONS,
    quality.qc_custom_gaps: quality_sql.CUSTOM_GAPS,
    quality.qc_default_gaps: quality_sql.DEFAULT_GAPS,
    quality.qc_strict_gaps: quality_sql.COVERAGE_GAPS,
    quality.qc_unpriced_payments: quality_sql.UNPRICED_PAYMENTS,
    quality.qc_multiple_matches: quality_sql.OVERMATCHED_PAYMENTS,
    quality.qc_ambiguous_matches: quality_sql.AMBIGUOUS_MATCHES,
    quality.qc_negative_fees: quality_sql.NEGATIVE_FEES,
    quality.qc_repeated_payment_ids: quality_sql.DUPLICATE_PAYMENT_IDS,
    quality.qc_stale_fx_rates: quality_sql.STALE_QUOTES,
    quality.unpriced_payment_causes: quality_sql.CAUSES_OF_UNPRICED_PAYMENTS,
    quality.rule_usage: quality_sql.RULE_USAGE,
    runs.load_typed_tables: runs_sql.NULL_COUNTS,
    runs.rating_quality_suite: runs_sql.RATING_CHECK_RESULTS,
    runs.timeline_quality_suite: runs_sql.TIMELINE_CHECK_RESULTS,
    runs.qc_summary: runs_sql.ALL_CHECK_RESULTS,
    runs.full_pricing_run: runs_sql.OUTPUT_TOTALS,
    price_tables.active_pricing_snapshot: price_tables_sql.PRICES_AT_MID_2024,
    price_tables.normalize_timeline: price_tables_sql.DISJOINT_CUSTOM_RULES,
    price_tables.effective_price_calendar: price_tables_sql.PRICE_CALENDAR,
    price_tables.monthly_rule_buckets: price_tables_sql.RULES_BY_MONTH,
    price_tables.publish_validated_rules: price_tables_sql.VALIDATED_RULES,
    corrections.upsert_payments: corrections_sql.MERGED_PAYMENTS,
    corrections.apply_pricing_edits: corrections_sql.MERGED_RULES,
    corrections.rate_incremental: corrections_sql.FEES_UNDER_EDITED_RULES,
    corrections.rerate_payments: corrections_sql.FEES_CHANGED_BY_EDITS,
    corrections.backdated_rule_corrections: corrections_sql.BACKDATING_CORRECTIONS,
    finance.monthly_invoices: finance_sql.INVOICES,
    finance.month_end_close: finance_sql.CLOSED_MONTHS,
    finance.reconcile_billing: finance_sql.BILLING_RECONCILIATION,
    finance.fee_ledger: finance_sql.FEE_LEDGER,
    finance.revenue_summary: finance_sql.MONTHLY_REVENUE,
    finance.revenue_rollup: finance_sql.REVENUE_CUBE,
    finance.margin_report: finance_sql.MARGINS,
    finance.margin_scenarios: finance_sql.MARGINS_UNDER_SHIFTED_RATES,
    finance.revenue_bridge: finance_sql.REVENUE_BRIDGE_TO_2024,
    finance.time_to_custom_pricing: finance_sql.CUSTOM_PRICING_CONVERSION,
    finance.customer_cohorts: finance_sql.COHORTS,
    finance.custom_discount_backtest: finance_sql.CUSTOM_DISCOUNTS,
    finance.price_outlook: finance_sql.PRICE_CHANGES_EARLY_2025,
    finance.revenue_neutral_rate: finance_sql.REVENUE_NEUTRAL_RATES,
    finance.price_elasticity: finance_sql.PRICE_ELASTICITIES,
    streams.rate_payment_stream: streams_sql.FEES_PER_ROW,
    streams.rate_stream_live_rules: streams_sql.FEES_AS_KNOWN_ON_ARRIVAL,
    streams.ingest_payment_feed: streams_sql.PARSED_MESSAGES,
    streams.rate_feed_upserts: streams_sql.FEES_OF_LATEST_MESSAGES,
    streams.stream_daily_revenue: streams_sql.DAILY_REVENUE,
    streams.stream_unbilled_payments: streams_sql.UNBILLED_PAYMENTS,
    streams.stream_pricing_changes: changes_sql.IDENTIFIED_CHANGE_EVENTS,
    streams.stream_active_pricing: streams_sql.EDITED_PRICES_AT_END_OF_2024,
}
