"""Data quality checks on payments and their rule matches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feeline.frames import (
    ROWS_BEFORE_CURRENT,
    extend,
    over,
    project,
    struct_of,
    summarize,
    union_all,
)
from feeline.functions.dates import RULE_END
from feeline.functions.money import FEE_TOTAL, fee, zero_if_null, sum_or_zero
from feeline.operators.columns import (
    FEE_COLUMNS,
    CUSTOMER_METHOD_KEYS,
    PAYMENT_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.intervals import with_period_totals
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.rating import (
    BEST_RULE,
    DAILY_FEE,
    aggregate_daily_volumes,
    with_fees,
)
from feeline.operators.segments import (
    build_applicable_rule_filter,
    build_coverage_segments,
    get_rule_ranges,
)
from feeline.operators.skew import with_group_totals
from feeline.sources.scratch import stage_to_parquet

# It is normal for one custom rule and one default rule to be active at the same time.
_MAX_EXPECTED_MATCHES = 2
_IS_UNPRICED = "coalesce(total_matches, 0) = 0"
_IS_OVERMATCHED = f"total_matches > {_MAX_EXPECTED_MATCHES}"
_HAS_NEGATIVE_FEE = " OR ".join(f"{name} < 0" for name in FEE_COLUMNS)


def find_match_anomalies(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Return rows whose ``payment_id`` matches no rule or too many, counted across all its rows.

    This single pass over the payments feeds both ``filter_unpriced`` and ``filter_overmatched``.
    The counts are null for rows with a null id, which are never assigned a rule.
    """
    return _aggregate_matches_by_id(payments, book, book.count_matches).filter(
        f"{_IS_UNPRICED} OR {_IS_OVERMATCHED}"
    )


def rate_with_match_counts(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Return every row with the fees of ``rate_by_id`` and the counts of ``find_match_anomalies``.

    This needs no more scans or shuffles of the payments than either function alone. Only unpriced
    rows keep their customer, method and date, so the output is barely larger than the fees alone.
    """
    aggregated = _aggregate_matches_by_id(
        payments, book, book.attach_and_count, best=BEST_RULE
    )
    unpriced_details = {
        name: f"IF({_IS_UNPRICED}, {name}, NULL)"
        for name in (*CUSTOMER_METHOD_KEYS, "payment_date")
    }
    rates = {name: f"best.{name}" for name in RATE_COLUMNS}
    return with_fees(extend(aggregated, **unpriced_details, **rates)).drop(
        "best", *RATE_COLUMNS
    )


def filter_anomalous_payments(rated: DataFrame) -> DataFrame:
    """Filter ``rate_with_match_counts`` output to unpriced, overmatched or negative-fee rows."""
    return rated.filter(f"{_IS_UNPRICED} OR {_IS_OVERMATCHED} OR {_HAS_NEGATIVE_FEE}")


def _aggregate_matches_by_id(
    payments: DataFrame,
    book: PriceBook,
    match_fn: Callable[[DataFrame], DataFrame],
    **extra_aggs: str,
) -> DataFrame:
    """Sum the match counts from ``match_fn`` and compute ``extra_aggs`` per ``payment_id``."""
    count_columns = [f"{source.name}_cnt" for source in book.sources]
    sum_aggs = {f"pooled_{name}": f"sum({name})" for name in count_columns}
    with_totals = with_group_totals(
        payments.selectExpr(*PAYMENT_COLUMNS),
        "payment_id",
        sum_aggs | extra_aggs,
        match_fn,
    )
    with_counts = project(
        with_totals,
        *PAYMENT_COLUMNS,
        *extra_aggs,
        **dict(zip(count_columns, sum_aggs, strict=True)),
    )
    return extend(with_counts, total_matches=" + ".join(count_columns))


def filter_unpriced(anomalies: DataFrame) -> DataFrame:
    """Return payments that would incur no fee because they match no rule."""
    return anomalies.filter(_IS_UNPRICED).selectExpr(*PAYMENT_COLUMNS)


def filter_overmatched(anomalies: DataFrame) -> DataFrame:
    """Return payments with more than two candidate rules before ranking."""
    return anomalies.filter(_IS_OVERMATCHED).drop(
        *CUSTOMER_METHOD_KEYS, "payment_date", "total_volume", *FEE_COLUMNS
    )


def filter_negative_fees(rated: DataFrame) -> DataFrame:
    """Return rated payments where any of the three fees is negative."""
    return rated.filter(_HAS_NEGATIVE_FEE)


def find_duplicate_ids(payments: DataFrame) -> DataFrame:
    """Return duplicate ids with row and version counts, flagging possible rule conflicts."""
    with_id = payments.filter("payment_id IS NOT NULL").selectExpr(*PAYMENT_COLUMNS)
    with_counts = with_group_totals(with_id, "payment_id", {"n_rows": "count(*)"})
    versions = with_counts.filter("n_rows > 1").distinct()
    lookup_key = struct_of(*CUSTOMER_METHOD_KEYS, "payment_date")
    return summarize(
        versions,
        ["payment_id", "n_rows"],
        n_versions="count(*)",
        rule_conflict=f"min({lookup_key}) <> max({lookup_key})",
    )


def find_ambiguous_matches(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Return rows that match several rules of one source, with the fee range across tied rules.

    ``n_finalists`` counts the rules in the selected source that share the selected rule's start.
    """
    count_columns = [f"{source.name}_cnt" for source in book.sources]
    ambiguous = book.count_matches(payments.selectExpr(*PAYMENT_COLUMNS)).filter(
        " OR ".join(f"{name} > 1" for name in count_columns)
    )
    resolved = stage_to_parquet(book.expecting(payments).attach(ambiguous, terms=()))

    def compute_fee_range(source: RuleSource) -> DataFrame:
        matched = resolved.filter(f"priority_name = '{source.label}'")
        fee_bounds = f"array({fee('offer.fixed', 'offer.low')}, {fee('offer.fixed', 'offer.high')})"
        fees = f"flatten(transform(offers, offer -> {fee_bounds}))"
        return project(
            matched.join(
                _summarize_tied_rules(matched, source), [*source.keys, "payment_date"]
            ),
            "payment_id",
            "total_volume",
            *count_columns,
            "n_finalists",
            low_fee=f"array_min({fees})",
            high_fee=f"array_max({fees})",
        )

    return union_all(map(compute_fee_range, book.sources))


def _summarize_tied_rules(matched: DataFrame, source: RuleSource) -> DataFrame:
    """Count tied rules per key and payment date, and collect the rates that bound their fees.

    A fee is linear in both rates, so ``offers`` only needs the minimum and maximum variable rate
    per fixed rate. An entry is pruned if its variable rate range is covered both by entries with
    lower fixed rates and by entries with higher ones. For independent rates, about log(n) of the
    n entries remain.
    """
    group_keys = [*source.keys, "payment_date"]
    ranges = get_rule_ranges(source.rules, source.keys, "starts_at", *RATE_COLUMNS)
    tied_rules = (
        matched.selectExpr(*group_keys, "starts_at")
        .distinct()
        .join(ranges, [*source.keys, "starts_at"])
    )
    rate_ranges = summarize(
        tied_rules.filter("payment_date < valid_to"),
        [*group_keys, f"{zero_if_null('fixed_rate')} AS fixed"],
        n="count(*)",
        low=f"min({zero_if_null('variable_rate')})",
        high=f"max({zero_if_null('variable_rate')})",
    )
    windows = (
        over(group_keys, order, ROWS_BEFORE_CURRENT)
        for order in ("fixed", "fixed DESC")
    )
    is_redundant = " AND ".join(
        f"min(low) {window} <= low AND max(high) {window} >= high" for window in windows
    )
    pruned = extend(
        rate_ranges, offer=f"IF({is_redundant}, NULL, struct(fixed, low, high))"
    )
    return summarize(
        pruned, group_keys, n_finalists="sum(n)", offers="collect_list(offer)"
    )


def find_coverage_gaps(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Return the date ranges within a timeline that no rule covers, with their payment counts."""

    def find_source_gaps(source: RuleSource) -> DataFrame:
        gaps = (
            build_coverage_segments(source.rules, source.keys)
            .filter("n_rules = 0")
            .drop("n_rules")
        )
        gap_payments = project(
            source.join(payments, "payment_date", gaps, "inner"),
            **{name: f"{source.prefix}{name}" for name in gaps.columns},
            hit="true",
        )
        return project(
            summarize(
                union_all([gaps, gap_payments]), gaps.columns, n_payments="count(hit)"
            ),
            f"'{source.name}' AS src",
            *source.keys,
            gap_start="valid_from",
            gap_end="valid_to",
            n_days="datediff(valid_to, valid_from)",
            n_payments="n_payments",
        )

    return union_all(map(find_source_gaps, book.sources))


def summarize_rule_usage(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Return each rule's usage status and the number of payments it matched and priced."""
    daily_volumes = stage_to_parquet(aggregate_daily_volumes(payments))

    def count_rule_matches(source: RuleSource) -> DataFrame:
        daily_counts = project(
            daily_volumes, *source.keys, day="payment_date", n="n_payments"
        )
        with_counts = with_period_totals(
            source.rules,
            daily_counts,
            source.keys,
            {"matched": ("starts_at", RULE_END)},
        )
        is_valid = f"coalesce({build_applicable_rule_filter(source.keys)}, false)"
        return project(
            with_counts,
            "pricing_id",
            src=f"'{source.name}'",
            priority_name=f"'{source.label}'",
            valid=is_valid,
            n_matched=f"IF({is_valid}, n_matched, 0)",
        )

    rule_keys = ["priority_name", "pricing_id"]
    priced_totals = summarize(
        book.attach(daily_volumes),
        rule_keys,
        n_won="sum(n_payments)",
        won_fee=sum_or_zero(DAILY_FEE),
    )
    return project(
        union_all(map(count_rule_matches, book.sources)).join(
            priced_totals, rule_keys, "left"
        ),
        "src",
        "pricing_id",
        "n_matched",
        n_won="coalesce(n_won, 0)",
        won_fee=f"CAST(coalesce(won_fee, 0) AS {FEE_TOTAL})",
        status="""
            CASE WHEN NOT valid THEN 'invalid'
                 WHEN n_matched = 0 THEN 'unused'
                 WHEN n_won IS NULL THEN 'shadowed'
                 ELSE 'used' END
        """,
    )
