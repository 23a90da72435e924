"""Historical corrections for amended payments, edited rules and backdated rules."""

from pyspark.sql import DataFrame

from feeline.frames import (
    columns_except,
    extend,
    greatest_per_key,
    semi_join,
    project,
    summarize,
    union_all,
)
from feeline.functions.dates import month_start
from feeline.functions.money import fee, sum_or_zero
from feeline.operators.columns import (
    CUSTOMER_METHOD_KEYS,
    PAYMENT_COLUMNS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.intervals import COARSE_BINS, join_point_in_range
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.rating import rate_rows, with_fees
from feeline.operators.segments import (
    SEGMENT_COLUMNS,
    overlay_segments,
    build_effective_segments,
)
from feeline.sources.scratch import stage_to_parquet

# Deduplication keeps the delivery of each payment that sorts highest by these columns.
_DELIVERY_ORDER = (
    "received_at",
    "total_volume",
    "payment_date",
    *CUSTOMER_METHOD_KEYS,
    "currency",
    "paid_at",
)
# A payment can only have matched a different rule on receipt if its current rule was recorded
# later. Only that small subset is re-rated.
_IS_BACKDATED = "coalesce(recorded_at > received_at, false)"


def latest_deliveries(payments: DataFrame) -> DataFrame:
    """Deduplicate by ``payment_id``, keeping the entire last-received row. Null ids are dropped.

    Ties are broken by content, so the result does not depend on load order or batching.
    """
    payments_with_id = payments.filter("payment_id IS NOT NULL")
    return greatest_per_key(payments_with_id, ["payment_id"], _DELIVERY_ORDER)


def as_baseline_edits(rules: DataFrame) -> DataFrame:
    """Convert rules to upserts with a null ``edit_id``, so any real edit takes precedence."""
    return extend(rules, edit_id="CAST(NULL AS BIGINT)", op="'upsert'")


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the edit with the highest ``edit_id`` for each rule.

    Deletes are kept as tombstones, so a late-arriving older edit cannot restore the rule.
    """
    return greatest_per_key(edits, ["pricing_id"], ["edit_id"])


def drop_deleted_rules(latest: DataFrame) -> DataFrame:
    """Drop tombstones from the output of ``latest_edits`` and add an ``edited`` flag."""
    non_deleted = latest.filter("NOT op <=> 'delete'")
    return extend(non_deleted, edited="edit_id IS NOT NULL").drop("edit_id", "op")


def apply_edits(custom: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge ``edits`` into the custom rules. Only the edits are aggregated, not the rule table."""
    unedited = custom.join(edits.selectExpr("pricing_id"), "pricing_id", "left_anti")
    return union_all([unedited, drop_deleted_rules(latest_edits(edits)).drop("edited")])


def affected_ranges(custom: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each edited rule's customer, method and date range, as stored and after each edit."""
    originals = custom.join(edits.selectExpr("pricing_id"), "pricing_id", "left_semi")
    return union_all([originals, edits]).selectExpr(
        *CUSTOMER_METHOD_KEYS, *RANGE_COLUMNS
    )


def affected_timelines(custom: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the pre-edit rules of every timeline that an edited rule belonged to or moves into.

    The result is staged so its actual size is known and it can be broadcast when edits are few.
    """
    rules = custom.selectExpr(
        "pricing_id", *CUSTOMER_METHOD_KEYS, *RANGE_COLUMNS, *RATE_COLUMNS
    )
    return stage_to_parquet(
        semi_join(
            rules, affected_ranges(custom, edits).selectExpr(*CUSTOMER_METHOD_KEYS)
        )
    )


def fee_differences(
    payments: DataFrame, old_book: PriceBook, new_book: PriceBook
) -> DataFrame:
    """Return payments whose fee differs between any two price books, with both fees.

    Each payment is rated twice in one scan. If only custom rules differ, ``fee_corrections``
    returns the same rows more efficiently.
    """
    old_rated = project(
        rate_rows(payments, old_book), *PAYMENT_COLUMNS, old_fee="total_fee"
    )
    new_rated = rate_rows(old_rated, new_book.expecting(payments))
    return _filter_changed_fees(
        project(new_rated, *PAYMENT_COLUMNS, "old_fee", new_fee="total_fee")
    )


def fee_corrections(
    payments: DataFrame,
    old_custom: DataFrame,
    new_custom: DataFrame,
    default: DataFrame,
) -> DataFrame:
    """Return payments whose fee differs between two sets of custom rules, with both fees.

    The rule sets are compared first to find the few date ranges where they differ. Payments are
    then joined once to those ranges instead of being rated twice.
    """
    layers = {
        side: build_effective_segments(
            rules, CUSTOMER_METHOD_KEYS, RATE_COLUMNS
        ).selectExpr(*CUSTOMER_METHOD_KEYS, *SEGMENT_COLUMNS, *RATE_COLUMNS)
        for side, rules in (("old", old_custom), ("new", new_custom))
    }
    changed_ranges = overlay_segments(layers, CUSTOMER_METHOD_KEYS).filter(
        "NOT old <=> new"
    )
    affected = join_point_in_range(
        payments,
        "payment_date",
        changed_ranges,
        CUSTOMER_METHOD_KEYS,
        COARSE_BINS,
        prefix="_",
    )
    fee_exprs = {
        f"{side}_fee": (
            f"IF(_{side} IS NULL, {fee()}, {fee(f'_{side}.fixed_rate', f'_{side}.variable_rate')})"
        )
        for side in layers
    }
    with_default_rates = PriceBook(RuleSource.default(default)).attach(affected)
    return _filter_changed_fees(
        project(with_default_rates, *PAYMENT_COLUMNS, **fee_exprs)
    )


def _filter_changed_fees(fees: DataFrame) -> DataFrame:
    return extend(fees.filter("old_fee <> new_fee"), fee_delta="new_fee - old_fee")


def payments_with_backdated_rules(rated: DataFrame) -> DataFrame:
    """Return rated payments whose rule was recorded after the payment was received."""
    return rated.filter(_IS_BACKDATED)


def rate_as_of_receipt(rated: DataFrame, book: PriceBook) -> DataFrame:
    """Rate each payment using only the rules recorded by the time it was received.

    ``rated`` is the output of ``rate_rows`` with the ``recorded_at`` term, minus any unneeded rule
    or fee columns. Cache both it and its ``payments_with_backdated_rules`` subset, which is read
    several times.
    """
    rematched = book.attach_as_known(
        payments_with_backdated_rules(rated), "payment_date", "received_at"
    )
    unaffected = rated.filter(f"NOT {_IS_BACKDATED}").drop("recorded_at")
    return unaffected.union(
        with_fees(rematched).selectExpr(*columns_except(unaffected, []))
    )


def backdating_corrections(payments: DataFrame, book: PriceBook) -> DataFrame:
    """Sum fee corrections from rules recorded after payment receipt, per customer and month."""
    rated = rate_rows(payments, book, terms=["recorded_at"])
    affected = stage_to_parquet(
        rated.filter(_IS_BACKDATED).selectExpr(
            *CUSTOMER_METHOD_KEYS,
            "payment_date",
            "received_at",
            "total_volume",
            "total_fee",
        )
    )
    as_of_receipt = book.attach_as_known(affected, "payment_date", "received_at")
    return summarize(
        extend(as_of_receipt, correction=f"total_fee - {fee()}").filter(
            "correction <> 0"
        ),
        ["customer_id", f"{month_start('payment_date')} AS month"],
        n_payments="count(*)",
        undercharged=sum_or_zero("greatest(correction, 0)"),
        overcharged=sum_or_zero("greatest(-correction, 0)"),
    )
