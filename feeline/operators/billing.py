"""Invoices, the fee ledger and reconciliation with an external billing system."""

from decimal import Decimal

from pyspark.sql import DataFrame

from feeline.frames import (
    ROWS_THROUGH_CURRENT,
    all_not_null,
    extend,
    over,
    project,
    summarize,
    union_all,
)
from feeline.functions.dates import month_start
from feeline.functions.money import (
    FEE_TOTAL,
    clamp_fee,
    convert_to_millionths,
    decimal_literal,
    millionths_to_cents,
    sum_or_zero,
)
from feeline.operators.columns import PAYMENT_COLUMNS
from feeline.operators.corrections import latest_deliveries
from feeline.operators.skew import (
    preaggregate_hot_keys,
    hot_key_filter,
    split_possible_duplicates,
)
from feeline.sources.tables import Partitioning


def deduplicate_payments(
    payments: DataFrame, partitioning: Partitioning | None = None
) -> DataFrame:
    """Return the latest record for each ``payment_id``, keeping all rows with a null id.

    Only possible duplicates are shuffled. If ``payments`` is clustered by ``partitioning``, the
    result preserves that clustering.
    """
    unique, possible_duplicates = split_possible_duplicates(payments, "payment_id")
    latest = latest_deliveries(possible_duplicates)
    return unique.unionByName(partitioning.cluster(latest) if partitioning else latest)


def invoice_lines(rated_payments: DataFrame) -> DataFrame:
    """Build one line per payment, with its charge, ``status`` and the ``reason`` if it is not billed.

    ``rated_payments`` must include each payment's fee bounds and ``fx_rate``.

    The status is 'set_aside' if the payment cannot be assigned to an invoice, 'held' if it can be
    assigned but its charge cannot be determined, and 'billed' otherwise.
    """
    exclusion_reason = """
        CASE WHEN payment_id IS NULL THEN 'no_payment_id'
             WHEN customer_id IS NULL THEN 'no_customer'
             WHEN payment_date IS NULL THEN 'no_date'
             WHEN currency IS NULL THEN 'no_currency' END
    """
    hold_reason = """
        CASE WHEN priority_id IS NULL THEN 'no_rule'
             WHEN total_volume IS NULL THEN 'no_volume'
             WHEN fx_rate IS NULL THEN 'no_fx_rate' END
    """
    return project(
        rated_payments,
        *PAYMENT_COLUMNS,
        "currency",
        "priority_name",
        "pricing_id",
        "fx_rate",
        "total_fee",
        charged_fee=clamp_fee("total_fee"),
        month=month_start("payment_date"),
        status=f"""
            CASE WHEN {exclusion_reason} IS NOT NULL THEN 'set_aside'
                 WHEN {hold_reason} IS NOT NULL THEN 'held'
                 ELSE 'billed' END
        """,
        reason=f"coalesce({exclusion_reason}, {hold_reason})",
    )


def build_invoices(invoice_lines: DataFrame) -> DataFrame:
    """Build one invoice per customer, month and currency. Only the total is rounded, not each line."""
    billed_amount = f"IF(status = 'billed', {convert_to_millionths('charged_fee', 'fx_rate')}, NULL)"
    return summarize(
        invoice_lines.filter("status <> 'set_aside'"),
        ["customer_id", "month", "currency"],
        n_billed="count_if(status = 'billed')",
        n_held="count_if(status = 'held')",
        amount_due=millionths_to_cents(sum_or_zero(billed_amount), "DECIMAL(38,2)"),
    )


def build_ledger(
    rated_payments: DataFrame, stored: bool = False, traffic: DataFrame | None = None
) -> DataFrame:
    """Aggregate charges and credits per customer and day, with month-to-date and running balances.

    Balances are computed over daily totals, so window partitions stay small for any customer.

    Set ``stored`` if ``rated_payments`` is materialized, which makes it cheap to detect hot customer
    keys and pre-aggregate them by day. One shuffle by customer then serves both the daily totals
    and the balances. Detection is skipped if ``traffic``, which covers the same customers, has no
    hot keys.
    """

    def aggregate_daily(entries: DataFrame) -> DataFrame:
        return summarize(
            entries,
            ["customer_id", "payment_date"],
            n_payments=sum_or_zero("n_payments", "BIGINT"),
            charges=sum_or_zero("charges"),
            credits=sum_or_zero("credits"),
        )

    entries = project(
        rated_payments.filter(
            all_not_null("customer_id", "payment_date", "total_volume")
        ),
        "customer_id",
        "payment_date",
        n_payments="1L",
        charges="greatest(total_fee, 0)",
        credits="greatest(-total_fee, 0)",
    )
    if stored:
        if traffic is None or hot_key_filter(traffic, ["customer_id"]):
            entries = preaggregate_hot_keys(entries, ["customer_id"], aggregate_daily)
        entries = entries.repartition("customer_id")
    daily_totals = aggregate_daily(entries)

    def running_balance(*keys: str) -> str:
        return (
            f"sum(charges - credits) {over(keys, 'payment_date', ROWS_THROUGH_CURRENT)}"
        )

    return extend(
        extend(daily_totals, balance=running_balance("customer_id")),
        month_to_date=running_balance("customer_id", month_start("payment_date")),
        balance="balance",
    )


def closing_totals(
    payments: DataFrame, ledger: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Reconcile the fees posted to ``ledger`` with the fees on ``invoice_lines``, by month.

    Posted fees with no invoice line come from payment records superseded by a later version.
    """
    classified_lines = project(
        invoice_lines.filter(all_not_null("customer_id", "payment_date", "total_fee")),
        "payment_date",
        "total_fee",
        "charged_fee",
        fate="""
            CASE WHEN payment_id IS NULL THEN 'unidentified'
                 WHEN status = 'billed' THEN 'invoiced'
                 ELSE 'withheld' END
        """,
    )
    entries = [
        project(payments, "payment_date", is_payment="true"),
        project(ledger, "payment_date", net="charges - credits"),
        classified_lines,
    ]

    def sum_for_category(category: str, amount: str = "total_fee") -> str:
        return sum_or_zero(f"IF(fate = '{category}', {amount}, NULL)")

    return summarize(
        union_all(entries),
        [f"{month_start('payment_date')} AS month"],
        n_payments="count(is_payment)",
        ledger_fee=sum_or_zero("net"),
        unidentified_fee=sum_for_category("unidentified"),
        superseded_fee=f"{sum_or_zero('net')} - {sum_or_zero('total_fee')}",
        withheld_fee=sum_for_category("withheld"),
        bounds_effect=sum_for_category("invoiced", "charged_fee - total_fee"),
        n_invoiced="count_if(fate = 'invoiced')",
        invoiced_fee=sum_for_category("invoiced", "charged_fee"),
    )


def reconcile(
    rated_payments: DataFrame,
    billing_lines: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compare each payment's latest computed fee with the sum of its deduplicated billing lines."""
    computed_fees = summarize(
        rated_payments.filter("payment_id IS NOT NULL"),
        ["payment_id"],
        latest="max(struct(received_at, total_fee))",
    )
    valid_lines = billing_lines.filter("payment_id IS NOT NULL").selectExpr(
        "line_id", "payment_id", "billed_fee"
    )
    billed_fees = summarize(
        valid_lines.distinct(),
        ["payment_id"],
        n_lines="count(*)",
        billed_fee="sum(billed_fee)",
    )
    difference = "billed_fee - latest.total_fee"
    return project(
        computed_fees.join(billed_fees, "payment_id", "full"),
        "payment_id",
        "latest.total_fee",
        "billed_fee",
        difference=f"CAST({difference} AS {FEE_TOTAL})",
        status=f"""
            CASE WHEN latest IS NULL THEN 'orphan'
                 WHEN n_lines IS NULL THEN 'unbilled'
                 WHEN abs({difference}) <= {decimal_literal(tolerance)} THEN 'match'
                 ELSE 'mismatch' END
        """,
    )
