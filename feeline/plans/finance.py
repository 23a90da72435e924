"""Jobs for billing, revenue reporting and customer lifecycle."""

from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from feeline.frames import extend
from feeline.operators import backtests, billing, lifecycle, revenue, terms
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    FEE_COLUMNS,
    CUSTOMER_METHOD_KEYS,
)
from feeline.operators.rating import rate_rows, with_fees
from feeline.operators.skew import shared_traffic
from feeline.plans.inputs import read_book, read_costed_payments, read_rated_payments
from feeline.sources.inputs import read_inputs
from feeline.sources.layouts import BY_MONTH, BY_PAYMENT_MONTH
from feeline.sources.schemas import (
    BILLED_FEES,
    CUSTOM_PRICING,
    CUSTOMER_CONTRACTS,
    DEFAULT_PRICING,
    FX_RATES,
    METHOD_COSTS,
    PAYMENTS,
)
from feeline.sources.tables import resolve_output_folder, publish_table

_QUARTER_POINT_SHIFTS = tuple(
    product(map(Decimal, ("-0.0025", "0", "0.0025")), repeat=2)
)


def monthly_invoices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one invoice per customer, month and currency from deduplicated payments.

    Also writes the invoice lines and an exceptions table of held or excluded lines with their
    reasons. A rerun overwrites all three tables, so nothing is billed twice.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    book, payments, fx_rates = read_book(spark, input_dir, PAYMENTS, FX_RATES)
    rated = rate_rows(
        billing.deduplicate_payments(payments),
        book.expecting(payments),
        terms=FEE_BOUND_COLUMNS,
    )
    rated_with_fx = terms.with_fx_rate(rated, fx_rates, payments)
    invoice_lines = publish_table(
        billing.invoice_lines(rated_with_fx), output_folder, "invoice_lines", BY_MONTH
    )
    publish_table(
        invoice_lines.filter("status <> 'billed'"), output_folder, "invoice_exceptions"
    )
    return publish_table(
        billing.build_invoices(invoice_lines),
        output_folder,
        "monthly_invoices",
        BY_MONTH,
    )


def month_end_close(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile ledger fees with invoiced fees by month, accounting for every difference.

    The ledger posts every payment delivery at its base fee. Invoices deduplicate by payment ID,
    apply minimum and maximum fees, and withhold unbillable payments. The rated payments, ledger
    and invoice lines are written partitioned by month, and totals are computed from those tables.
    """
    output_folder = f"{resolve_output_folder(spark, output_dir)}/month_end_close"
    book, payments, fx_rates = read_book(spark, input_dir, PAYMENTS, FX_RATES)
    with shared_traffic(
        payments, [*CUSTOMER_METHOD_KEYS, "payment_date", "currency"]
    ) as traffic:
        priced = rate_rows(payments, book.expecting(traffic), terms=FEE_BOUND_COLUMNS)
        priced_with_fx = terms.with_fx_rate(priced, fx_rates, traffic)
        # Fees depend only on columns in the same row, so compute them after repartitioning by
        # month to reduce the shuffle size.
        charged = terms.with_charged_fee(
            with_fees(BY_PAYMENT_MONTH.cluster(priced_with_fx.drop(*FEE_COLUMNS)))
        )
        rated = extend(charged, quoted_on="quoted_on", fx_rate="fx_rate")
        rated = publish_table(
            rated, output_folder, "payments", BY_PAYMENT_MONTH, clustered=True
        )
        ledger = billing.build_ledger(rated, stored=True, traffic=traffic)
    ledger = publish_table(ledger, output_folder, "fee_ledger", BY_PAYMENT_MONTH)
    invoice_lines = billing.invoice_lines(
        billing.deduplicate_payments(rated, BY_PAYMENT_MONTH)
    )
    invoice_lines = publish_table(
        invoice_lines, output_folder, "invoice_lines", BY_MONTH, clustered=True
    )
    return billing.closing_totals(rated, ledger, invoice_lines)


def reconcile_billing(
    spark: SparkSession, input_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Classify each payment as match, mismatch, unbilled or orphan against the billing system."""
    rated, billed_fees = read_rated_payments(spark, input_dir, BILLED_FEES)
    return billing.reconcile(rated, billed_fees, tolerance)


def fee_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a daily fee ledger per customer, with month-to-date and running balances."""
    [rated] = read_rated_payments(spark, input_dir)
    return publish_table(
        billing.build_ledger(rated), output_dir, "fee_ledger", BY_PAYMENT_MONTH
    )


def revenue_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly fees per customer and method, split into fixed and variable components."""
    [rated] = read_rated_payments(spark, input_dir)
    return revenue.aggregate_monthly_revenue(rated)


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report revenue and take rate by month, method and pricing source, with all subtotals."""
    [rated] = read_rated_payments(spark, input_dir)
    return revenue.build_revenue_cube(rated)


def margin_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare fees with processing costs per customer and month, and count loss-making payments."""
    [costed] = read_costed_payments(spark, input_dir)
    return revenue.compute_margins(costed)


def margin_scenarios(
    spark: SparkSession,
    input_dir: str,
    scenarios: backtests.Scenarios = _QUARTER_POINT_SHIFTS,
) -> DataFrame:
    """Backtest pricing scenarios, reporting the margin and loss-making customer count for each.

    A scenario shifts all custom and default variable rates; minimum and maximum fees still apply.
    On the command line, pass the pairs as --scenarios=0.001:0,-0.001:0.002.
    """
    book, payments, costs = read_book(spark, input_dir, PAYMENTS, METHOD_COSTS)
    costed = terms.with_cost(
        rate_rows(payments, book, terms=FEE_BOUND_COLUMNS), costs, payments
    )
    return backtests.simulate_margins(costed, scenarios)


def revenue_bridge(spark: SparkSession, input_dir: str, year: int = 2024) -> DataFrame:
    """Decompose each method's yearly fee growth into volume, price and new/lost customer effects."""
    [rated] = read_rated_payments(spark, input_dir)
    return revenue.build_revenue_bridge(rated, year)


def approx_fee_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the fee per method and month."""
    [rated] = read_rated_payments(spark, input_dir)
    return revenue.estimate_fee_quantiles(rated)


def approx_active_customers(
    spark: SparkSession, input_dir: str, days: int = 30
) -> DataFrame:
    """Estimate daily rolling counts of active customers on custom, default or no pricing."""
    [rated] = read_rated_payments(spark, input_dir)
    return lifecycle.estimate_active_customers(rated, days)


def time_to_custom_pricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each new customer's time to custom pricing and the fees paid until then."""
    rated, contracts = read_rated_payments(spark, input_dir, CUSTOMER_CONTRACTS)
    return lifecycle.summarize_custom_pricing_conversion(rated, contracts)


def customer_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report retention, custom pricing adoption and fees for each monthly signup cohort."""
    rated, contracts = read_rated_payments(spark, input_dir, CUSTOMER_CONTRACTS)
    return lifecycle.aggregate_cohorts(rated, contracts)


def custom_discount_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each customer's savings or overpayment relative to default pricing."""
    inputs = read_inputs(spark, input_dir, PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
    return backtests.compute_discounts(*inputs)


def price_outlook(
    spark: SparkSession,
    input_dir: str,
    as_of: date = date(2024, 12, 31),
    days: int = 90,
) -> DataFrame:
    """List upcoming price changes from new or expiring rules, with effective date and fee impact."""
    inputs = read_inputs(spark, input_dir, PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
    return backtests.upcoming_price_changes(*inputs, as_of, days)


def revenue_neutral_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the flat variable rate per method that would have matched historical revenue."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return backtests.revenue_neutral_rates(payments, book)


def price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the elasticity of monthly customer volume to the variable rate, per method."""
    book, payments = read_book(spark, input_dir, PAYMENTS)
    return backtests.estimate_elasticities(payments, book)
