"""Jobs that fit and apply statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feeline.functions.dates import date_literal
from feeline.models import anomalies, causal, churn
from feeline.models.conversion import ConversionModel, price_checkouts
from feeline.models.segments import segment_customers
from feeline.operators.changes import dated_changes
from feeline.operators.columns import RATE_COLUMNS
from feeline.plans.inputs import read_book, read_changes, read_costed_payments
from feeline.sources.schemas import (
    CHECKOUTS,
    CUSTOM_PRICING,
    CUSTOMER_CONTRACTS,
    PAYMENTS,
)
from feeline.sources.tables import resolve_output_folder


def churn_risk_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Train a model on the previous year, save it, and score each customer's one-year churn risk."""
    changes, contracts, payments = read_changes(
        spark, input_dir, CUSTOMER_CONTRACTS, PAYMENTS
    )
    model = churn.fit(churn.build_churn_dataset(year - 1, contracts, changes, payments))
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/churn_risk_model")
    return churn.score(
        churn.build_churn_dataset(year, contracts, changes, payments), model
    )


def conversion_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Train a conversion model on earlier checkouts, save it, and score those from ``score_from`` on."""
    book, checkouts = read_book(spark, input_dir, CHECKOUTS)
    priced_checkouts = price_checkouts(checkouts, book)
    model = ConversionModel.fit(
        priced_checkouts.filter(f"checkout_date < {date_literal(score_from)}")
    )
    model.save(spark, f"{resolve_output_folder(spark, output_dir)}/conversion_model")
    predictions = model.score(
        priced_checkouts.filter(f"checkout_date >= {date_literal(score_from)}")
    )
    return predictions.selectExpr("checkout_id", *RATE_COLUMNS, "paid", "p_paid")


def pricing_behaviour_segments(
    spark: SparkSession, input_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster customers by the frequency, magnitude and direction of their price changes."""
    [changes] = read_changes(spark, input_dir)
    return segment_customers(changes, clusters)


def price_change_causal_effect(
    spark: SparkSession, input_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Estimate the effect of price increases on volume and conversion.

    Customers whose price did not change form the control group.
    """
    book, *inputs = read_book(spark, input_dir, PAYMENTS, CHECKOUTS, CUSTOMER_CONTRACTS)
    return causal.estimate_treatment_effects(
        causal.build_episodes(*inputs, book), confidence
    )


def post_change_anomalies(
    spark: SparkSession, input_dir: str, days: int = 30, threshold: float = 4.0
) -> DataFrame:
    """Compute anomaly scores for fraud, refunds, volume and margin after each price change."""
    costed, custom_rules, checkouts = read_costed_payments(
        spark, input_dir, CUSTOM_PRICING, CHECKOUTS
    )
    return anomalies.score_changes(
        dated_changes(custom_rules), costed, checkouts, days, threshold
    )
