"""One-year customer churn prediction from price changes and payment activity."""

from datetime import date

from pyspark.sql import DataFrame

from feeline.frames import project, summarize
from feeline.functions.dates import date_literal
from feeline.models.logistic import LogisticModel
from feeline.operators.columns import CUSTOMER_METHOD_KEYS

_FEATURES = {
    "recent_changes": "log1p(coalesce(n_changes, 0))",
    "changes_per_method": "log1p(coalesce(n_changes / n_methods, 0))",
    "lifetime_changes": "log1p(coalesce(n_changes_ever, 0))",
    "tenure": "ln(days_under_contract)",
    "idleness": "log1p(least(days_idle, days_under_contract, 365))",
    "last_quarter_share": "(coalesce(n_last_quarter, 0) + 1) / (coalesce(n_payments, 0) + 4)",
}
# The features are correlated and churn is rare, so regularization is fairly strong.
_PENALTY = 0.01


def build_churn_dataset(
    year: int, contracts: DataFrame, changes: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build features and labels for customers under contract at the start of ``year``.

    ``churned`` flags those who left during ``year``. Features use only data from before ``year``.
    """
    cutoff = date_literal(date(year, 1, 1))
    prior_year_start = date_literal(date(year - 1, 1, 1))
    eligible = project(
        contracts.filter(
            f"contract_start < {cutoff} AND coalesce(closed_on >= {cutoff}, true)"
        ),
        "customer_id",
        churned=f"year(closed_on) <=> {year}",
        days_under_contract=f"datediff({cutoff}, contract_start)",
    )
    change_counts = summarize(
        changes.filter(f"pricing_updated_at < {cutoff}"),
        CUSTOMER_METHOD_KEYS,
        recent=f"count_if(pricing_updated_at >= {prior_year_start})",
        ever="count(*)",
    )
    pricing = summarize(
        change_counts,
        ["customer_id"],
        n_changes="sum(recent)",
        n_changes_ever="sum(ever)",
        n_methods="count(*)",
    )
    activity = summarize(
        payments.filter(
            f"payment_date >= {prior_year_start} AND payment_date < {cutoff}"
        ),
        ["customer_id"],
        n_payments="count(*)",
        n_last_quarter="count_if(quarter(payment_date) = 4)",
        days_idle=f"datediff({cutoff}, max(payment_date))",
    )
    enriched = eligible.join(pricing, "customer_id", "left").join(
        activity, "customer_id", "left"
    )
    return project(
        enriched,
        "customer_id",
        "coalesce(n_changes, 0) AS n_changes",
        "churned",
        **_FEATURES,
    )


def fit(customers: DataFrame) -> LogisticModel:
    """Fit the churn model on the output of ``build_churn_dataset`` for a completed year."""
    return LogisticModel.fit(customers, "churned", list(_FEATURES), _PENALTY)


def score(customers: DataFrame, model: LogisticModel) -> DataFrame:
    """Predict each customer's ``risk``, the probability of churning within the year."""
    return project(
        customers, "customer_id", "n_changes", "churned", risk=model.probability
    )
