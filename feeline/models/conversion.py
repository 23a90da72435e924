"""Checkout conversion model: how the effective price affects the probability of payment."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from feeline.frames import extend, project, summarize
from feeline.functions.money import zero_if_null
from feeline.models.logistic import LogisticModel
from feeline.operators.change_effects import settled_checkouts
from feeline.operators.columns import METHOD_KEYS, RATE_COLUMNS
from feeline.operators.price_book import PriceBook
from feeline.operators.sizes import broadcast_if_small
from feeline.sources.scratch import stage_to_parquet
from feeline.sources.tables import Table

# Smoothing strength: at this many checkouts, a method's own conversion rate gets half the weight.
_PRIOR_CHECKOUTS = 20
# Rates above this multiple of the method's median are treated as data entry errors.
_MAX_RATE_MULTIPLE = 3
_PENALTY = 0.001


def _rate_premium(rate: str) -> str:
    """Build an expression for the rate minus the method's median, or 0 if missing or implausible."""
    is_plausible = f"{rate} > 0 AND {rate} <= {_MAX_RATE_MULTIPLE} * usual_{rate}"
    return f"IF({is_plausible}, double({rate} - usual_{rate}), 0D)"


def _log_odds(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"


_FEATURES = {
    "method_appeal": "coalesce(appeal, 0D)",
    "fixed_premium": _rate_premium("fixed_rate"),
    "variable_premium": _rate_premium("variable_rate"),
    "log_amount": "ln(amount)",
}


def price_checkouts(checkouts: DataFrame, price_book: PriceBook) -> DataFrame:
    """Return settled checkouts that have a positive amount, with their rates and a ``paid`` flag."""
    valid_checkouts = settled_checkouts(checkouts).filter("amount > 0")
    return project(
        price_book.expecting(checkouts).attach(valid_checkouts, "checkout_date"),
        "checkout_id",
        *METHOD_KEYS,
        "checkout_date",
        "amount",
        **{rate: zero_if_null(rate) for rate in RATE_COLUMNS},
        paid="outcome = 'paid'",
    )


@dataclass(frozen=True)
class ConversionModel:
    """Per-method baselines and a logistic regression on each checkout's deviation from them.

    The baselines are a lookup table, so the feature count does not grow with the number of methods.
    """

    methods: DataFrame
    regression: LogisticModel

    @classmethod
    def fit(cls, priced_checkouts: DataFrame) -> Self:
        training = stage_to_parquet(
            priced_checkouts.selectExpr(*METHOD_KEYS, "amount", *RATE_COLUMNS, "paid")
        )
        overall_conversion = f"{training.selectExpr('(count_if(paid) + 1) / (count(*) + 2)').first()[0]!r}D"
        prior = _PRIOR_CHECKOUTS
        smoothed_conversion = f"((count_if(paid) + {prior} * {overall_conversion}) / (count(*) + {prior}))"
        # An exact median is cheap here: it stores one count per distinct value, and rates have low cardinality.
        median_rates = {
            f"usual_{rate}": f"median(IF({rate} > 0, {rate}, NULL))"
            for rate in RATE_COLUMNS
        }
        log_odds_ratio = (
            f"{_log_odds(smoothed_conversion)} - {_log_odds(overall_conversion)}"
        )
        baselines = stage_to_parquet(
            summarize(training, METHOD_KEYS, appeal=log_odds_ratio, **median_rates)
        )
        examples = _with_features(training, baselines)
        return cls(
            baselines, LogisticModel.fit(examples, "paid", list(_FEATURES), _PENALTY)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        baselines = Table(spark, f"{path}/methods").read()
        return cls(baselines, LogisticModel.load(spark, f"{path}/regression"))

    def save(self, spark: SparkSession, path: str) -> None:
        Table(spark, f"{path}/methods").replace(self.methods)
        self.regression.save(spark, f"{path}/regression")

    def score(self, priced_checkouts: DataFrame) -> DataFrame:
        """Add the predicted probability ``p_paid``. Methods unseen in training are treated as average."""
        features = _with_features(priced_checkouts, self.methods)
        return project(
            features, *priced_checkouts.columns, p_paid=self.regression.probability
        )


def _with_features(priced_checkouts: DataFrame, baselines: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(
        baselines.withColumnRenamed("payment_method_id", "_method")
    )
    joined = priced_checkouts.join(
        lookup, expr("payment_method_id <=> _method"), "left"
    )
    return extend(joined, **_FEATURES)
