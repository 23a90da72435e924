"""Logistic regression: fitted by MLlib, stored as a table, and scored as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from feeline.frames import project
from feeline.sources.scratch import stage_to_parquet
from feeline.sources.tables import Table

_INTERCEPT = "(intercept)"
# Weight of the synthetic example added per class, so that empty or single-class data can be fitted.
_PRIOR_WEIGHT = 0.001
# Clamping log-odds to this limit keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, features: Sequence[str], penalty: float
    ) -> Self:
        """Fit a model for the boolean ``label`` column, with an L2 ``penalty`` on standardized features."""
        examples = project(df, *features, label=f"double({label})", weight="1D")
        priors = project(
            df.sparkSession.range(2, numPartitions=1),
            **dict.fromkeys(features, "0D"),
            label="double(id)",
            weight=f"{_PRIOR_WEIGHT}D",
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-5)
        model = estimator.fit(
            assembler.transform(stage_to_parquet(examples.union(priors)))
        )
        weights = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(model.intercept, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        weights = {
            row.feature: row.weight for row in Table(spark, path).read().collect()
        }
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of (``feature``, ``weight``) rows."""
        terms = {_INTERCEPT: self.intercept, **self.weights}
        pairs = ", ".join(f"'{name}', {weight!r}D" for name, weight in terms.items())
        coefficients = spark.sql(
            f"SELECT stack({len(terms)}, {pairs}) AS (feature, weight)"
        )
        Table(spark, path).replace(coefficients)

    @property
    def probability(self) -> str:
        """The predicted probability, as a SQL expression over the feature columns."""
        terms = (f"{weight!r}D * {name}" for name, weight in self.weights.items())
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return f"1 / (1 + exp(-least(greatest({log_odds}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})))"
