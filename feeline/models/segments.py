"""Customer segmentation by the frequency, magnitude and direction of price changes."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from feeline.frames import extend, summarize
from feeline.functions.statistics import sample_stddev
from feeline.sources.scratch import stage_to_parquet

_LARGE_CHANGE_THRESHOLD = "0.002BD"
_FEATURES = {
    "frequency": "ln(n_changes)",
    "direction": "rise_share",
    "sharpness": "large_share",
}
# K-means runs until the centroids converge; this limit only guards against oscillation from rounding.
_MAX_ITERATIONS = 500
_SEEDS = range(20)


def segment_customers(changes: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each customer's price change profile and zero-based k-means ``cluster``.

    Identical profiles are aggregated into one weighted point before clustering, so each
    iteration processes far fewer rows than there are customers.
    """
    profiles = stage_to_parquet(
        summarize(
            changes,
            ["customer_id"],
            n_changes="count(*)",
            rise_share="count_if(variable_delta > 0) / count(*)",
            large_share=f"count_if(abs(variable_delta) > {_LARGE_CHANGE_THRESHOLD}) / count(*)",
        )
    )
    standardized = _standardize(profiles)
    points = stage_to_parquet(
        summarize(standardized, list(_FEATURES), weight="count(*)")
    )
    k = min(n_clusters, points.count())
    if k < 2:
        return extend(profiles, cluster="0")
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = _fit_kmeans(assembler.transform(points), k)
    return model.transform(assembler.transform(standardized)).select(
        *profiles.columns, "cluster"
    )


def _standardize(profiles: DataFrame) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features are set to 0."""
    aggregations = {
        name: f"array(avg({expr}), {sample_stddev(expr)})"
        for name, expr in _FEATURES.items()
    }
    stats = summarize(profiles, [], **aggregations).first().asDict()
    scaled_features = {
        name: f"({_FEATURES[name]} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in stats.items()
    }
    return extend(profiles, **scaled_features)


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    estimator = KMeans(
        k=k,
        weightCol="weight",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
    )
    for seed in _SEEDS:
        model = estimator.setSeed(seed).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means did not converge in {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means did not find {k} non-empty clusters")
