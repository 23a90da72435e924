"""Frequency, magnitude and timing of price changes. Inputs come from ``changes.dated_changes``."""

from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame

from feeline.frames import extend, over, project, struct_of, summarize
from feeline.functions.dates import days_to_anniversary, month_start
from feeline.functions.money import decimal_literal
from feeline.functions.statistics import is_outlier, sample_stddev
from feeline.operators.columns import CHANGE_COLUMNS, METHOD_KEYS, CUSTOMER_METHOD_KEYS
from feeline.operators.sizes import broadcast_if_small
from feeline.operators.skew import join_lookup
from feeline.sources.scratch import stage_to_parquet

# The variable-rate delta in whole basis points.
_DELTA_BASIS_POINTS = "CAST(variable_delta * 10000 AS DECIMAL(11,0))"


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which a price change triggers an alert."""

    max_fixed_delta: Decimal = Decimal("0.25")
    max_variable_delta: Decimal = Decimal("0.01")
    max_sigmas: Decimal = Decimal(3)
    max_changes: int = 3
    within_days: int = 30


def count_changes_by_direction(changes: DataFrame) -> DataFrame:
    """Count increases, decreases and mixed changes by month, method and lowercased ``reason``."""
    group_keys = ["month", *METHOD_KEYS, "reason"]
    customer_counts = summarize(
        changes,
        [
            f"{month_start('pricing_updated_at')} AS month",
            *CUSTOMER_METHOD_KEYS,
            "coalesce(nullif(lower(trim(reason)), ''), 'unknown') AS reason",
        ],
        n="count(*)",
        rises="count_if(least(fixed_delta, variable_delta) >= 0)",
        cuts="count_if(greatest(fixed_delta, variable_delta) <= 0)",
    )
    return summarize(
        customer_counts,
        group_keys,
        n_changes="sum(n)",
        n_customers="count(*)",
        n_rises="sum(rises)",
        n_cuts="sum(cuts)",
        n_mixed="sum(n - rises - cuts)",
    )


def most_changed_customers(changes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers per year by change count, breaking ties by lowest id.

    Spark applies the limit in each task before the shuffle, so a year's customers are never all
    shuffled to a single partition.
    """
    counts = summarize(
        changes,
        ["year(pricing_updated_at) AS year", "customer_id"],
        n_changes="count(*)",
    )
    ranked = extend(
        counts, rank=f"row_number() {over(['year'], 'n_changes DESC, customer_id')}"
    )
    return ranked.where(f"rank <= {top_n}")


def summarize_by_renewal_distance(
    changes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute change count and mean absolute deltas by days to the nearest contract anniversary."""
    contract_starts = broadcast_if_small(
        contracts.selectExpr("customer_id", "contract_start")
    )
    daily = summarize(
        changes,
        ["customer_id", "pricing_updated_at"],
        n="count(*)",
        fixed="sum(abs(fixed_delta))",
        variable="sum(abs(variable_delta))",
    )
    with_distance = extend(
        daily.join(contract_starts, "customer_id", "left"),
        distance=days_to_anniversary("pricing_updated_at", "contract_start"),
    )
    bucket_expr = """
        CASE WHEN distance IS NULL THEN 'unknown'
             WHEN distance <= 7 THEN '0-7'
             WHEN distance <= 30 THEN '8-30'
             WHEN distance <= 90 THEN '31-90'
             ELSE '91+' END AS bucket
    """
    return summarize(
        with_distance,
        [bucket_expr],
        n_changes="sum(n)",
        avg_abs_fixed_delta="double(sum(fixed)) / sum(n)",
        avg_abs_variable_delta="double(sum(variable)) / sum(n)",
    )


def price_volatility(changes: DataFrame) -> DataFrame:
    """Compute change count, mean days between changes and variable-rate delta stddev per customer.

    The gaps between consecutive changes sum to the span from first to last, so no sort is
    needed.
    """
    span_days = "datediff(max(pricing_updated_at), min(pricing_updated_at))"
    return summarize(
        changes,
        ["customer_id"],
        n_changes="count(*)",
        avg_days=f"try_divide({span_days}, count(*) - 1)",
        delta_stddev=sample_stddev("variable_delta"),
    )


def detect_alerts(changes: DataFrame, thresholds: AlertThresholds) -> DataFrame:
    """Return changes that are too large, outliers for their method or too frequent."""
    changes = stage_to_parquet(changes)
    daily_keys = [*CUSTOMER_METHOD_KEYS, "pricing_updated_at"]
    trailing_window = over(
        CUSTOMER_METHOD_KEYS,
        "unix_date(pricing_updated_at)",
        f"RANGE BETWEEN {thresholds.within_days - 1} PRECEDING AND CURRENT ROW",
    )
    recent_counts = project(
        summarize(changes, daily_keys, n="count(*)"),
        *daily_keys,
        n_recent=f"sum(n) {trailing_window}",
    )
    moments = summarize(
        changes,
        METHOD_KEYS,
        n="CAST(count(*) AS DECIMAL(19,0))",
        total=f"sum({_DELTA_BASIS_POINTS})",
        squares=f"sum({_DELTA_BASIS_POINTS} * {_DELTA_BASIS_POINTS})",
    )
    flagged = project(
        join_lookup(
            changes, stage_to_parquet(moments), *METHOD_KEYS, spread_by="pricing_id"
        ).join(recent_counts, daily_keys),
        *CHANGE_COLUMNS,
        "fixed_delta",
        "variable_delta",
        too_large=(
            f"abs(variable_delta) > {decimal_literal(thresholds.max_variable_delta)}"
            f" OR abs(fixed_delta) > {decimal_literal(thresholds.max_fixed_delta)}"
        ),
        outlier=is_outlier(
            _DELTA_BASIS_POINTS, "n", "total", "squares", thresholds.max_sigmas
        ),
        too_frequent=f"n_recent > {thresholds.max_changes}",
    )
    return flagged.where("too_large OR outlier OR too_frequent")


def find_sigma_clip_outliers(
    changes: DataFrame, sigmas: Decimal = Decimal(4)
) -> DataFrame:
    """Return variable-rate deltas removed by iterative sigma clipping, with the iteration number.

    Each iteration drops deltas more than ``sigmas`` standard deviations from the mean of the
    method's remaining deltas, so extreme outliers cannot mask smaller ones. Equal deltas are always
    clipped together, so clipping runs in exact integer arithmetic on a histogram of whole basis
    points. The histogram's size depends on the range of the rates, not the number of changes.
    """
    sigmas_sq_num, sigmas_sq_den = (Decimal(sigmas) ** 2).as_integer_ratio()

    # Nested so that it is pickled by value and executors do not need this package installed.
    def sigma_clip(histogram: pd.DataFrame) -> pd.DataFrame:
        remaining = dict(
            zip(histogram["move"].tolist(), histogram["n"].tolist(), strict=True)
        )
        iteration_by_delta: dict[int, int] = {}
        for iteration in range(1, len(histogram)):
            n = sum(remaining.values())
            total = sum(delta * count for delta, count in remaining.items())
            sum_squares = sum(
                delta * delta * count for delta, count in remaining.items()
            )
            threshold = sigmas_sq_num * n * (n * sum_squares - total**2)
            outliers = [
                d
                for d in remaining
                if sigmas_sq_den * (n - 1) * (n * d - total) ** 2 > threshold
            ]
            if not outliers:
                break
            for delta in outliers:
                iteration_by_delta[delta] = iteration
                del remaining[delta]
        labeled = histogram.assign(
            found_in_round=histogram["move"].map(iteration_by_delta)
        )
        return labeled.dropna().drop(columns="n")

    deltas = stage_to_parquet(
        extend(
            changes.where("variable_delta <> 0"), move=f"bigint({_DELTA_BASIS_POINTS})"
        )
    )
    clipped = stage_to_parquet(
        summarize(deltas, [*METHOD_KEYS, "move"], n="count(*)")
        .groupBy(*METHOD_KEYS)
        .applyInPandas(
            sigma_clip, "payment_method_id STRING, move BIGINT, found_in_round INT"
        )
    )
    bin_key = struct_of(*METHOD_KEYS, "move")
    outlier_lookup = project(clipped, "found_in_round", bar=bin_key)
    flagged = join_lookup(
        extend(deltas, bar=bin_key), outlier_lookup, "bar", spread_by="pricing_id"
    )
    outlier_changes = flagged.where("found_in_round IS NOT NULL")
    return outlier_changes.selectExpr(
        *CHANGE_COLUMNS, "variable_delta", "found_in_round"
    )
