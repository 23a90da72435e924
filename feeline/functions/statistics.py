"""Statistical expressions that handle empty, constant and very small groups."""

from decimal import Decimal


def has_multiple_values(value: str) -> str:
    """Aggregate: whether the group has multiple distinct values. Exact, unlike a variance test."""
    return f"coalesce(min({value}) < max({value}), false)"


def sample_stddev(value: str) -> str:
    """Aggregate: sample standard deviation; exactly 0 for equal values, null for fewer than two."""
    return f"IF({has_multiple_values(value)}, stddev_samp({value}), IF(count({value}) > 1, 0D, NULL))"


def correlation(x: str, y: str) -> str:
    """Aggregate: Pearson's r, null if either variable is constant."""
    ratio = f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, sign({ratio}) * least(abs({ratio}), 1), NULL)"


def is_outlier(
    value: str, n: str, total: str, sum_squares: str, sigmas: Decimal
) -> str:
    """Check whether ``value`` is more than ``sigmas`` sample standard deviations from the mean.

    The group is described by its count, sum and sum of squares, all integer-valued decimals.
    Cross-multiplying avoids division, so rounding never flags a value exactly at the threshold.
    Falls back to doubles when 38 digits of precision would overflow.
    """
    numerator, denominator = (Decimal(sigmas) ** 2).as_integer_ratio()

    def exceeds_threshold(count: str, group_sum: str) -> str:
        deviation = f"({count} * {value} - {group_sum})"
        spread = f"(try_multiply({count}, {sum_squares}) - try_multiply({group_sum}, {group_sum}))"
        return (
            f"try_multiply(try_multiply({deviation}, {deviation}), ({count} - 1) * {denominator})"
            f" > try_multiply({spread}, {count} * {numerator})"
        )

    return f"coalesce({exceeds_threshold(n, total)}, {exceeds_threshold(f'double({n})', f'double({total})')}, false)"


def proportion_z_score(
    hits_before: str, n_before: str, hits_after: str, n_after: str
) -> str:
    """Compute the z-score of the change in a proportion; null if either period is empty.

    Anscombe's arcsine transform stabilizes the variance, which keeps the score reliable for rare
    events. An unchanged proportion scores 0.
    """

    def arcsine_transform(hits: str, n: str) -> str:
        return f"2 * asin(sqrt(({hits} + 0.375D) / ({n} + 0.75D)))"

    direction = (
        f"sign(double({hits_after}) * {n_before} - double({hits_before}) * {n_after})"
    )
    delta = f"({arcsine_transform(hits_after, n_after)} - {arcsine_transform(hits_before, n_before)})"
    std_error = f"sqrt(1 / ({n_before} + 0.5D) + 1 / ({n_after} + 0.5D))"
    return (
        f"CASE WHEN {n_before} = 0 OR {n_after} = 0 THEN NULL"
        f" WHEN {direction} * {delta} > 0 THEN {delta} / {std_error} ELSE 0D END"
    )
