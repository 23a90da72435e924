"""Exact decimal arithmetic for rates, fees and currency conversion."""

from decimal import Decimal

VOLUME_TOTAL = "DECIMAL(28,2)"
FEE_TOTAL = "DECIMAL(38,6)"


def decimal_literal(number: Decimal | float) -> str:
    return f"{Decimal(str(number)):f}BD"


def zero_if_null(rate: str) -> str:
    """Replace a null rate with 0. The decimal literal preserves the rate's type."""
    return f"coalesce({rate}, 0BD)"


def fee(fixed: str = "fixed_rate", variable: str = "variable_rate") -> str:
    """Compute the unrounded fee on ``total_volume``; null only if the volume is null."""
    return f"({zero_if_null(fixed)} + {zero_if_null(variable)} * total_volume)"


def rate_delta(new: str, old: str) -> str:
    """Compute ``new`` minus ``old``, treating null rates as 0."""
    return f"({zero_if_null(new)} - {zero_if_null(old)})"


def clamp_fee(amount: str) -> str:
    """Floor ``amount`` at ``min_fee``, then cap it at ``max_fee``. Null bounds are ignored."""
    return f"IF({amount} IS NULL, NULL, least(greatest({amount}, min_fee), max_fee))"


def sum_or_zero(amount: str, data_type: str = FEE_TOTAL) -> str:
    """Sum the non-null amounts, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {data_type})"


def convert_to_millionths(amount: str, fx_rate: str) -> str:
    """Compute the exact product of a fee and an exchange rate, in millionths of a currency unit.

    The unscaled product exceeds 38 digits of precision, so Spark would reduce its scale, causing
    double rounding when it is later rounded to cents. Scaling the rate to an integer leaves
    six decimal places, which Spark always preserves.
    """
    return f"({amount} * CAST({fx_rate} * 1000000 AS DECIMAL(10,0)))"


def millionths_to_cents(millionths: str, data_type: str) -> str:
    """Convert millionths to an amount with two decimal places, rounding half away from zero."""
    return f"CAST(round({millionths}, -4) * 0.000001BD AS {data_type})"
