"""Change detection: compare each custom rule version with the previous version.

A timeline is the versions of one customer and method, ordered by ``starts_at`` (nulls last),
then ``pricing_id``. The previous version is the preceding row regardless of date ranges, so
an expiry is not a change.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from feeline.frames import all_not_null, project
from feeline.functions.dates import date_literal, utc_date
from feeline.functions.money import rate_delta
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    CUSTOMER_METHOD_KEYS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.skew import with_previous_row

FIXED_DELTA = rate_delta("fixed_rate", "previous.fixed_rate")
VARIABLE_DELTA = rate_delta("variable_rate", "previous.variable_rate")
RATES_CHANGED = f"({FIXED_DELTA} <> 0 OR {VARIABLE_DELTA} <> 0)"

_NEW_AND_OLD_RATES = {
    "new_fixed_rate": "fixed_rate",
    "new_variable_rate": "variable_rate",
    "old_fixed_rate": "previous.fixed_rate",
    "old_variable_rate": "previous.variable_rate",
}


def with_previous_version(
    rules: DataFrame,
    fields: Sequence[str] = RATE_COLUMNS,
    keys: Sequence[str] = CUSTOMER_METHOD_KEYS,
) -> DataFrame:
    """Add ``previous``: a struct of the previous version's ``fields``, null for a first version."""
    return with_previous_row(rules, keys, "starts_at", "pricing_id", fields)


def is_comparable(exact: bool) -> str:
    """Return a SQL predicate for whether a version can be compared with the previous one.

    The previous version must have a non-null fixed rate. With ``exact`` it only needs to exist.
    """
    return "previous IS NOT NULL" if exact else "previous.fixed_rate IS NOT NULL"


def version_history(custom: DataFrame) -> DataFrame:
    """Return every rule version with its new and previous rates."""
    return project(
        with_previous_version(custom),
        *CUSTOMER_METHOD_KEYS,
        *RANGE_COLUMNS,
        **_NEW_AND_OLD_RATES,
    )


def change_events(
    custom: DataFrame, as_of: date | None = None, exact: bool = False
) -> DataFrame:
    """Return versions where either rate differs from the previous version, treating null as 0.

    If ``as_of`` is set, versions that start later are excluded. For ``exact`` see ``is_comparable``.
    """
    versions = custom.filter(f"starts_at <= {date_literal(as_of)}") if as_of else custom
    changed = with_previous_version(versions).filter(
        f"{is_comparable(exact)} AND {RATES_CHANGED}"
    )
    return project(
        changed,
        "pricing_id",
        *CUSTOMER_METHOD_KEYS,
        pricing_updated_at="starts_at",
        **_NEW_AND_OLD_RATES,
    )


def dated_changes(custom: DataFrame, *extra_columns: str) -> DataFrame:
    """Return changes with a non-null customer, method and date, along with their rate deltas.

    This is the input to the change analytics. Any ``extra_columns`` are passed through.
    """
    valid_rules = custom.filter(all_not_null(*CUSTOMER_METHOD_KEYS, "starts_at"))
    return project(
        with_previous_version(valid_rules).filter(
            f"{is_comparable(exact=False)} AND {RATES_CHANGED}"
        ),
        "pricing_id",
        *CUSTOMER_METHOD_KEYS,
        *extra_columns,
        pricing_updated_at="starts_at",
        fixed_delta=FIXED_DELTA,
        variable_delta=VARIABLE_DELTA,
    )


def audit_trail(custom: DataFrame) -> DataFrame:
    """Return every version with its change type, rate deltas, author, reason and days backdated."""
    same_bounds = " AND ".join(
        f"{bound} <=> previous.{bound}" for bound in FEE_BOUND_COLUMNS
    )
    delay_days = f"datediff({utc_date('recorded_at')}, starts_at)"
    return project(
        with_previous_version(
            custom, ("pricing_id", *RATE_COLUMNS, *FEE_BOUND_COLUMNS)
        ),
        "pricing_id",
        *CUSTOMER_METHOD_KEYS,
        "starts_at",
        prev_pricing_id="previous.pricing_id",
        event=f"""
            CASE WHEN previous IS NULL THEN 'first'
                 WHEN {RATES_CHANGED} THEN 'rate_change'
                 WHEN {same_bounds} THEN 'no_change'
                 ELSE 'bounds_change' END
        """,
        fixed_delta=f"IF(previous IS NULL, NULL, {FIXED_DELTA})",
        variable_delta=f"IF(previous IS NULL, NULL, {VARIABLE_DELTA})",
        changed_by="changed_by",
        reason="reason",
        days_backdated=f"IF({delay_days} < 0, 0, {delay_days})",
    )
