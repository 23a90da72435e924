"""Surrogate keys for rule tables that have none, derived only from the rule data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feeline.frames import (
    ROWS_BEFORE_CURRENT,
    columns_except,
    extend,
    over,
    project,
    summarize,
)
from feeline.functions.dates import RULE_END
from feeline.operators.skew import repeat_rows, with_exclusive_running_total

# Sort order of a timeline's versions. For equal start dates, the last version takes precedence.
_VERSION_ORDER = (
    f"starts_at NULLS LAST, {RULE_END}, fixed_rate, variable_rate, ends_at NULLS LAST"
)
# A key encodes the start date, the timeline's hash bucket and an offset within that date and bucket.
_DAYS, _BUCKETS, _POSITIONS = 2**22, 2**8, 2**33


def with_rule_keys(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepend a unique ``pricing_id`` that increases monotonically in each timeline of ``keys``.

    For equal start dates, the rule with the latest end and then the highest rates gets the highest
    id, and so wins the tie-break. Duplicate rows get distinct ids, and ids do not depend on input
    order. Since an id is prefixed with the start date, no window partition holds more than one
    day of a timeline's distinct rules.
    """
    columns = columns_except(rules, ["pricing_id"])
    day_index = (
        f"least(greatest(datediff(starts_at, DATE'0001-01-01'), 0), {_DAYS - 2})"
    )
    bucket = f"pmod(xxhash64({', '.join(keys)}), {_BUCKETS})"
    versions = extend(
        summarize(rules, columns, _copies="count(*)"),
        _block=f"IF(starts_at IS NULL, {_DAYS - 1}, {day_index}) * {_BUCKETS} + {bucket}",
    )
    order = f"{', '.join(keys)}, {_VERSION_ORDER}, md5(to_json(struct({', '.join(columns)})))"
    offset = f"coalesce(sum(_copies) {over(['_block'], order, ROWS_BEFORE_CURRENT)}, 0)"
    with_base_id = extend(versions, _base=f"_block * {_POSITIONS} + {offset}")
    numbered = repeat_rows(with_base_id, "_copies", number="_number")
    return numbered.selectExpr("_base + _number AS pricing_id", *columns)


def with_version_numbers(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``version_no`` per timeline, ordered by start (nulls last) and ``pricing_id``."""
    with_running_count = with_exclusive_running_total(
        rules, keys, "starts_at", "pricing_id", amount="1"
    )
    return project(
        with_running_count, *columns_except(rules, []), version_no="total_before + 1"
    )
