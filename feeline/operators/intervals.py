"""Date range joins and aggregations that avoid a per-key Cartesian product."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feeline.frames import (
    ROWS_THROUGH_CURRENT,
    all_not_null,
    columns_except,
    extend,
    over,
    project,
    summarize,
    union_all,
)
from feeline.operators.sizes import is_broadcastable
from feeline.operators.skew import preaggregate_hot_keys, hot_key_filter, join_salted


@dataclass(frozen=True)
class CyclicDateBins:
    """Range join binning that splits dates into periods of ``days``, numbered modulo ``slots``.

    Each date maps to one slot, and each range is replicated to every slot it overlaps. With the
    slot in the join key, a date is only compared with its key's ranges in that slot. Slots wrap
    around, so even an open-ended range has at most ``slots`` copies.
    """

    days: int
    slots: int

    def slot(self, day: str) -> str:
        return self.slot_of_period(self._period(day))

    def slot_of_period(self, period: str) -> str:
        return f"pmod({period}, {self.slots})"

    def periods(self, first_day: str, last_day: str) -> str:
        """Return a SQL array expression with one period for each slot the range overlaps."""
        first = self._period(first_day)
        last = self._period(last_day)
        return f"sequence({first}, least({last}, {first} + {self.slots - 1}))"

    def _period(self, day: str) -> str:
        return f"int(unix_date({day}) div {self.days})"


# For tables that scale with customer count: limits range replication.
COARSE_BINS = CyclicDateBins(days=180, slots=6)
# For price lists with low key cardinality: limits comparisons per date.
DEFAULT_BINNING = CyclicDateBins(days=30, slots=64)
# For hot keys: one slot per day.
_DAILY_BINNING = CyclicDateBins(days=1, slots=1024)


def join_point_in_range(
    points: DataFrame,
    date_col: str,
    ranges: DataFrame,
    keys: Sequence[str],
    binning: CyclicDateBins,
    prefix: str,
    how: str = "inner",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join points to ranges on ``keys`` and ``valid_from <= date_col < valid_to``.

    ``ranges`` must not contain empty or inverted ranges. Its columns are prefixed with ``prefix``.
    Null keys and dates never match.

    A small ``ranges`` table is broadcast. Otherwise both sides are shuffled by key and slot, with
    hot keys binned by day. Days that are still skewed are salted by ``join_salted``: they usually
    consist of duplicates that compress too well for Spark's adaptive skew join to detect.
    Hot keys are detected in ``points``, or in ``traffic`` if given, which should have the same
    keys and be cheaper to scan.
    """
    can_broadcast = is_broadcastable(ranges, growth=binning.slots)
    traffic = points if traffic is None else traffic
    hot_key_condition = None if can_broadcast else hot_key_filter(traffic, keys)

    def build_bin_expr(expr_fn: Callable[[CyclicDateBins], str]) -> str:
        return (
            f"IF({hot_key_condition}, {expr_fn(_DAILY_BINNING)}, {expr_fn(binning)})"
            if hot_key_condition
            else expr_fn(binning)
        )

    periods_expr = build_bin_expr(
        lambda bins: bins.periods("valid_from", "date_sub(valid_to, 1)")
    )
    binned_ranges = project(
        project(ranges, "*", _period=f"explode({periods_expr})"),
        *ranges.columns,
        _slot=build_bin_expr(lambda bins: bins.slot_of_period("_period")),
    )
    slot_expr = build_bin_expr(lambda bins: bins.slot(date_col))
    binned_points = project(points, "*", _slot=slot_expr)
    hot_slot_condition = None
    if hot_key_condition:
        dated_traffic = traffic if date_col in traffic.columns else points
        hot_slot_condition = hot_key_filter(
            project(dated_traffic, *keys, _slot=slot_expr), [*keys, "_slot"]
        )
    range_conditions = [
        f"{date_col} >= {prefix}valid_from",
        f"{date_col} < {prefix}valid_to",
    ]
    binned_ranges = broadcast(binned_ranges) if can_broadcast else binned_ranges
    joined = join_salted(
        binned_points,
        binned_ranges,
        [*keys, "_slot"],
        prefix,
        hot_slot_condition,
        range_conditions,
        how,
    )
    return joined.drop("_slot", f"{prefix}_slot")


def preaggregate_hot_keys_by_day(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate each hot key to one row per ``day`` by summing its other columns.

    This bounds the key's window partition in a running sum by the number of distinct days.
    """
    sum_exprs = {
        name: f"sum({name})" for name in facts.columns if name not in (*keys, "day")
    }
    return preaggregate_hot_keys(
        facts, keys, lambda hot_rows: summarize(hot_rows, [*keys, "day"], **sum_exprs)
    )


def with_period_totals(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    periods: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add per-key totals of ``facts`` over periods defined by each row of ``df``.

    ``facts`` has the keys and a ``day``; all other columns are measures. ``periods`` maps a
    name to two expressions over ``df``: the inclusive start and the exclusive end. The result
    has a ``<measure>_<period>`` column for each combination, which is 0 if no facts match.

    Each total is the difference of two running sums, so the cost does not depend on period
    length or overlap.
    """
    measures = [name for name in facts.columns if name not in (*keys, "day")]
    boundaries = list(
        dict.fromkeys(boundary for period in periods.values() for boundary in period)
    )
    with_boundaries = extend(df, _edges=f"array({', '.join(boundaries)})")
    boundary_rows = with_boundaries.select(*keys, "_edges").distinct()
    boundary_rows = boundary_rows.selectExpr("*", "posexplode(_edges) AS (_edge, day)")

    # Boundary rows sort before same-day facts, so their running sums exclude that day.
    cumulative_window = over(keys, "day, _edge NULLS LAST", ROWS_THROUGH_CURRENT)
    valid_facts = preaggregate_hot_keys_by_day(
        facts.filter(all_not_null(*keys, "day")), keys
    )
    running_sums = extend(
        union_all([boundary_rows, valid_facts]),
        **{name: f"sum({name}) {cumulative_window}" for name in measures},
    )
    total_exprs = {
        f"{measure}_{name}": (
            f"sum(CASE _edge WHEN {boundaries.index(end)} THEN {measure}"
            f" WHEN {boundaries.index(start)} THEN -{measure} END)"
        )
        for name, (start, end) in periods.items()
        for measure in measures
    }
    totals = summarize(
        running_sums.filter("_edge IS NOT NULL"), [*keys, "_edges"], **total_exprs
    )
    return project(
        with_boundaries.join(totals, [*keys, "_edges"], "left"),
        *columns_except(df, total_exprs),
        **{name: f"coalesce({name}, 0)" for name in total_exprs},
    )
