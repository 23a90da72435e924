"""Data quality checks on rule tables. Each check returns the offending rows.

Checks that take ``keys`` work on any source: pass the columns that identify one of its timelines.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from feeline.frames import all_not_null, semi_join, project, summarize, union_all
from feeline.functions.dates import RULE_END
from feeline.functions.money import decimal_literal, rate_delta
from feeline.operators.changes import (
    RATES_CHANGED,
    change_events,
    is_comparable,
    with_previous_version,
)
from feeline.operators.columns import (
    FEE_BOUND_COLUMNS,
    CUSTOMER_METHOD_KEYS,
    RANGE_COLUMNS,
    RATE_COLUMNS,
)
from feeline.operators.intervals import COARSE_BINS, join_point_in_range
from feeline.operators.price_book import PriceBook, RuleSource
from feeline.operators.segments import get_rule_ranges
from feeline.operators.skew import repeat_rows

_RULE_COLUMNS = (*CUSTOMER_METHOD_KEYS, *RANGE_COLUMNS, *RATE_COLUMNS)


def find_overlapping_or_adjacent_ranges(
    rules: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ordered pairs of distinct ranges per key that overlap or share an endpoint.

    In any such pair, one range starts inside the other, so a binned range join on the start date
    finds them. The cost scales with the number of matches instead of quadratically with the rows
    per key. Ranges are deduplicated before the join, and the duplicates are restored at the end.
    """
    complete_rules = rules.filter(all_not_null(*keys, "starts_at"))
    distinct_ranges = summarize(
        complete_rules,
        [*keys, "starts_at", f"{RULE_END} AS ends_at"],
        copies="count(*)",
    )
    inclusive_ranges = project(
        distinct_ranges.filter("starts_at <= ends_at"),
        *keys,
        "ends_at",
        "copies",
        valid_from="starts_at",
        valid_to="date_add(ends_at, 1)",
    )
    pairs = join_point_in_range(
        distinct_ranges,
        "starts_at",
        inclusive_ranges,
        keys,
        COARSE_BINS,
        "other_",
        traffic=complete_rules,
    ).filter(
        "(other_valid_from < starts_at OR other_ends_at < ends_at) AND other_valid_from <= ends_at"
    )
    symmetric_pairs_expr = """
        stack(2,
            starts_at, ends_at, other_valid_from, other_ends_at,
            other_valid_from, other_ends_at, starts_at, ends_at)
        AS (a_starts_at, a_ends_at, b_starts_at, b_ends_at)
    """
    pair_counts = project(
        pairs,
        *keys,
        *RANGE_COLUMNS,
        "other_valid_from",
        "other_ends_at",
        n="copies * other_copies",
    )
    return repeat_rows(pair_counts, "n").selectExpr(*keys, symmetric_pairs_expr)


def find_strict_overlaps(book: PriceBook) -> DataFrame:
    """Return unique pairs of rules in the same timeline that overlap by at least one day."""

    def find_source_overlaps(source: RuleSource) -> DataFrame:
        ranges = get_rule_ranges(source.rules, source.keys, "pricing_id", *RATE_COLUMNS)
        pairs = join_point_in_range(
            ranges, "valid_from", ranges, source.keys, source.wheel, "other_"
        )
        return project(
            pairs.filter(
                "other_valid_from < valid_from OR other_pricing_id < pricing_id"
            ),
            f"'{source.name}' AS src",
            "least(pricing_id, other_pricing_id) AS a_pricing_id",
            "greatest(pricing_id, other_pricing_id) AS b_pricing_id",
            *source.keys,
            overlap_start="valid_from",
            overlap_end="least(valid_to, other_valid_to)",
            rates_differ=" OR ".join(
                f"{rate_delta(r, f'other_{r}')} <> 0" for r in RATE_COLUMNS
            ),
        )

    return union_all(map(find_source_overlaps, book.sources))


def find_duplicate_starts(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return start dates shared by multiple rules with the same key, with the rule count."""
    return summarize(rules, [*keys, "starts_at"], cnt="count(*)").filter("cnt > 1")


def find_gaps_after_previous(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rules that start more than one day after the previous version ends.

    Only the previous version is compared, even if an earlier, longer rule covers the gap.
    """
    with_previous = with_previous_version(rules, [f"{RULE_END} AS ends_at"], keys)
    return project(
        with_previous.filter("datediff(starts_at, previous.ends_at) > 1"),
        *keys,
        "starts_at",
        ends_at_norm=RULE_END,
        prev_end="previous.ends_at",
    )


def find_unchanged_versions(custom_rules: DataFrame, exact: bool = False) -> DataFrame:
    """Return versions with the same rates as the previous version, treating null as 0."""
    return project(
        with_previous_version(custom_rules).filter(
            f"{is_comparable(exact)} AND NOT {RATES_CHANGED}"
        ),
        "pricing_id",
        *CUSTOMER_METHOD_KEYS,
        "starts_at",
        *RATE_COLUMNS,
        prev_fixed="previous.fixed_rate",
        prev_variable="previous.variable_rate",
    )


def find_noop_change_events(
    unchanged_versions: DataFrame, custom_rules: DataFrame
) -> DataFrame:
    """Return ``find_unchanged_versions`` rows that are also change events. There must be none."""
    events = project(
        change_events(custom_rules),
        *CUSTOMER_METHOD_KEYS,
        starts_at="pricing_updated_at",
        fixed_rate="new_fixed_rate",
        variable_rate="new_variable_rate",
        prev_fixed="old_fixed_rate",
        prev_variable="old_variable_rate",
    )
    return semi_join(unchanged_versions, events)


def select_custom_rule_columns(custom_rules: DataFrame) -> DataFrame:
    """Select the custom rule columns reported in check results."""
    return custom_rules.selectExpr("pricing_id", *_RULE_COLUMNS)


def union_rule_sources(book: PriceBook) -> DataFrame:
    """Union the rules of all sources, adding the source name as ``src``."""
    source_dfs = (
        source.rules.selectExpr(
            f"'{source.name}' AS src", *source.keys, *RANGE_COLUMNS, *RATE_COLUMNS
        )
        for source in book.sources
    )
    return union_all(source_dfs).selectExpr("src", *_RULE_COLUMNS)


def find_inverted_ranges(rules: DataFrame, exact: bool = False) -> DataFrame:
    """Return rules that end before they start. ``exact`` adds empty ranges, which never apply."""
    return rules.filter("ends_at <= starts_at" if exact else "ends_at < starts_at")


def find_missing_rates(rules: DataFrame) -> DataFrame:
    """Return rules with both rates null. They are ranked like any other rule but charge no fee."""
    return rules.filter("fixed_rate IS NULL AND variable_rate IS NULL")


def find_inverted_fee_bounds(book: PriceBook) -> DataFrame:
    """Return rules whose minimum fee exceeds their cap. They charge the cap on every payment."""
    return union_all(
        source.rules.filter("min_fee > max_fee").selectExpr(
            f"'{source.name}' AS src",
            "pricing_id",
            *source.keys,
            *RANGE_COLUMNS,
            *FEE_BOUND_COLUMNS,
        )
        for source in book.sources
    )


class RateBounds(NamedTuple):
    """Inclusive lower and upper bounds for a rate. ``None`` means unbounded."""

    lowest: Decimal | None = Decimal(0)
    highest: Decimal | None = None

    def breached_by(self, rate_col: str) -> str:
        predicates = (
            f"{rate_col} {comparison} {decimal_literal(limit)}"
            for comparison, limit in zip("<>", self)
            if limit is not None
        )
        return " OR ".join(predicates) or "false"


def find_out_of_bounds_rates(
    rules: DataFrame,
    fixed_bounds: RateBounds = RateBounds(),
    variable_bounds: RateBounds = RateBounds(),
) -> DataFrame:
    """Return rules with a fixed or variable rate outside its bounds. Null rates always pass."""
    return rules.filter(
        f"{fixed_bounds.breached_by('fixed_rate')} OR {variable_bounds.breached_by('variable_rate')}"
    )
