"""Lookup of the effective pricing rule across prioritized rule sources."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from feeline.concurrency import map_concurrently
from feeline.frames import (
    ROWS_THROUGH_CURRENT,
    columns_except,
    extend,
    greatest_per_key,
    semi_join,
    over,
    project,
    struct_of,
    summarize,
)
from feeline.functions.dates import date_literal
from feeline.operators.columns import METHOD_KEYS, CUSTOMER_METHOD_KEYS, RATE_COLUMNS
from feeline.operators.intervals import (
    COARSE_BINS,
    DEFAULT_BINNING,
    CyclicDateBins,
    join_point_in_range,
)
from feeline.operators.segments import (
    SEGMENT_COLUMNS,
    build_coverage_segments,
    overlay_segments,
    get_rule_ranges,
    build_effective_segments,
)
from feeline.operators.sizes import broadcast_if_small, is_broadcastable
from feeline.operators.skew import hot_key_filter, join_salted
from feeline.sources.scratch import stage_to_parquet

# Within a source, the rule that sorts highest by these columns takes precedence.
PRECEDENCE = ("starts_at", "pricing_id")


@dataclass(frozen=True, eq=False)
class RuleSource:
    """A rule table and the join ``keys`` that match payments to its rules.

    The other fields only affect performance. ``PriceBook.staged`` sets ``stored_segments``, and
    ``PriceBook.expecting`` sets ``traffic``.
    """

    name: str
    rules: DataFrame
    keys: tuple[str, ...]
    wheel: CyclicDateBins = COARSE_BINS
    stored_segments: DataFrame | None = None
    traffic: DataFrame | None = None

    @classmethod
    def custom(cls, rules: DataFrame) -> Self:
        return cls("custom", rules, CUSTOMER_METHOD_KEYS)

    @classmethod
    def partner(cls, rules: DataFrame) -> Self:
        return cls("partner", rules, ("partner_id", *METHOD_KEYS))

    @classmethod
    def default(cls, rules: DataFrame) -> Self:
        return cls("default", rules, METHOD_KEYS, DEFAULT_BINNING)

    @property
    def label(self) -> str:
        """The source's ``priority_name``."""
        return f"{self.name}_pricing"

    @property
    def prefix(self) -> str:
        """The prefix added to the source's columns when they are joined to payments."""
        return f"_{self.name}_"

    def segments(self, terms: Sequence[str] = RATE_COLUMNS) -> DataFrame:
        """Return the source's effective rules and their ``terms`` as non-overlapping ranges."""
        if self.stored_segments is not None and set(terms) <= set(
            self.stored_segments.columns
        ):
            return self.stored_segments
        return build_effective_segments(self.rules, self.keys, terms)

    def counted_segments(self) -> DataFrame:
        """Return ``segments``, split wherever the active rule count ``n_rules`` changes."""
        layers = {
            "won": self.segments(),
            "covered": build_coverage_segments(self.rules, self.keys),
        }
        split_segments = overlay_segments(layers, self.keys).filter("won IS NOT NULL")
        return split_segments.selectExpr(
            *self.keys, *SEGMENT_COLUMNS, "won.*", "covered.n_rules"
        )

    def winners_on(self, as_of: date, terms: Sequence[str] = RATE_COLUMNS) -> DataFrame:
        """Return each key's effective rule on ``as_of``, with its validity range."""
        as_of_expr = date_literal(as_of)
        ranges = get_rule_ranges(self.rules, self.keys, *PRECEDENCE, *terms)
        active_rules = ranges.filter(
            f"valid_from <= {as_of_expr} AND {as_of_expr} < valid_to"
        )
        return greatest_per_key(active_rules, self.keys, PRECEDENCE)

    def join(
        self, rows: DataFrame, date_col: str, ranges: DataFrame, how: str
    ) -> DataFrame:
        """Range join ``rows`` to ``ranges`` on this source's keys and ``date_col``."""
        return join_point_in_range(
            rows,
            date_col,
            ranges,
            self.keys,
            self.wheel,
            self.prefix,
            how,
            self.traffic,
        )


class PriceBook:
    """An ordered collection of rule sources, highest priority first.

    A rule is active for a row if their keys match and ``starts_at <= date < ends_at``. The
    effective rule comes from the first source with an active rule, even if its rates are null.
    Within a source, the latest ``starts_at`` takes precedence, then the highest ``pricing_id``.

    The ``attach`` methods keep every row and add the effective rule's ``priority_id`` (1-based),
    ``priority_name``, ``starts_at``, ``pricing_id`` and terms. For unmatched rows,
    ``priority_name`` is ``'none'`` and the other added columns are null.
    """

    def __init__(self, *sources: RuleSource):
        self.sources = sources

    @classmethod
    def standard(cls, custom_rules: DataFrame, default_rules: DataFrame) -> Self:
        """Build a book of customer-specific rules that falls back to payment method defaults."""
        return cls(RuleSource.custom(custom_rules), RuleSource.default(default_rules))

    def expecting(self, traffic: DataFrame) -> Self:
        """Return a copy that detects hot keys in ``traffic`` instead of in the rows being priced.

        This avoids computing those rows twice when they are expensive to derive from ``traffic``.
        """

        def with_traffic(source: RuleSource) -> RuleSource:
            has_keys = set(source.keys) <= set(traffic.columns)
            return replace(source, traffic=traffic) if has_keys else source

        return type(self)(*map(with_traffic, self.sources))

    def staged(self) -> Self:
        """Return a copy with its effective rates materialized once, for reuse by a stream."""

        def stage_segments(source: RuleSource) -> RuleSource:
            return replace(source, stored_segments=stage_to_parquet(source.segments()))

        spark = self.sources[0].rules.sparkSession
        return type(self)(*map_concurrently(spark, stage_segments, self.sources))

    def narrowed_to(self, rows: DataFrame) -> Self:
        """Return a copy with large sources filtered to the keys in a small batch of ``rows``.

        Those sources are then scanned but not shuffled. A large batch would not benefit, so the
        book is returned unchanged in that case.
        """

        def filter_to_batch_keys(source: RuleSource) -> RuleSource:
            if is_broadcastable(source.rules):
                return source
            batch_keys = rows.selectExpr(*source.keys)
            segments = source.stored_segments
            return replace(
                source,
                rules=semi_join(source.rules, batch_keys),
                stored_segments=(
                    None if segments is None else semi_join(segments, batch_keys)
                ),
            )

        return (
            type(self)(*map(filter_to_batch_keys, self.sources))
            if is_broadcastable(rows)
            else self
        )

    def attach(
        self,
        rows: DataFrame,
        date_col: str = "payment_date",
        terms: Sequence[str] = RATE_COLUMNS,
    ) -> DataFrame:
        """Add the rule effective on each row's ``date_col``. Supports streaming DataFrames."""
        joined = rows
        for source in self.sources:
            joined = source.join(joined, date_col, source.segments(terms), "left")
        return self._choose(rows, joined, terms)

    def attach_on(
        self, rows: DataFrame, as_of: date, terms: Sequence[str] = RATE_COLUMNS
    ) -> DataFrame:
        """Add the effective rule, using the same ``as_of`` date for all rows."""
        joined = rows
        for source in self.sources:
            effective_rules = project(
                source.winners_on(as_of, terms),
                *source.keys,
                **{
                    f"{source.prefix}{name}": name
                    for name in ("valid_from", *PRECEDENCE, *terms)
                },
            )
            joined = joined.join(
                broadcast_if_small(effective_rules), list(source.keys), "left"
            )
        return self._choose(rows, joined, terms)

    def attach_as_known(
        self, rows: DataFrame, date_col: str, known_at_col: str
    ) -> DataFrame:
        """Add the rule effective on ``date_col``, among those recorded as of ``known_at_col``.

        ``rows`` is read once per source and once more, so it should be materialized or cached.
        """
        joined = rows
        for source in self.sources:
            rule_intervals = _get_best_known_rule_intervals(
                source, rows, date_col, known_at_col
            )
            join_keys = [*source.keys, date_col]
            prefix = source.prefix
            conditions = [
                f"{known_at_col} >= {prefix}valid_from",
                f"coalesce({known_at_col} < {prefix}valid_to, true)",
            ]
            joined = join_salted(
                joined,
                rule_intervals,
                join_keys,
                prefix,
                hot_key_filter(rows, join_keys),
                conditions,
            )
        return self._choose(rows, joined, RATE_COLUMNS)

    def count_matches(
        self, rows: DataFrame, date_col: str = "payment_date"
    ) -> DataFrame:
        """Add ``<source>_cnt``, the number of rules in each source that are active for the row."""
        joined = rows
        for source in self.sources:
            joined = source.join(
                joined,
                date_col,
                build_coverage_segments(source.rules, source.keys),
                "left",
            )
        return project(joined, *columns_except(rows, self._counts), **self._counts)

    def attach_and_count(
        self, rows: DataFrame, date_col: str = "payment_date"
    ) -> DataFrame:
        """Add the columns of both ``attach`` and ``count_matches`` using one join per source."""
        joined = rows
        for source in self.sources:
            joined = source.join(joined, date_col, source.counted_segments(), "left")
        return self._choose(rows, joined, RATE_COLUMNS, **self._counts)

    @property
    def _counts(self) -> dict[str, str]:
        return {
            f"{s.name}_cnt": f"coalesce({s.prefix}n_rules, 0)" for s in self.sources
        }

    def _choose(
        self,
        rows: DataFrame,
        joined: DataFrame,
        terms: Sequence[str],
        **extra_exprs: str,
    ) -> DataFrame:
        """Select the highest-priority match from the sources' prefixed columns."""

        def build_priority_case(
            get_value: Callable[[RuleSource], object], otherwise: str = "NULL"
        ) -> str:
            when_clauses = (
                f"WHEN {source.prefix}valid_from IS NOT NULL THEN {get_value(source)}"
                for source in self.sources
            )
            return f"CASE {' '.join(when_clauses)} ELSE {otherwise} END"

        output_exprs = {
            "priority_id": build_priority_case(
                lambda source: self.sources.index(source) + 1
            ),
            "priority_name": build_priority_case(
                lambda source: f"'{source.label}'", "'none'"
            ),
            **extra_exprs,
        }
        for name in (*PRECEDENCE, *terms):
            output_exprs[name] = build_priority_case(
                lambda source, name=name: f"{source.prefix}{name}"
            )
        return project(joined, *columns_except(rows, output_exprs), **output_exprs)


def _get_best_known_rule_intervals(
    source: RuleSource, rows: DataFrame, date_col: str, known_at_col: str
) -> DataFrame:
    """Return the interval in which each rule was the best known, per key and date in ``rows``.

    All rules recorded before a group's earliest ``known_at_col`` are aggregated into one row, so
    only rules recorded between its earliest and latest values produce additional rows.
    """
    group_keys = [*source.keys, date_col]
    time_bounds = summarize(
        rows,
        group_keys,
        first_seen=f"min({known_at_col})",
        last_seen=f"max({known_at_col})",
    )
    ranges = get_rule_ranges(
        source.rules,
        source.keys,
        "recorded_at",
        f"{struct_of(*PRECEDENCE, *RATE_COLUMNS)} AS rule",
    )
    recorded_at_col = f"{source.prefix}recorded_at"
    candidates = summarize(
        source.join(time_bounds, date_col, ranges, "inner").filter(
            f"{recorded_at_col} <= last_seen"
        ),
        [*group_keys, f"greatest({recorded_at_col}, first_seen) AS valid_from"],
        rule=f"max({source.prefix}rule)",
    )
    with_running_best = extend(
        candidates,
        best=f"max(rule) {over(group_keys, 'valid_from', ROWS_THROUGH_CURRENT)}",
    )
    return project(
        with_running_best.filter("rule = best"),
        *group_keys,
        "rule.*",
        "valid_from",
        valid_to=f"lead(valid_from) {over(group_keys, 'valid_from')}",
    )
