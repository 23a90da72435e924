"""Resolve overlapping rules into segments: non-overlapping date ranges per key.

Segments have the key columns, ``valid_from`` (inclusive) and ``valid_to`` (exclusive, never null).
A payment matches at most one segment, so ranking and counting run once per rule instead of once
per payment, and joining payments to segments never fans out. The number of segments per key is
bounded by the number of calendar days, regardless of the rule count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feeline.frames import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    all_not_null,
    extend,
    over,
    project,
    struct_of,
    summarize,
    union_all,
)
from feeline.functions.dates import END_OF_TIME, RULE_END
from feeline.operators.intervals import preaggregate_hot_keys_by_day
from feeline.operators.skew import preaggregate_hot_keys

SEGMENT_COLUMNS = ("valid_from", "valid_to")

# Depth and branching factor of the tree that indexes fallback rules.
_FALLBACK_TREE_DEPTH = 2
_GROUP_SIZE = 64


def build_applicable_rule_filter(keys: Sequence[str]) -> str:
    """Return a SQL predicate for rules that have non-null keys and cover at least one day."""
    return f"{all_not_null(*keys)} AND starts_at < {RULE_END}"


def get_rule_ranges(rules: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Return applicable rules as date ranges with extra ``columns``. Ranges may still overlap."""
    applicable = rules.filter(build_applicable_rule_filter(keys))
    return project(
        applicable, *keys, *columns, valid_from="starts_at", valid_to=RULE_END
    )


def build_effective_segments(
    rules: DataFrame,
    keys: Sequence[str],
    term_columns: Sequence[str],
    rule_id: str = "pricing_id",
) -> DataFrame:
    """Return one segment per maximal date range in which a single rule is effective.

    Each segment includes the rule's ``starts_at``, id and ``term_columns``. Of the rules covering
    a day, the one with the latest start takes precedence, with ties broken by the highest id. An
    older rule therefore resumes when a newer one expires.

    Requires one shuffle by key. The two arrays collected per key stay small: there is at most one
    leader (the top-priority rule for a start date) per calendar day, and hot keys are first pruned
    to the rules that can take effect.
    """
    rule_struct = f"{struct_of('starts_at', rule_id, *term_columns)} AS rule"
    ranges = preaggregate_hot_keys(
        get_rule_ranges(rules, keys, rule_struct),
        keys,
        lambda hot_rows: _drop_shadowed_rules(hot_rows, keys),
    )

    newest_first = "valid_from DESC, rule_id DESC"
    with_next_rule = project(
        project(ranges, "*", rule_id=f"rule.{rule_id}"),
        "*",
        next_start=f"lag(valid_from, 1, {END_OF_TIME}) {over(keys, newest_first)}",
        next_end=f"lag(valid_to, 1, {END_OF_TIME}) {over(keys, newest_first)}",
    )
    gap_start = "IF(valid_to < next_start, valid_to, NULL)"
    with_next_gap = project(
        with_next_rule,
        "*",
        next_lapse=f"min({gap_start}) {over(keys, newest_first, ROWS_BEFORE_CURRENT)}",
    )

    # A leader is the top-priority rule for its start date. A rule is a fallback candidate only if
    # it ends after the next rule and is still active when a later leader expires.
    leader_expr = "IF(valid_from < next_start, struct(valid_from, valid_to, next_start, rule), NULL)"
    can_resume = "valid_to > next_end AND valid_to > next_lapse"
    fallback_expr = f"IF({can_resume}, struct(rule, valid_from, valid_to), NULL)"
    timelines = summarize(
        with_next_gap,
        keys,
        leaders=f"collect_list({leader_expr})",
        standby=f"sort_array(collect_list({fallback_expr}), false)",
    )
    for _ in range(_FALLBACK_TREE_DEPTH):
        timelines = extend(timelines, standby=_group_ranges_expr("standby"))
    return timelines.selectExpr(*keys, _timeline_segments_expr()).selectExpr(
        *keys, *SEGMENT_COLUMNS, "rule.*"
    )


def _group_ranges_expr(ranges: str) -> str:
    """Build SQL that chunks an array of ranges into groups of ``members`` with their bounds."""
    group_starts = f"sequence(1, size({ranges}), {_GROUP_SIZE})"
    groups = f"""
        transform(transform({group_starts}, at -> slice({ranges}, at, {_GROUP_SIZE})), members -> struct(
            array_min(members.valid_from) AS valid_from,
            array_max(members.valid_to) AS valid_to,
            members AS members))
    """
    return f"IF(size({ranges}) = 0, array(), {groups})"


def _timeline_segments_expr() -> str:
    """Build SQL that expands ``leaders`` and the ``standby`` fallback tree into segments.

    A leader is effective from its start until it expires or the next leader starts. If it expires
    first, older rules fill the gap, newest first, each until its own expiry. Groups whose bounds
    cannot fill the gap are skipped, so each leader scans only a few rules of a long timeline.
    """

    def build_fallback_expr(level: int, candidates: str, initial: str) -> str:
        acc, candidate = f"won{level}", f"older{level}"
        start = f"element_at({acc}, -1).valid_to"
        end = f"least({candidate}.valid_to, leader.next_start)"
        segment = f"struct({start} AS valid_from, {end} AS valid_to, {candidate}.rule AS rule)"
        extended = (
            build_fallback_expr(level - 1, f"{candidate}.members", acc)
            if level
            else f"array_append({acc}, {segment})"
        )
        merge_expr = f"IF({candidate}.valid_from <= leader.valid_from AND {start} < {end}, {extended}, {acc})"
        return (
            f"aggregate({candidates}, {initial}, ({acc}, {candidate}) -> {merge_expr})"
        )

    leader_segment = """array(struct(
        leader.valid_from AS valid_from,
        least(leader.valid_to, leader.next_start) AS valid_to,
        leader.rule AS rule))
    """
    fallbacks = "IF(leader.valid_to < leader.next_start, standby, array())"
    segments = build_fallback_expr(_FALLBACK_TREE_DEPTH, fallbacks, leader_segment)
    return f"inline(flatten(transform(leaders, leader -> {segments})))"


def _drop_shadowed_rules(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rules that are fully covered by a higher-priority rule with the same start date.

    These rules never take effect. The output size per key is bounded by its distinct dates rather
    than its input row count.
    """
    deduplicated = summarize(ranges, [*keys, *SEGMENT_COLUMNS], rule="max(rule)")
    higher_priority_window = over(
        [*keys, "valid_from"], "rule DESC", ROWS_BEFORE_CURRENT
    )
    with_coverage = extend(
        deduplicated,
        covered_to=f"coalesce(max(valid_to) {higher_priority_window}, valid_from)",
    )
    return with_coverage.filter("valid_to > covered_to").drop("covered_to")


def build_coverage_segments(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count active rules (``n_rules``) per segment, from each key's first start to its last end."""
    deltas = get_rule_ranges(rules, keys).selectExpr(
        *keys, "stack(2, valid_from, 1, valid_to, -1) AS (day, step)"
    )
    segments = project(
        preaggregate_hot_keys_by_day(deltas, keys),
        *keys,
        valid_from="day",
        valid_to=f"lead(day) {over(keys, 'day')}",
        n_rules=f"sum(step) {over(keys, 'day', ROWS_THROUGH_CURRENT)}",
    )
    return segments.filter("valid_from < valid_to")


def overlay_segments(layers: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine layers of segments, splitting them at every segment boundary.

    Each layer becomes a struct column of its value columns, null where it has no segment.
    """

    def explode_boundaries(name: str, segments: DataFrame) -> DataFrame:
        value = struct_of(
            *(c for c in segments.columns if c not in (*keys, *SEGMENT_COLUMNS))
        )
        boundaries = segments.selectExpr(
            "*", "posexplode(array(valid_to, valid_from)) AS (opens, day)"
        )
        state = struct_of(f"IF(opens = 1, {value}, NULL) AS value")
        return project(boundaries, *keys, "day", "opens", **{name: state})

    running_window = over(keys, "day, opens", ROWS_THROUGH_CURRENT)
    overlaid = project(
        union_all(
            explode_boundaries(name, segments) for name, segments in layers.items()
        ),
        *keys,
        valid_from="day",
        valid_to=f"lead(day) {over(keys, 'day, opens')}",
        **{name: f"(last({name}, true) {running_window}).value" for name in layers},
    )
    return overlaid.filter("valid_from < valid_to")


def fill_gaps(
    segments: DataFrame, keys: Sequence[str], start_dates: DataFrame
) -> DataFrame:
    """Fill date gaps in ``segments`` with segments whose value columns are null.

    ``start_dates`` gives each key's first day as ``valid_from``. The result covers every day from
    that date onward.
    """
    value_columns = [
        name for name in segments.columns if name not in (*keys, *SEGMENT_COLUMNS)
    ]
    with_start_dates = union_all([segments, extend(start_dates, valid_to="valid_from")])
    next_start = (
        f"lead(valid_from, 1, {END_OF_TIME}) {over(keys, 'valid_from, valid_to')}"
    )
    exploded = extend(
        extend(with_start_dates, next_from=next_start),
        is_gap="explode(array(false, true))",
    )
    filled = project(
        exploded,
        *keys,
        **{name: f"IF(is_gap, NULL, {name})" for name in value_columns},
        valid_from="IF(is_gap, valid_to, valid_from)",
        valid_to="IF(is_gap, next_from, valid_to)",
    )
    return filled.filter("valid_from < valid_to")
