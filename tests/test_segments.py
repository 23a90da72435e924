"""Test segments and range joins against a brute-force daily search over random timelines."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest

from feeline.operators.intervals import CyclicDateBins, join_point_in_range
from feeline.operators.segments import (
    build_coverage_segments,
    get_rule_ranges,
    build_effective_segments,
)

DAYS = [date(1969, 12, 12) + timedelta(n) for n in range(45)]
KEYS = range(120)


@pytest.fixture(scope="module")
def timelines():
    """Generate (starts_at, pricing_id, ends_at) versions per key, from sparse to dense."""
    rng = Random(7)

    def make_version(pricing_id):
        start = rng.choice(DAYS[:30])
        return (
            start,
            pricing_id,
            start + timedelta(rng.choice([-1, 0, 1, 1, 2, 3, 5, 8, 14])),
        )

    return {key: [make_version(n) for n in range(1 + key // 3)] for key in KEYS}


@pytest.fixture
def rules(spark, timelines):
    rows = [
        (key, *version) for key, versions in timelines.items() for version in versions
    ]
    return spark.createDataFrame(
        rows, "key INT, starts_at DATE, pricing_id LONG, ends_at DATE"
    )


def get_active_versions(versions, day):
    return [version for version in versions if version[0] <= day < version[2]]


def test_segments_are_maximal_runs_of_the_effective_rule(rules, timelines, as_if_large):
    expected = []
    for key, versions in timelines.items():
        rule_by_day = {
            day: max(get_active_versions(versions, day), default=None) for day in DAYS
        }
        for effective_rule, run in groupby(DAYS, rule_by_day.get):
            days = list(run)
            if effective_rule:
                expected.append(
                    (key, days[0], days[-1] + timedelta(1), *effective_rule[:2])
                )
    assert (
        sorted(map(tuple, build_effective_segments(rules, ["key"], []).collect()))
        == expected
    )


def test_coverage_counts_active_rules(rules, timelines, as_if_large):
    actual = [
        (row.key, day, row.n_rules)
        for row in build_coverage_segments(rules, ["key"])
        .filter("n_rules > 0")
        .collect()
        for day in DAYS
        if row.valid_from <= day < row.valid_to
    ]
    expected = [
        (key, day, len(get_active_versions(timelines[key], day)))
        for key in KEYS
        for day in DAYS
    ]
    assert sorted(actual) == [entry for entry in expected if entry[2]]


@pytest.mark.parametrize(
    "wheel",
    [
        CyclicDateBins(1, 3),
        CyclicDateBins(4, 2),
        CyclicDateBins(7, 64),
        CyclicDateBins(1000, 1),
    ],
    ids=str,
)
def test_range_join_matches_each_range_once_for_any_binning(
    spark, rules, timelines, wheel
):
    points = spark.createDataFrame(
        [(k, day) for k in KEYS for day in DAYS], "key INT, day DATE"
    )
    ranges = get_rule_ranges(rules, ["key"], "pricing_id")
    joined = join_point_in_range(points, "day", ranges, ["key"], wheel, "r_")
    expected = [
        (k, d, v[1])
        for k in KEYS
        for d in DAYS
        for v in get_active_versions(timelines[k], d)
    ]
    assert (
        sorted(map(tuple, joined.select("key", "day", "r_pricing_id").collect()))
        == expected
    )


@pytest.mark.parametrize("growth", [0, -1], ids=["equal ends", "nested"])
def test_segments_handle_long_timeline_with_many_promotions(spark, growth):
    n_rules, origin = 80_000, date(2000, 1, 1)
    rules = spark.range(n_rules).selectExpr(
        "0 AS key",
        "id AS pricing_id",
        f"DATE'{origin}' + int(id) AS starts_at",
        f"DATE'{origin}' + int(IF(id % 100 = 50, id + 1, 90000 + {growth} * id div 40)) AS ends_at",
    )
    end_offsets = [(row.ends_at - origin).days for row in rules.collect()]
    expected, rule_stack = [], []
    for day in range(max(end_offsets)):
        rule_stack.extend([day] if day < n_rules else [])
        while end_offsets[rule_stack[-1]] <= day:
            rule_stack.pop()
        expected.append(rule_stack[-1])
    segments = sorted(build_effective_segments(rules, ["key"], []).collect())
    assert [
        s.pricing_id for s in segments for _ in range((s[2] - s[1]).days)
    ] == expected
