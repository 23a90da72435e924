"""Test payment quality checks against a brute-force search over all rules."""

from decimal import Decimal
from random import Random

from feeline.plans import quality
from tests.tables import payment, rule, write_inputs


def test_fee_range_matches_brute_force_for_thousands_of_tied_rules(spark, tmp_path):
    rng = Random(3)
    rates = [
        [Decimal(rng.randint(-9999, 9999)) / 10_000 for _ in range(2)]
        for _ in range(5000)
    ]
    volumes = [
        Decimal(volume)
        for volume in ("-900", "-1", "-0.3", "0", "0.01", "1", "2.5", "900")
    ]
    input_dir = write_inputs(
        tmp_path,
        custom_pricing=[
            rule(n, "A", "2024-01-01", None, *rate_pair)
            for n, rate_pair in enumerate(rates)
        ],
        payments=[
            payment(str(volume), "A", "2024-02-01", volume) for volume in volumes
        ],
    )
    rows = quality.qc_ambiguous_matches(spark, input_dir).collect()
    assert sorted(row.total_volume for row in rows) == volumes
    for row in rows:
        fees = [fixed + variable * row.total_volume for fixed, variable in rates]
        assert (row.n_finalists, row.low_fee, row.high_fee) == (
            len(rates),
            min(fees),
            max(fees),
        )
