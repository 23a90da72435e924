"""Model tests: holdout performance, data leakage, and recovery of injected effects."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from random import Random

import numpy as np
import pandas as pd
import pytest

from feeline.models import churn
from feeline.models.conversion import ConversionModel
from feeline.models.logistic import LogisticModel
from feeline.plans import modelling
from feeline.plans.inputs import read_changes
from feeline.plans.inputs_sql import DATED_CHANGES, build_ranking_cte
from feeline.sources.schemas import CUSTOMER_CONTRACTS, PAYMENTS
from tests.compare import assert_matches_sql, run_sql
from tests.hostile import generate_adversarial_tables
from tests.tables import checkout, build_rate_change_rules, payment, rule, write_inputs

CUTOFF_DATE = date(2024, 1, 1)
VALID_CHECKOUTS_SQL = (
    "(SELECT DISTINCT * FROM checkouts WHERE outcome IS NOT NULL AND amount > 0)"
)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def log_loss(probabilities: pd.Series, labels: pd.Series) -> float:
    return -np.log(probabilities.where(labels, 1 - probabilities)).mean()


def is_before_cutoff(day: date | None) -> bool:
    return day is None or day < CUTOFF_DATE


def test_churn_model_outperforms_change_count_baseline(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.1")
    scored_df = modelling.churn_risk_model(spark, input_dir, str(tmp_path))
    eligible_sql = f"""
        SELECT customer_id, count(*) FILTER (year(starts_at) = 2023) AS n_changes,
               ifnull(year(closed_on) = 2024, false) AS churned
        FROM customer_contracts LEFT JOIN {DATED_CHANGES} USING (customer_id)
        WHERE year(contract_start) < 2024 AND ifnull(year(closed_on), 2024) >= 2024 GROUP BY ALL
    """
    assert_matches_sql(scored_df.drop("risk"), eligible_sql, input_dir)
    scored_pdf = scored_df.toPandas()
    baseline_auc = area_under_curve(scored_pdf.n_changes, scored_pdf.churned)
    assert area_under_curve(scored_pdf.risk, scored_pdf.churned) > baseline_auc

    loaded_model = LogisticModel.load(spark, f"{tmp_path}/churn_risk_model")
    changes_df, contracts_df, payments_df = read_changes(
        spark, input_dir, CUSTOMER_CONTRACTS, PAYMENTS
    )
    rescored_pdf = churn.score(
        churn.build_churn_dataset(2024, contracts_df, changes_df, payments_df),
        loaded_model,
    ).toPandas()
    assert sorted(rescored_pdf.risk) == pytest.approx(sorted(scored_pdf.risk))


def test_churn_model_does_not_leak_prediction_year_data(spark, hostile_dir, tmp_path):
    tables = generate_adversarial_tables(seed=1)
    censored_dir = write_inputs(
        tmp_path,
        payments=[
            row for row in tables["payments"] if is_before_cutoff(row["payment_date"])
        ],
        custom_pricing=[
            row | {"ends_at": None}
            for row in tables["custom_pricing"]
            if is_before_cutoff(row["starts_at"])
        ],
        customer_contracts=[
            row if is_before_cutoff(row["closed_on"]) else row | {"closed_on": None}
            for row in tables["customer_contracts"]
        ],
    )
    full_scores, censored_scores = (
        {
            row.customer_id: row.risk
            for row in modelling.churn_risk_model(spark, input_dir).collect()
        }
        for input_dir in (hostile_dir, censored_dir)
    )
    assert full_scores and full_scores == pytest.approx(censored_scores)
    assert all(0 < risk < 1 for risk in full_scores.values())


def test_conversion_model_outperforms_method_average_baseline(
    spark, data_dir, tmp_path
):
    input_dir = str(data_dir / "sf0.01")
    scored_df = modelling.conversion_model(spark, input_dir, str(tmp_path))
    holdout_sql = f"""{build_ranking_cte(VALID_CHECKOUTS_SQL, "checkout_date")}
        SELECT checkout_id, ifnull(fixed_rate, 0.0) AS fixed_rate,
               ifnull(variable_rate, 0.0) AS variable_rate, outcome = 'paid' AS paid,
               (count(*) FILTER (paid AND year(checkout_date) < 2024) OVER method + 1)
                   / (count(*) FILTER (year(checkout_date) < 2024) OVER method + 2) AS baseline
        FROM facts LEFT JOIN winners USING (fact_id)
        WINDOW method AS (PARTITION BY payment_method_id)
        QUALIFY year(checkout_date) >= 2024
    """
    expected_sql = f"SELECT * EXCLUDE baseline FROM ({holdout_sql})"
    assert_matches_sql(scored_df.drop("p_paid"), expected_sql, input_dir)
    baseline_pdf = (
        run_sql(holdout_sql, input_dir).select(["checkout_id", "baseline"]).to_pandas()
    )
    scored_pdf = scored_df.toPandas().merge(baseline_pdf)
    assert log_loss(scored_pdf.p_paid, scored_pdf.paid) < log_loss(
        scored_pdf.baseline, scored_pdf.paid
    )

    offers_df = spark.sql("""
        SELECT 'card_credit' AS payment_method_id, 50BD AS amount, 0.25BD AS fixed_rate,
               explode(array(0.02BD, 0.03BD)) AS variable_rate
    """)
    loaded_model = ConversionModel.load(spark, f"{tmp_path}/conversion_model")
    low_rate_offer, high_rate_offer = (
        loaded_model.score(offers_df).orderBy("variable_rate").collect()
    )
    assert low_rate_offer.p_paid > high_rate_offer.p_paid


def test_conversion_model_does_not_leak_holdout_labels(spark, hostile_dir, tmp_path):
    tables = generate_adversarial_tables(seed=1)
    tables["checkouts"] = [
        (
            row
            if is_before_cutoff(row["checkout_date"]) or not row["outcome"]
            else row | {"outcome": "fraud"}
        )
        for row in tables["checkouts"]
    ]
    original_scores, altered_scores = (
        {
            row.checkout_id: row.p_paid
            for row in modelling.conversion_model(spark, input_dir).collect()
        }
        for input_dir in (hostile_dir, write_inputs(tmp_path, **tables))
    )
    assert original_scores and original_scores == pytest.approx(altered_scores)
    assert all(0 < probability < 1 for probability in original_scores.values())


def test_segmentation_assigns_customers_to_nearest_centroid(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    segments_df = modelling.pricing_behaviour_segments(spark, input_dir)
    profiles_sql = f"""
        SELECT customer_id, count(*) AS n_changes, avg((variable_delta > 0)::INT) AS rise_share,
               avg((abs(variable_delta) > 0.002)::INT) AS large_share
        FROM {DATED_CHANGES} GROUP BY ALL
    """
    assert_matches_sql(segments_df.drop("cluster"), profiles_sql, input_dir)
    pdf = segments_df.toPandas()
    features = np.column_stack([np.log(pdf.n_changes), pdf.rise_share, pdf.large_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        == pdf.cluster
    ).all()


@pytest.mark.parametrize("sizes", [[2], [2, 2], [1, 1, 3]], ids=str)
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, sizes):
    rate_changes = [
        str(profile - 1) for profile, size in enumerate(sizes) for _ in range(size)
    ]
    input_dir = write_inputs(
        tmp_path, custom_pricing=build_rate_change_rules(rate_changes)
    )
    clusters = modelling.pricing_behaviour_segments(spark, input_dir).toPandas().cluster
    assert sorted(clusters.value_counts()) == sizes


@pytest.mark.parametrize(
    "job",
    [
        modelling.churn_risk_model,
        modelling.conversion_model,
        modelling.pricing_behaviour_segments,
        modelling.price_change_causal_effect,
        modelling.post_change_anomalies,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path)).collect() == []


def test_causal_estimate_recovers_injected_effect_despite_trend_and_churn(
    spark, tmp_path
):
    rng, ids = Random(3), count()
    payments, checkouts, custom_rules = [], [], []
    for index in range(240):
        customer_id = str(index)
        treatment_month = rng.randrange(4, 10) if index % 2 else 99
        if index % 2:
            custom_rules.append(
                rule(
                    index,
                    customer_id,
                    date(2023, treatment_month, 10),
                    None,
                    "0.1",
                    "0.03",
                )
            )
        base_volume = rng.uniform(100, 10_000)
        for month in range(1, 13):
            day = date(2023, month, 20)
            is_treated = month >= treatment_month
            volume = (
                base_volume
                * 1.1**month
                * (0.8 if is_treated else 1)
                * rng.uniform(0.9, 1.1)
            )
            payments.append(payment(None, customer_id, day, f"{volume:.2f}"))
            for _ in range(10):
                is_paid = rng.random() < 0.9 - 0.02 * month - (0.2 if is_treated else 0)
                checkouts.append(
                    checkout(
                        next(ids), customer_id, day, "paid" if is_paid else "declined"
                    )
                )
    churned_contracts = [
        {"customer_id": f"x{n}", "closed_on": date(2023, 4 + n % 5, 1)}
        for n in range(60)
    ]
    for contract in churned_contracts:
        active_months = range(1, contract["closed_on"].month)
        payments += [
            payment(None, contract["customer_id"], date(2023, m, 20))
            for m in active_months
        ]
    input_dir = write_inputs(
        tmp_path,
        payments=payments,
        checkouts=checkouts,
        customer_contracts=churned_contracts,
        custom_pricing=custom_rules,
        default_pricing=[rule(1, None, "2020-01-01", None, "0.1", "0.02")],
    )
    estimates_df = modelling.price_change_causal_effect(
        spark, input_dir, confidence=0.99
    )
    overall = {
        row.outcome: row
        for row in estimates_df.where("payment_method_id IS NULL").collect()
    }

    def to_symmetric_growth(ratio):
        return 2 * (ratio - 1) / (ratio + 1)

    for outcome, true_effect in (
        ("volume", to_symmetric_growth(0.8 * 1.21) - to_symmetric_growth(1.21)),
        ("conversion", -0.2),
    ):
        assert overall[outcome].n_treated == 120
        assert overall[outcome].ci_low < true_effect < overall[outcome].ci_high < 0


def test_injected_anomalies_are_flagged_with_correct_signal(spark, tmp_path):
    rng = Random(5)
    ids = count()
    changed_on = date(2024, 6, 1)
    payments, checkouts, custom_rules = [], [], []
    for customer_id in [
        "fraud",
        "refunds",
        "volume",
        "margin",
        *(f"calm {n}" for n in range(20)),
    ]:
        new_rate = "0.001" if customer_id == "margin" else "0.0301"
        custom_rules.append(
            rule(next(ids), customer_id, "2024-01-01", None, "0.1", "0.03")
        )
        custom_rules.append(
            rule(next(ids), customer_id, changed_on, None, "0.1", new_rate)
        )
        for offset in range(-30, 30):
            day = changed_on + timedelta(offset)
            scenario = customer_id if offset >= 0 else None
            # Volume doubles market-wide, which must not count as a customer-level anomaly.
            for _ in range(1 if scenario == "volume" else 8 if scenario else 4):
                payments.append(
                    payment(None, customer_id, day, Decimal(rng.randrange(80, 120)))
                )
                is_fraud = rng.random() < (0.4 if scenario == "fraud" else 0.01)
                checkouts.append(
                    checkout(
                        next(ids), customer_id, day, "fraud" if is_fraud else "paid"
                    )
                )
            if scenario == "refunds":
                payments += [payment(None, customer_id, day, "-10")] * 3
    cost = {
        "cost_id": 1,
        "payment_method_id": "card",
        "starts_at": "2024-01-01",
        "fixed_cost": "1",
    }
    input_dir = write_inputs(
        tmp_path,
        payments=payments,
        checkouts=checkouts,
        custom_pricing=custom_rules,
        method_costs=[cost],
    )
    scores = modelling.post_change_anomalies(spark, input_dir).collect()
    assert len(scores) == 24
    flagged = {row.customer_id: row.main_signal for row in scores if row.is_anomaly}
    assert flagged == {
        signal: signal for signal in ("fraud", "refunds", "volume", "margin")
    }


def test_anomaly_scores_aggregate_across_methods_and_are_null_without_signals(
    spark, tmp_path
):
    payments = [
        payment(None, "0", day, method="other") for day in ("2024-01-20", "2024-02-10")
    ]
    cost = {"cost_id": 1, "payment_method_id": "other", "starts_at": "2024-01-01"}
    input_dir = write_inputs(
        tmp_path,
        payments=payments,
        custom_pricing=build_rate_change_rules(["1", "1"]),
        method_costs=[cost],
    )
    scores_df = modelling.post_change_anomalies(spark, input_dir).orderBy("customer_id")
    actual_df = scores_df.select(
        "n_signals", "margin_score", "anomaly_score", "is_anomaly"
    )
    assert actual_df.collect() == [(3, 0, 0, False), (0, None, None, None)]


def test_causal_estimate_counts_excluded_treated_episodes(spark, tmp_path):
    active_months = {"alone": (1, 2, 4), "leaves": (1, 2), "quiet": (1,)}
    input_dir = write_inputs(
        tmp_path,
        payments=[
            payment(None, customer_id, date(2023, m, 5))
            for customer_id in active_months
            for m in active_months[customer_id]
        ],
        custom_pricing=[
            rule(n, customer_id, "2023-03-10", None, "1", "0")
            for n, customer_id in enumerate(active_months)
        ],
        default_pricing=[rule(1, None, "2020-01-01", None, "0", "0")],
        customer_contracts=[{"customer_id": "leaves", "closed_on": "2023-04-01"}],
    )
    estimates_df = modelling.price_change_causal_effect(spark, input_dir)
    row = estimates_df.where("outcome = 'volume' AND payment_method_id IS NULL").first()
    assert (row.n_treated, row.n_unmatched, row.n_departed, row.n_unmeasured) == (
        0,
        1,
        1,
        1,
    )
    assert row.effect is None
