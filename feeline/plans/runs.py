"""Jobs that write multiple tables: input loading, the quality suites and the full pricing run."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from feeline.concurrency import map_concurrently, memoize
from feeline.frames import project, union_all
from feeline.functions.money import FEE_TOTAL, sum_or_zero
from feeline.operators import payment_checks, rule_checks
from feeline.operators.changes import change_events
from feeline.operators.columns import METHOD_KEYS, CUSTOMER_METHOD_KEYS
from feeline.operators.price_book import PriceBook
from feeline.operators.rating import RATED_PAYMENT_COLUMNS
from feeline.sources.inputs import (
    fingerprint_inputs,
    read_input,
    read_inputs,
    read_input_strict,
)
from feeline.sources.layouts import BY_PAYMENT_MONTH
from feeline.sources.schemas import (
    CUSTOM_PRICING,
    DEFAULT_PRICING,
    PAYMENTS,
    InputTable,
)
from feeline.sources.scratch import stage_to_parquet
from feeline.sources.tables import Table, resolve_output_folder, publish_table

# Table builders keyed by table name, run sequentially. Separate chains run concurrently.
type Chain = Mapping[str, Callable[[], DataFrame]]

_CORE_INPUTS = (PAYMENTS, CUSTOM_PRICING, DEFAULT_PRICING)
_SHARED_CHECK_NAMES = ("qc_custom_overlaps", "qc_custom_duplicate_starts")
# Unlisted checks default to 'warning'. An 'info' check always passes.
_SEVERITIES = {
    "qc_inverted_ranges": "error",
    "qc_custom_inverted_ranges": "error",
    "qc_noop_changes": "info",
}


def load_typed_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and write payments and both rule tables, and return their row and null counts.

    Nothing is written unless all three inputs have their declared columns.
    """
    folder = resolve_output_folder(spark, output_dir)
    inputs = {
        table.name: read_input_strict(spark, input_dir, table) for table in _CORE_INPUTS
    }

    def load_and_profile(table: InputTable) -> DataFrame:
        layout = BY_PAYMENT_MONTH if table is PAYMENTS else None
        published = publish_table(inputs[table.name], folder, table.name, layout)
        null_counts_sql = ", ".join(
            f"'{name}', count(*) - count({name})" for name in table.required
        )
        counts = project(
            published,
            table_name=f"'{table.name}'",
            nulls=f"map({null_counts_sql})",
            n="count(*)",
        )
        return project(
            counts, "table_name", "explode(nulls) AS (column_name, n_null)", n_rows="n"
        )

    profiles = map_concurrently(spark, load_and_profile, _CORE_INPUTS)
    return union_all(profiles).selectExpr(
        "table_name", "column_name", "n_rows", "n_null"
    )


def rating_quality_suite(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ten rating quality checks and write their findings and a pass/fail summary."""
    folder = resolve_output_folder(spark, output_dir)
    payments, custom, default = read_inputs(spark, input_dir, *_CORE_INPUTS)
    chains = [
        _build_payment_checks(payments, PriceBook.standard(custom, default)),
        *_build_timeline_checks(custom, only=_SHARED_CHECK_NAMES),
        *_build_price_list_checks(custom, default),
    ]
    return publish_table(
        _summarize_checks(_materialize_tables(spark, folder, chains)),
        folder,
        "rating_quality_suite",
    )


def timeline_quality_suite(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the six change detection checks and write their findings and a pass/fail summary.

    Raises ``RuntimeError`` if a version is classified as both unchanged and changed.
    """
    folder = resolve_output_folder(spark, output_dir)
    custom = read_input(spark, input_dir, CUSTOM_PRICING)
    findings = _materialize_tables(spark, folder, _build_timeline_checks(custom))
    if not rule_checks.find_noop_change_events(
        findings["qc_noop_changes"], custom
    ).isEmpty():
        raise RuntimeError("some unchanged versions are also change events")
    return publish_table(_summarize_checks(findings), folder, "timeline_quality_suite")


def qc_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the fourteen checks of both suites once; write their findings and a pass/fail summary."""
    folder = resolve_output_folder(spark, output_dir)
    payments, custom, default = read_inputs(spark, input_dir, *_CORE_INPUTS)
    chains = [
        _build_payment_checks(payments, PriceBook.standard(custom, default)),
        *_build_price_list_checks(custom, default),
        *_build_timeline_checks(custom),
    ]
    return publish_table(
        _summarize_checks(_materialize_tables(spark, folder, chains)),
        folder,
        "qc_summary",
    )


def full_pricing_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fees, change events and the findings of both quality suites; safe to restart.

    Fees and payment findings are computed in a single pass over the payments. Outputs already
    built from the same input files are not rebuilt.
    """
    folder = resolve_output_folder(spark, output_dir)
    payments, custom, default = read_inputs(spark, input_dir, *_CORE_INPUTS)
    book = PriceBook.standard(custom, default)
    get_rated_payments = memoize(
        lambda: stage_to_parquet(payment_checks.rate_with_match_counts(payments, book))
    )
    chains = [
        {
            "rate_payments": lambda: get_rated_payments().select(
                *RATED_PAYMENT_COLUMNS
            ),
            **_build_fee_check(lambda: Table(spark, f"{folder}/rate_payments").read()),
        },
        _build_match_checks(get_rated_payments),
        *_build_price_list_checks(custom, default),
        {"detect_pricing_changes": lambda: change_events(custom).drop("pricing_id")},
        *_build_timeline_checks(custom),
    ]
    outputs = _materialize_tables(
        spark, folder, chains, tag=fingerprint_inputs(spark, input_dir, *_CORE_INPUTS)
    )
    null_fee_sql = f"CAST(NULL AS {FEE_TOTAL})"
    return union_all(
        project(
            df,
            output_name=f"'{name}'",
            n_rows="count(*)",
            total_fee=(
                sum_or_zero("total_fee") if "total_fee" in df.columns else null_fee_sql
            ),
        )
        for name, df in outputs.items()
    )


def _build_timeline_checks(
    custom: DataFrame, only: Collection[str] | None = None
) -> list[Chain]:
    rules = rule_checks.select_custom_rule_columns(custom)
    checks = {
        "qc_custom_overlaps": lambda: rule_checks.find_overlapping_or_adjacent_ranges(
            custom, CUSTOMER_METHOD_KEYS
        ),
        "qc_custom_duplicate_starts": lambda: rule_checks.find_duplicate_starts(
            custom, CUSTOMER_METHOD_KEYS
        ),
        "qc_custom_inverted_ranges": lambda: rule_checks.find_inverted_ranges(rules),
        "qc_null_rates": lambda: rule_checks.find_missing_rates(rules),
        "qc_noop_changes": lambda: rule_checks.find_unchanged_versions(custom).drop(
            "pricing_id"
        ),
        "qc_custom_gaps": lambda: rule_checks.find_gaps_after_previous(
            custom, CUSTOMER_METHOD_KEYS
        ),
    }
    return [
        {name: check} for name, check in checks.items() if only is None or name in only
    ]


def _build_price_list_checks(custom: DataFrame, default: DataFrame) -> list[Chain]:
    rules = rule_checks.union_rule_sources(PriceBook.standard(custom, default))
    return [
        {
            "qc_default_overlaps": lambda: rule_checks.find_overlapping_or_adjacent_ranges(
                default, METHOD_KEYS
            )
        },
        {
            "qc_default_duplicate_starts": lambda: rule_checks.find_duplicate_starts(
                default, METHOD_KEYS
            )
        },
        {
            "qc_default_gaps": lambda: rule_checks.find_gaps_after_previous(
                default, METHOD_KEYS
            )
        },
        {"qc_inverted_ranges": lambda: rule_checks.find_inverted_ranges(rules)},
        {
            "qc_rate_bounds": lambda: rule_checks.find_out_of_bounds_rates(rules).drop(
                "src"
            )
        },
    ]


def _build_payment_checks(payments: DataFrame, book: PriceBook) -> Chain:
    """Build the three payment checks, sharing a single pass that stages only anomalous rows."""
    get_anomalies = memoize(
        lambda: stage_to_parquet(
            payment_checks.filter_anomalous_payments(
                payment_checks.rate_with_match_counts(payments, book)
            )
        )
    )
    return {
        **_build_match_checks(get_anomalies),
        **_build_fee_check(lambda: get_anomalies().select(*RATED_PAYMENT_COLUMNS)),
    }


def _build_match_checks(get_match_counts: Callable[[], DataFrame]) -> Chain:
    return {
        "qc_unpriced_payments": lambda: payment_checks.filter_unpriced(
            get_match_counts()
        ),
        "qc_multiple_matches": lambda: payment_checks.filter_overmatched(
            get_match_counts()
        ),
    }


def _build_fee_check(get_fees: Callable[[], DataFrame]) -> Chain:
    return {"qc_negative_fees": lambda: payment_checks.filter_negative_fees(get_fees())}


def _materialize_tables(
    spark: SparkSession, folder: str, chains: list[Chain], tag: str | None = None
) -> dict[str, DataFrame]:
    """Write each table not already tagged with ``tag``, then read back all tables by name."""

    def run_chain(chain: Chain) -> dict[str, DataFrame]:
        outputs = {}
        for name, build in chain.items():
            table = Table(spark, f"{folder}/{name}")
            if not table.is_at(tag):
                table.replace(build(), tag)
            outputs[name] = table.read()
        return outputs

    results = map_concurrently(spark, run_chain, chains)
    return {name: df for outputs in results for name, df in outputs.items()}


def _summarize_checks(findings: Mapping[str, DataFrame]) -> DataFrame:
    def summarize_check(name: str, df: DataFrame) -> DataFrame:
        severity = _SEVERITIES.get(name, "warning")
        return project(
            df,
            check_name=f"'{name}'",
            n_rows="count(*)",
            severity=f"'{severity}'",
            passed="true" if severity == "info" else "count(*) = 0",
        )

    return union_all(summarize_check(name, df) for name, df in findings.items())
