"""Document-level and host-level quality rules in pure Spark SQL.

Rule failures are aggregated per host, and each failure rate is smoothed with a beta prior fitted
to all hosts (empirical Bayes shrinkage). This keeps a few bad pages from blocking a small host,
while a large low-quality host is blocked entirely, including its passing pages.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    char_length,
    concat_ws,
    expr,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from feeline.frames import extend, summarize
from feeline.llm.columns import (
    WHITESPACE_DELIMITED_WORD,
    let,
    named,
    text_of,
    with_struct_fields,
    extract_words,
)
from feeline.llm.runtime import MIN_HOT_DOCUMENTS
from feeline.operators.skew import join_lookup
from feeline.sources.scratch import stage_to_parquet

# Each rule is a SQL predicate on the ``with_text_metrics`` columns that is true when a text fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
DEFAULT_RULES = {
    **BASE_RULES,
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
}

_WINDOW_WORDS = 5
# Prior weight bounds, in documents: at least a uniform prior, and finite if host rates are equal.
_PRIOR_WEIGHTS = (2.0, 1e6)


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, text metrics and quality check results for each input row.

    ``host_col`` contains URLs or hostnames; case and a leading "www." are ignored. ``failed_rules``
    lists the rules the text fails, and ``host_failure_rate`` is the smoothed fraction of failing
    texts on its host. ``host_blocked`` is true if that rate strictly exceeds
    ``max_host_failure_rate``. ``kept`` is true if all rules pass and the host is not blocked.

    A null text has no words. A row without a host has a null rate and is evaluated on its text
    only. Rows are not deduplicated by ID, so each duplicate is counted. Other columns are ignored.
    The text column is scanned once and never shuffled.
    """
    texts_df = docs.select(
        named(id_col).alias("doc_id"),
        _extract_host(host_col).alias("host"),
        named(text_col).alias("text"),
    )
    rule_results = array(
        *(when(expr(condition), name) for name, condition in rules.items())
    )
    failed_rules = array_compact(rule_results.cast("array<string>"))
    evaluated_df = stage_to_parquet(
        with_text_metrics(texts_df)
        .drop("text")
        .withColumn("failed_rules", failed_rules)
    )
    rates_df = host_failure_rates(evaluated_df).select("host", "host_failure_rate")
    blocked_expr = f"coalesce(host_failure_rate > {max_host_failure_rate}D, false)"
    return extend(
        join_lookup(evaluated_df, rates_df, "host", "doc_id", MIN_HOT_DOCUMENTS),
        host_blocked=blocked_expr,
        kept=f"size(failed_rules) = 0 AND NOT {blocked_expr}",
    )


def host_failure_rates(evaluated_df: DataFrame) -> DataFrame:
    """Compute ``n_documents``, ``n_failed`` and the posterior ``host_failure_rate`` per host."""
    host_counts_df = stage_to_parquet(
        summarize(
            evaluated_df.filter("host IS NOT NULL"),
            ["host"],
            n_documents="count(*)",
            n_failed="count_if(size(failed_rules) > 0)",
        )
    )
    mean, weight = _fit_beta_prior(host_counts_df)
    posterior_expr = f"(n_failed + {mean * weight}D) / (n_documents + {weight}D)"
    return extend(host_counts_df, host_failure_rate=posterior_expr)


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add metrics computed over the full text, splitting words on ASCII whitespace.

    - ``n_words``: word count.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once.

    All metrics are 0 for a null text. Existing columns with the same names are overwritten.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": char_length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def analyze_text(text: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WHITESPACE_DELIMITED_WORD)
        )
        words_and_lines = array(extract_words(text, WHITESPACE_DELIMITED_WORD), lines)
        return let(words_and_lines, lambda pair: build_metrics(text, pair[0], pair[1]))

    return with_struct_fields(docs, let(text_of(text_col), analyze_text))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Candidates are found by hash, then sorted by content to rule out collisions. In most texts all
    n-gram hashes are distinct, so sorting is skipped.
    """

    def pack_hash_and_start(ngram_hash: Column, i: Column) -> Column:
        return ngram_hash.bitwiseAND(-(2**32)) + i + 1

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        content = concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        return struct(content.alias("content"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    def count_repeats(ngram_hashes: Column) -> Column:
        packed = transform(ngram_hashes, pack_hash_and_start)
        candidates = _filter_duplicates(packed, lambda entry: shiftright(entry, 32))
        ngrams = transform(candidates, unpack_ngram)
        starts = sort_array(
            _filter_duplicates(ngrams, lambda entry: entry["content"])["start"]
        )
        all_distinct = F.size(array_distinct(ngram_hashes)) == F.size(ngram_hashes)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    word_hashes = transform(words, lambda word: xxhash64(word))
    hashes = let(word_hashes, lambda values: _window_hashes(values, _WINDOW_WORDS))
    full_window_hashes = F.slice(hashes, 1, F.size(words) - _WINDOW_WORDS + 1)
    return when(
        F.size(words) > _WINDOW_WORDS, let(full_window_hashes, count_repeats)
    ).otherwise(0)


def _window_hashes(hashes: Column, size: int) -> Column:
    """Hash the sliding window of ``size`` elements at each position; partial windows are null."""

    def combine(heads: Column, head_size: int, tails: Column) -> Column:
        return zip_with(
            heads,
            F.slice(tails, head_size + 1, F.size(tails)),
            lambda head, tail: shiftleft(head, size - head_size).bitwiseXOR(tail),
        )

    if size == 1:
        return hashes
    if size % 2:
        return combine(_window_hashes(hashes, size - 1), size - 1, hashes)
    return let(
        _window_hashes(hashes, size // 2),
        lambda halves: combine(halves, size // 2, halves),
    )


def _filter_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            ),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)


def _extract_host(col_name: str) -> Column:
    host_pattern = r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?)?(?:www\.)?([^/?#]*)"
    host = regexp_extract(lower(trim(text_of(col_name))), host_pattern, 1)
    return nullif(regexp_replace(host, r":\d*$", ""), lit(""))


def _fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta-binomial mean and weight (alpha + beta) by the method of moments.

    The weight is derived from the overdispersion of the host rates relative to a binomial model.
    """
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = host_counts_df.selectExpr(
        "count(*)",
        "sum(n_documents)",
        "sum(n_failed)",
        "sum(pow(n_documents, 2))",
        # Sum as DECIMAL so the result is independent of row order.
        "sum(CAST(pow(n_failed, 2) / n_documents AS DECIMAL(28,9)))",
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts in (0, 1, n_docs) or mean in (0, 1):
        return mean, min_weight
    dispersion = (float(squared_rates) - n_failed * mean) / (mean * (1 - mean))
    correlation = (dispersion - (n_hosts - 1)) / (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    return mean, max(min_weight, 1 / max(correlation, 1 / (max_weight + 1)) - 1)
