"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Spark splits benchmark questions and answers into sliding windows (n-grams) of normalized words. An
automaton matches them all in one scan of each normalized text; matches map back to original offsets.
"""

import string
from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    translate,
)

from feeline.frames import summarize, union_all
from feeline.llm.arrays import (
    LOWER_ASCII,
    SPACE,
    find_continuation_bytes,
    merge_intervals,
    join_bytes,
)
from feeline.llm.columns import ALPHANUMERIC_WORD, let, text_of, extract_words
from feeline.llm.phrase_filter import PhraseBloomFilter
from feeline.llm.runtime import MIN_HOT_DOCUMENTS, with_arrow_columns
from feeline.operators.skew import join_lookup
from feeline.sources.scratch import stage_to_parquet

_PASSAGES_TYPE = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, passages {_PASSAGES_TYPE}"
)
_PRIOR_FINDINGS_TYPE = f"struct<item_ids: array<string>, passages: {_PASSAGES_TYPE}>"
# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in LOWER_ASCII
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_percent: int = 5,
    windows_per_pass: int = 50_000,
) -> DataFrame:
    """Annotate each document with the benchmark passages it contains.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each of an
    item's ``item_text_cols`` (e.g. question and answer) is split into sliding windows of
    ``window_words`` words. A shorter text yields one window and a text without words yields none.

    Adds ``n_words``; ``n_hit``, the number of words covered by any match; ``item_ids``, sorted as
    strings; ``passages``, the matched spans as end-exclusive word and code point offsets into the
    original text; and ``contaminated``, true if there is a match and at least ``min_hit_percent``
    percent of the words are covered. Existing columns with these names are replaced. Null text has
    no words. Duplicate documents get the same result, benchmark rows sharing an item id form one
    item, and a null item id is treated as ''.

    An automaton uses about 4 KB per window in each Python worker. A benchmark with more than
    ``windows_per_pass`` windows is split across multiple passes, with the same result. All passes
    but the last read only the texts that pass a Bloom filter of their windows, so a text without
    a match is usually scanned just twice, regardless of the number of passes.
    """
    windows = stage_to_parquet(
        _windows(benchmark, item_id_col, item_text_cols, window_words)
    )
    n_passes = max(1, -(-windows.count() // windows_per_pass))
    *prior_passes, last_pass = (
        windows.filter(f"pmod(xxhash64(words, item_id), {n_passes}) = {pass_idx}")
        for pass_idx in range(n_passes)
    )
    text = text_of(text_col)
    findings = (
        _scan_multi_pass(prior_passes, last_pass, docs, text)
        if prior_passes
        else _scan(last_pass, docs, text)
    )
    return findings.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def _windows(
    benchmark: DataFrame, id_col: str, text_cols: Sequence[str], size: int
) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, size), " ")
        )

    texts = benchmark.select(
        text_of(id_col).alias("item_id"),
        explode(array(*map(text_of, text_cols))).alias("text"),
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    windows = explode(let(extract_words(lowercased, ALPHANUMERIC_WORD), build_windows))
    return (
        texts.select(windows.alias("words"), "item_id").filter("words != ''").distinct()
    )


def _scan(
    windows: DataFrame,
    docs: DataFrame,
    text: Column,
    prior_findings: Column | None = None,
) -> DataFrame:
    """Scan the documents once for ``windows`` and merge the matches with ``prior_findings``."""
    scanner = docs.sparkSession.sparkContext.broadcast(_Scanner(windows.collect()))
    prior_findings = (
        lit(None).cast(_PRIOR_FINDINGS_TYPE)
        if prior_findings is None
        else prior_findings
    )
    return with_arrow_columns(
        docs,
        lambda *inputs: scanner.value.scan(*inputs),
        _FINDINGS_SCHEMA,
        text,
        prior_findings,
    )


def _scan_multi_pass(
    prior_passes: Sequence[DataFrame],
    last_pass: DataFrame,
    docs: DataFrame,
    text: Column,
) -> DataFrame:
    """Stage the prior passes' findings for each distinct text, then merge them in the last pass."""
    keyed_docs = docs.select(struct("*"), text, sha2(text, 256)).toDF(
        "doc", "text", "key"
    )
    candidates = _stage_candidates(prior_passes, keyed_docs.select("key", "text"))
    hits = union_all(
        stage_to_parquet(
            findings.filter("n_hit > 0")
            .select("key", "item_ids", "passages")
            .distinct()
        )
        for findings in (
            _scan(windows, candidates, col("text")) for windows in prior_passes
        )
    )
    prior_findings = summarize(
        hits,
        ["key"],
        item_ids="flatten(collect_list(item_ids))",
        passages="flatten(collect_list(passages))",
    )
    joined = join_lookup(
        keyed_docs, prior_findings, "key", "to_json(doc)", MIN_HOT_DOCUMENTS
    )
    findings = _scan(last_pass, joined, col("text"), struct("item_ids", "passages"))
    added_cols = findings.drop(*keyed_docs.columns).columns
    passthrough_cols = (
        col("doc")[name].alias(name) for name in docs.drop(*added_cols).columns
    )
    return findings.select(*passthrough_cols, *added_cols)


def _stage_candidates(passes: Sequence[DataFrame], df: DataFrame) -> DataFrame:
    """Stage the rows whose ``text`` may contain a window from any pass, using a Bloom filter."""
    bloom_filter = PhraseBloomFilter(union_all(passes).count(), _NORMALIZATION_TABLE)
    for windows in passes:
        bloom_filter.add(windows.select("words").toArrow()["words"].combine_chunks())
    filter_bc = df.sparkSession.sparkContext.broadcast(bloom_filter)
    flagged = with_arrow_columns(
        df,
        lambda texts: [filter_bc.value.may_occur_in(texts)],
        "suspect boolean",
        col("text"),
    )
    return stage_to_parquet(flagged.filter("suspect").drop("suspect"))


class _Scanner:
    """Window matcher, broadcast as a list of windows. Each worker lazily builds the automaton once."""

    def __init__(self, windows: Sequence[tuple[str, str]]):
        items_by_window: dict[str, list[str]] = {}
        for words, item_id in windows:
            items_by_window.setdefault(words, []).append(item_id)
        self._windows = list(items_by_window)
        self._items = list(items_by_window.values())
        self._sizes = np.array(
            [words.count(" ") + 1 for words in items_by_window], np.int64
        )

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> list:
        content, text_offsets = join_bytes(texts, b" ")
        data = np.frombuffer(content.translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = data != SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        # Collapse consecutive spaces, so word i lies between spaces i and i + 1.
        normalized = data[np.append(True, in_word[1:] | in_word[:-1])]
        space_offsets = np.flatnonzero(normalized == SPACE)
        haystack = normalized.tobytes().decode("latin-1")
        word_offsets = np.searchsorted(starts, text_offsets).tolist()

        rows = []
        for row, row_findings in enumerate(prior_findings.to_pylist()):
            first, end = word_offsets[row : row + 2]
            match_ends, window_ids = self._matches(
                haystack[space_offsets[first] : space_offsets[end] + 1]
            )
            prior = (
                row_findings
                if row_findings and row_findings["passages"]
                else {"item_ids": [], "passages": []}
            )
            if not len(window_ids) and not prior["passages"]:
                rows.append((end - first, 0, [], []))
                continue
            end_words = (
                np.searchsorted(space_offsets, space_offsets[first] + match_ends)
                - first
            )
            prior_spans = [
                (passage["first_word"], passage["end_word"])
                for passage in prior["passages"]
            ]
            spans = np.column_stack([end_words - self._sizes[window_ids], end_words])
            span_starts, span_ends = merge_intervals(
                *np.vstack([spans, *prior_spans]).T
            )
            text_start = text_offsets[row] + 1
            bounds = (
                np.array([starts[first + span_starts], ends[first + span_ends - 1]])
                - text_start
            )
            bounds -= np.searchsorted(
                find_continuation_bytes(data[text_start : text_offsets[row + 1]]),
                bounds,
            )
            item_ids = set(
                chain(
                    prior["item_ids"], *(self._items[w] for w in np.unique(window_ids))
                )
            )
            passages = list(
                zip(span_starts.tolist(), span_ends.tolist(), *bounds.tolist())
            )
            rows.append(
                (
                    end - first,
                    int((span_ends - span_starts).sum()),
                    sorted(item_ids),
                    passages,
                )
            )
        return list(zip(*rows))

    def _matches(self, text: str) -> np.ndarray:
        """Return a 2 x N array of each match's trailing space offset and window index."""
        matches = chain.from_iterable(
            self._automaton.iter(text) if self._windows else []
        )
        return np.fromiter(matches, np.int64).reshape(-1, 2).T

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, words in enumerate(self._windows):
            automaton.add_word(f" {words} ".encode().decode("latin-1"), window_id)
        automaton.make_automaton()
        return automaton
