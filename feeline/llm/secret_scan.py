"""Detect and redact credentials using a single DFA for all rules.

One pass over the bytes finds the match start positions for every rule. Small per-rule DFAs then
run forward from only those positions to determine where each secret starts and ends.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feeline.llm.arrays import (
    to_list_array,
    find_continuation_bytes,
    merge_intervals,
    join_bytes,
)
from feeline.llm.automata import SEPARATOR, compile_matcher, compile_start_finder
from feeline.llm.columns import named, text_of
from feeline.llm.runtime import with_arrow_columns

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule matching ``secret`` directly after ``context``. Both are regexes over UTF-8 bytes.

    A rule's matches are leftmost-longest and non-overlapping. A match whose secret is shorter than
    ``min_bytes`` is not reported, but still consumes its input. The reported span covers only the
    secret, or both the context and the secret if ``whole_match`` is set.
    """

    kind: str
    secret: str
    min_bytes: int = 1
    context: str = ""
    whole_match: bool = False


# Values assigned to sensitive names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_bytes=6,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of well-known credentials.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_bytes=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=28),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_bytes=32
    ),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", min_bytes=20, context=r"Bearer\x20+"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    The full text is scanned. Offsets are in code points and ``end`` is exclusive. A span includes
    the context only if the rule sets ``whole_match``. Spans are sorted by start, then by rule
    order, and spans from different rules may overlap. All rows are preserved, null or empty text
    yields an empty array, and an existing ``secrets`` column is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(_compile_scanner(tuple(rules)))
    return with_arrow_columns(
        docs,
        lambda texts: [scanner.value.scan(texts)],
        _SECRETS_SCHEMA,
        text_of(text_col),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Like ``find_secrets``, but also add ``redacted``, the text with each secret masked.

    Overlapping or adjacent spans are replaced by a single ``placeholder``. Null text stays null.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(_compile_scanner(tuple(rules)))

    def redact(texts: pa.Array, null_mask: pa.Array) -> list:
        secrets = scanner.value.scan(texts)
        rows = zip(texts.to_pylist(), secrets.to_pylist(), null_mask.to_pylist())
        return [
            secrets,
            [
                None if is_null else _redact_spans(*row, placeholder)
                for *row, is_null in rows
            ],
        ]

    schema = f"{_SECRETS_SCHEMA}, redacted string"
    return with_arrow_columns(
        docs, redact, schema, text_of(text_col), named(text_col).isNull()
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        if any(re.fullmatch(rule.secret, "") for rule in rules):
            raise ValueError("the pattern of a secret must not match the empty string")
        self._rules = rules
        self._starts = compile_start_finder(
            [f"({rule.context})({rule.secret})" for rule in rules]
        )
        self._parts = [
            (compile_matcher(r.context), compile_matcher(r.secret)) for r in rules
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        content, boundaries = join_bytes(texts, SEPARATOR)
        data = np.frombuffer(content, np.uint8)
        reverse_positions, rule_masks = self._starts.scan(data[::-1])
        positions, rule_masks = (
            len(data) - 1 - reverse_positions[::-1],
            rule_masks[::-1],
        )
        matches = sorted(
            (start, rule_id, end)
            for rule_id in range(len(self._rules))
            for start, end in self._spans(
                rule_id, content, positions[rule_masks >> rule_id & 1 == 1]
            )
        )
        starts, rule_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T
        doc_starts = boundaries[np.searchsorted(boundaries, starts) - 1] + 1
        continuations = find_continuation_bytes(data)
        doc_start, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (doc_starts, starts, ends)
        )
        kinds = pa.array(
            [self._rules[rule_id].kind for rule_id in rule_ids], pa.string()
        )
        spans = pa.StructArray.from_arrays(
            [kinds, start - doc_start, end - doc_start], ["kind", "start", "end"]
        )
        return to_list_array(spans, np.searchsorted(starts, boundaries))

    def _spans(
        self, rule_id: int, content: bytes, positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans for one rule, given all its candidate match start ``positions``."""
        rule, (context, secret) = self._rules[rule_id], self._parts[rule_id]
        index = 0
        while index < len(positions):
            match_start = int(positions[index])
            for start in reversed(list(context.match_ends(content, match_start))):
                if end := max(secret.match_ends(content, start), default=0):
                    break
            if end - start >= rule.min_bytes:
                yield match_start if rule.whole_match else start, end
            index = bisect_left(positions, end, index + 1)


@lru_cache(maxsize=8)
def _compile_scanner(rules: tuple[SecretRule, ...]) -> _Scanner:
    return _Scanner(rules)


def _redact_spans(text: str, spans: list[dict], placeholder: str) -> str:
    if not spans:
        return text
    starts, ends = merge_intervals(
        *([span[field] for span in spans] for field in ("start", "end"))
    )
    return placeholder.join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
