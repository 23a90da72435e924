"""The DFA secret scanner matches a regex reference. All credentials in these tests are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from feeline.llm import jobs
from feeline.llm.automata import compile_matcher, compile_start_finder
from feeline.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    collect_sorted,
    read_sample_texts,
    write_tables,
)

FRAGMENTS = (
    *(
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "to\N{KELVIN SIGN}en",
    ),
    *("AKIA", "Bearer", "ghp_", "eyJ", "0123456789ab", "ABCDEFGH", "abc"),
    *("=", ":", " ", "'", '"', ".", "\n", "é😀"),
)


def find_secrets_with_regex(text, rules=DEFAULT_RULES):
    matches = sorted(
        (
            match.start(0 if rule.kind == "assign" else "value"),
            rule_index,
            match.end("value"),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"{rule.context}(?P<value>{rule.secret})", text or "", re.ASCII
        )
        if len(match["value"]) >= rule.min_bytes
    )
    return [
        f"{rules[rule_index].kind}:{start}:{end}" for start, rule_index, end in matches
    ]


def test_secret_findings_match_regex_reference(spark, tmp_path, data_dir):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(data_dir),
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(300)),
        "token=" + "a" * 5000,
        "é -----BEGIN RSA PRIVATE KEY-----\n"
        + "QUJD\n" * 400
        + "-----END RSA PRIVATE KEY-----",
        f"xoxb-{'1' * 30} sk_live_{'Z' * 24} AIza{'_' * 35} eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 9}",
    ]
    input_dir = write_tables(tmp_path, documents=make_document_table(texts))
    detected_kinds = set()
    for row, text in zip(
        collect_sorted(jobs.secret_findings(spark, input_dir)), texts, strict=True
    ):
        base_spans = find_secrets_with_regex(text, DEFAULT_RULES[:3])
        assert row["spans"] == ",".join(find_secrets_with_regex(text))
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(base_spans)
        detected_kinds.update(re.findall("[a-z_]+", row["spans"]))
    assert detected_kinds == {rule.kind for rule in DEFAULT_RULES}


def test_secret_findings_assignment_span_starts_at_key_name(spark, tmp_path):
    spans = {
        "é token = " + "f" * 24: "assign:2:34,hex:10:34",
        '{"API_KEY": "abcdef"}': "assign:2:19",
        "password = abcde": "",
    }
    input_dir = write_tables(
        tmp_path, documents=make_document_table([*spans, "Bearer " + "Z" * 20])
    )
    *rows, bearer_row = collect_sorted(jobs.secret_findings(spark, input_dir))
    for row, expected in zip(rows, spans.values(), strict=True):
        assert (row["spans"], row["n_assign"]) == (expected, expected.count("assign"))
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert bearer_row["spans"] == "bearer:7:27"


def test_find_secrets_returns_expected_spans(spark):
    texts = [
        "é token = " + "f" * 24,
        "token=token = abcdefgh",
        "AKIA" + "A" * 15,
        "f" * 23,
        "f",
    ]
    expected_spans = [
        {"kind": kind, "start": 10, "end": 34} for kind in ("assign", "hex")
    ]
    actual = [
        row["secrets"]
        for row in collect_sorted(find_secrets(make_documents_df(spark, texts)))
    ]
    assert actual == [expected_spans, [], [], [], []]


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = [f"é token='{'a' * 30}' and passwd: hunter22!", "clean", "", None]
    redacted = [
        row["redacted"]
        for row in collect_sorted(redact_secrets(make_documents_df(spark, texts)))
    ]
    assert redacted == ["é token='<SECRET>' and passwd: <SECRET>!", "clean", "", None]


def test_automata_are_minimal():
    # Four states, plus a dead state for all other bytes.
    assert len(compile_matcher("(a|b)*abb|abb|(b|a)*aabb").accepts) == 5


def test_vectorized_scan_matches_sequential_scan():
    automaton = compile_start_finder(["(aa)+b", "c[ab]{2,3}"])
    data = b"b" + b"a" * 2000 + b"cabcb" + b"a" * 700
    state, expected = automaton.start, []
    for position, byte in enumerate(data):
        state = automaton.transitions[state, byte]
        if automaton.accepts[state]:
            expected.append((position, automaton.accepts[state]))
    assert list(zip(*automaton.scan(np.frombuffer(data, np.uint8)))) == expected


@pytest.mark.parametrize("pattern", [r"\bkey", "a+?", r"(a)\1", "a*"])
def test_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises((re.error, ValueError)):
        find_secrets(make_documents_df(spark, []), [SecretRule("custom", pattern)])
