"""Tests that byte-level BPE produces the same token ids as tiktoken and decodes them losslessly."""

import base64
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feeline.llm import inputs, jobs
from feeline.llm.bpe import BytePairCodec, decode_ids, encode_texts
from feeline.llm.pretokens import STANDARD_SPLIT_PATTERN, pretokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    generate_unicode_coverage_texts,
    collect_sorted,
    read_sample_texts,
    write_tables,
)

ALPHABET = " \n\t\xa0\N{IDEOGRAPHIC SPACE}'stredvlm1½é漢!😀"
EDGE_CASE_TEXTS_STRATEGY = st.lists(st.text(ALPHABET, max_size=25), max_size=4)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(inputs.vocabulary_path(inputs.RANK_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(inputs.vocabulary_path(inputs.RANK_VOCABULARY)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "t", pat_str=STANDARD_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(EDGE_CASE_TEXTS_STRATEGY)
@settings(max_examples=500, deadline=None, database=None)
def test_pretokenize_fast_path_matches_regex(texts):
    column = pa.array(texts, pa.string())
    actual = pretokenize(column)
    expected = pretokenize(column, f"(?:{STANDARD_SPLIT_PATTERN})")
    assert actual.distinct.take(actual.index) == expected.distinct.take(expected.index)
    assert actual.offsets.tolist() == expected.offsets.tolist()


@given(
    EDGE_CASE_TEXTS_STRATEGY
    | st.lists(st.text("ab", min_size=200, max_size=600), max_size=2)
)
@settings(max_examples=60, deadline=None, database=None)
def test_merges_match_tiktoken(codec, library, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_unicode_splitting_matches_tiktoken(codec, library):
    texts = generate_unicode_coverage_texts()
    expected = pa.array(map(library.encode_ordinary, texts), pa.list_(pa.int32()))
    assert codec.encode(pa.array(texts)).equals(expected)


def test_merge_ties_resolve_leftmost_and_exact_vocabulary_matches_are_not_split():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    token_ids = BytePairCodec(ranks).encode(pa.array(["aaa", "xyz", "xyzx"]))
    assert token_ids.to_pylist() == [[256, 97], [257], list(b"xyzx")]


def test_round_trip_job_reports_token_counts_and_digests(
    spark, tmp_path, data_dir, library
):
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(data_dir)]
    input_dir = write_tables(tmp_path, documents=make_document_table(texts))
    for row, text in zip(
        collect_sorted(jobs.byte_pair_round_trip(spark, input_dir)), texts, strict=True
    ):
        token_ids = library.encode_ordinary(text or "")
        assert row["n_tokens"] == len(token_ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest()
        )
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )


def test_token_ids_decode_to_original_text(spark, codec):
    encoded_df = encode_texts(make_documents_df(spark, EDGE_CASE_TEXTS), codec)
    decoded_texts = [
        row["decoded"].decode() for row in collect_sorted(decode_ids(encoded_df, codec))
    ]
    assert decoded_texts == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_skips_null_and_unknown_ids(spark, codec, library):
    (valid_id,) = library.encode_ordinary("a")
    rows = [(0, None), (1, [None, -1, valid_id, 10**6])]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), codec
    )
    assert [row["decoded"] for row in collect_sorted(decoded_df)] == [b"", b"a"]
