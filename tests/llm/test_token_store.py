"""The ORC token store holds reference token IDs in document order and supports predicate pushdown."""

import struct
import zlib

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from feeline.llm import inputs, jobs, token_store
from feeline.llm.token_store import TokenEncoder, read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    generate_unicode_coverage_texts,
    collect_sorted,
    generate_text,
    read_sample_texts,
    write_tables,
)


def reference_token_ids(texts, vocabulary=inputs.STORE_VOCABULARY):
    tokenizer = Tokenizer.from_file(inputs.vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder.from_file(inputs.vocabulary_path(inputs.STORE_VOCABULARY))


def test_stored_tokens_match_reference_tokenizer(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(data_dir),
        "".join(map(chr, range(0x800))),
    ]
    table = make_document_table(texts[::-1], range(3 * len(texts), 0, -3))
    rows = collect_sorted(
        jobs.stored_tokens(spark, write_tables(tmp_path, documents=table))
    )
    offset = 0
    for row, ids in zip(rows, reference_token_ids(texts), strict=True):
        checksum = zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2))
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            offset,
            len(ids) + 1,
            checksum,
        )
        offset += len(ids) + 1


def test_unicode_tokenization_matches_reference_tokenizer(encoder):
    texts = generate_unicode_coverage_texts()
    expected = pa.array(reference_token_ids(texts), pa.list_(pa.int32()))
    assert encoder.encode(pa.array(texts)).equals(expected)


@pytest.mark.parametrize("remembered_bytes", [0, 5000, 1 << 20])
def test_pretoken_cache_eviction_preserves_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(token_store, "_REMEMBERED_BYTES", remembered_bytes)
    encoder = TokenEncoder.from_file(inputs.vocabulary_path(inputs.STORE_VOCABULARY))
    texts = [
        "",
        *(generate_text(seed % 7, 80) for seed in range(20)),
        "",
        "word",
        "word",
    ]
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == reference_token_ids(texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    texts = [text for text in EDGE_CASE_TEXTS if text]
    vocabulary = "word_bpe_49k.json"
    encoder = TokenEncoder.from_file(inputs.vocabulary_path(vocabulary))
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        texts, vocabulary
    )


def test_shards_are_sorted_by_doc_id_and_lookups_skip_row_groups(
    spark, tmp_path, encoder, set_option
):
    doc_ids = [2 * (i * 7 % 12_000) for i in range(12_000)]
    docs_df = make_documents_df(
        spark, [generate_text(i, 20) for i in doc_ids], doc_ids
    ).repartition(4)
    small_shard_options = {"shard_bytes": 600_000, "stripe_bytes": 20_000}
    write_token_store(docs_df, str(tmp_path), encoder, end_id=2, **small_shard_options)

    files = [orc.ORCFile(path) for path in sorted((tmp_path / "tokens").glob("part-*"))]
    assert sum(file.nstripes for file in files) > len(files) > 1
    assert [
        key for file in files for key in file.read()["doc_id"].to_pylist()
    ] == sorted(doc_ids)
    rows = collect_sorted(read_token_store(spark, str(tmp_path)))
    assert [row["start"] for row in rows] == [
        0,
        *(r["start"] + r["n_tokens"] for r in rows[:-1]),
    ]

    def count_scanned_rows(doc_id):
        lookup_df = read_token_store(spark, str(tmp_path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    set_option("spark.sql.adaptive.enabled", "false")
    assert 0 < count_scanned_rows(3010) <= 1000
    # This odd ID is absent but within the min/max statistics, so only the Bloom filter can prune it.
    assert count_scanned_rows(3011) == 0


def test_null_and_duplicate_doc_ids_sort_deterministically(spark, tmp_path, encoder):
    docs_df = make_documents_df(spark, ["b", "a", "c", None], [1, 1, None, 0])
    write_token_store(docs_df, str(tmp_path), encoder, end_id=2)
    stored_ids = [
        row["ids"]
        for row in collect_sorted(read_token_store(spark, str(tmp_path)), "start")
    ]
    assert stored_ids == [[*ids, 2] for ids in reference_token_ids(["c", "", "a", "b"])]
