"""Jobs that run a corpus operator on a table in ``input_dir``, with one report row per input row.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Vocabulary files are read from ``tokenizer_dir``, which defaults to
the TOKENIZER_DIR environment variable.
"""

import zlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feeline.frames import extend, project
from feeline.llm.arrays import pack_ids
from feeline.llm.bpe import BytePairCodec, encode_and_verify
from feeline.llm.decontamination import find_contamination
from feeline.llm.inputs import (
    PIECE_VOCABULARY,
    RANK_VOCABULARY,
    STORE_VOCABULARY,
    read_table,
    vocabulary_path,
)
from feeline.llm.jaccard import jaccard_join
from feeline.llm.language import identify_language, train_language_model
from feeline.llm.license_templates import CORE_MENTIONS, DEFAULT_TEMPLATES
from feeline.llm.licenses import find_licenses
from feeline.llm.quality import BASE_RULES, assess_quality
from feeline.llm.runtime import with_arrow_columns
from feeline.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from feeline.llm.token_store import TokenEncoder, read_token_store, write_token_store
from feeline.llm.unigram import UnigramModel, count_tokens
from feeline.llm.warc import read_warc, write_warc
from feeline.sources.scratch import create_scratch_folder


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = extend(
        read_table(spark, input_dir), held_out="crc32(string(doc_id)) % 5 = 0"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram model, to size a training mix."""
    model = UnigramModel.from_sentencepiece(
        vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    counts = count_tokens(read_table(spark, input_dir), model)
    return counts.select("doc_id", "n_tokens", "n_pretokens", "log_probability")


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as kind:start:end. The counts and ``base_sha256``, a digest of a
    list in that format, cover only the generic rules. Their spans cover the full match, so an
    assignment's span runs from the name to the end of the value.
    """
    generic_rules = [replace(rule, whole_match=True) for rule in GENERIC_RULES]
    kinds = [rule.kind for rule in generic_rules]

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_by_kind(*names: str) -> str:
        return f"filter(secrets, s -> s.kind IN ({', '.join(map(repr, names))}))"

    return project(
        find_secrets(read_table(spark, input_dir), [*generic_rules, *FORMAT_RULES]),
        "doc_id",
        **{f"n_{kind}": f"bigint(size({filter_by_kind(kind)}))" for kind in kinds},
        base_sha256=f"sha2({format_spans(filter_by_kind(*kinds))}, 256)",
        spans=format_spans("secrets"),
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with its detected licenses and the score of the best match.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the core mentions.
    """

    def format_labels(matches: str) -> str:
        return f"array_join(sort_array(array_distinct({matches}.label)), ',')"

    core_template_ids = ", ".join(
        str(DEFAULT_TEMPLATES.index(template)) for template in CORE_MENTIONS
    )
    findings = find_licenses(read_table(spark, input_dir))
    return project(
        extend(
            findings,
            base=f"filter(licenses, found -> found.template IN ({core_template_ids}))",
        ),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels=format_labels("base"),
        labels=format_labels("licenses"),
        score="coalesce(array_max(licenses.score), 0D)",
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    path = f"{output_dir or create_scratch_folder(spark)}/archive"
    write_warc(read_table(spark, input_dir, "pages"), path)
    records = read_warc(spark, path, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    docs = read_table(spark, input_dir)
    benchmark = read_table(spark, input_dir, "benchmark")
    return project(
        find_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source host's failure rate."""
    return project(
        assess_quality(read_table(spark, input_dir)),
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed=" OR ".join(BASE_RULES.values()),
        kept="kept",
        failed_rules="array_join(failed_rules, ',')",
        host="host",
        host_failure_rate="round(host_failure_rate, 6)",
    )


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both outputs."""
    codec = BytePairCodec.from_file(vocabulary_path(RANK_VOCABULARY, tokenizer_dir))
    verified = encode_and_verify(read_table(spark, input_dir), codec, keep_ids=False)
    return verified.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def stored_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to ORC, then read them back and return each document's location and checksum."""
    path = f"{output_dir or create_scratch_folder(spark)}/token_store"
    encoder = TokenEncoder.from_file(vocabulary_path(STORE_VOCABULARY, tokenizer_dir))
    write_token_store(read_table(spark, input_dir), path, encoder, end_id=end_id)
    return with_arrow_columns(
        read_token_store(spark, path),
        lambda ids: [list(map(zlib.crc32, pack_ids(ids)))],
        "ids_crc32 long",
        col("ids"),
    ).drop("ids")


def near_duplicate_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group documents into connected components of exact and near duplicates."""
    docs = read_table(spark, input_dir)
    return jaccard_join(docs, shingle_words=shingle_words, threshold=threshold)
