"""Corpus pipeline: language filtering, deduplication, decontamination, redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the column names, order
and types of ``docs``, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from feeline.llm.bpe import BytePairCodec, encode_and_verify
from feeline.llm.decontamination import find_contamination
from feeline.llm.inputs import RANK_VOCABULARY, read_table, vocabulary_path
from feeline.llm.jaccard import drop_near_duplicates
from feeline.llm.language import identify_language, train_language_model
from feeline.llm.runtime import releasing_shuffles
from feeline.llm.secret_scan import redact_secrets
from feeline.sources.scratch import stage_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the rows it rejects.

    Rows whose text is null or has no letters are dropped. A null ``lang`` only excludes a row from
    training. If no row has a usable label, no language is known and all rows are dropped.
    """
    identified = identify_language(_nest_documents(docs), train_language_model(docs))
    return identified.filter("NOT rejected").select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ``doc_id`` per near-duplicate group.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Documents
    with no words or no id are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are retained."""
    flagged = find_contamination(
        _nest_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Other rows are unchanged."""
    doc = col("doc").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        length = char_length("redacted").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField("n_chars", length)
    masked = when(size("secrets") > 0, doc).otherwise(col("doc"))
    return (
        redact_secrets(_nest_documents(docs))
        .select(masked.alias("doc"))
        .select("doc.*")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, with digests of the ids and decoded text.

    A null text has no ids.
    """
    codec = BytePairCodec.from_file(vocabulary_path(RANK_VOCABULARY))
    return encode_and_verify(docs.select("doc_id", "text"), codec).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct next to ``text``, so added columns cannot collide."""
    return docs.select(struct("*").alias("doc"), "text")
