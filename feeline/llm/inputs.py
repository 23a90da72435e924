"""Input table and vocabulary file locations for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

PIECE_VOCABULARY = "piece_bpe_32k.model"
RANK_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
STORE_VOCABULARY = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)
