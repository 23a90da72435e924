"""Readers for input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feeline.concurrency import map_concurrently
from feeline.frames import extend
from feeline.functions.dates import utc_date
from feeline.operators.columns import RANGE_COLUMNS, RATE_COLUMNS
from feeline.operators.rule_keys import with_rule_keys
from feeline.sources.files import Folder
from feeline.sources.schemas import InputTable
from feeline.sources.scratch import stage_to_parquet


def conform_to_schema(df: DataFrame, table: InputTable) -> DataFrame:
    """Conform a DataFrame from any source to the declared schema, or raise ``SchemaError``.

    A timestamp ``payment_date`` is converted to a UTC date, and its original value becomes
    ``paid_at`` if that column is missing. Rules without a ``pricing_id`` column get a surrogate
    key from ``with_rule_keys``. Streaming rows cannot be numbered, so they get a content hash
    instead: duplicates then share an id, and the hash acts as the tie-breaker.
    """
    if ("payment_date", "timestamp") in df.dtypes:
        timestamp_col = "paid_at" if "paid_at" in df.columns else "payment_date"
        df = extend(df, paid_at=timestamp_col, payment_date=utc_date("payment_date"))
    table.validate(df.schema)
    if "pricing_id" not in table.optional or "pricing_id" in df.columns:
        return df
    if df.isStreaming:
        json_expr = f"to_json(struct({', '.join(table.required)}))"
        return df.selectExpr(f"xxhash64({json_expr}) AS pricing_id", "*")
    keys = [
        name for name in table.required if name not in (*RANGE_COLUMNS, *RATE_COLUMNS)
    ]
    return stage_to_parquet(with_rule_keys(df, keys))


def read_input(spark: SparkSession, input_dir: str, table: InputTable) -> DataFrame:
    """Read an input table and conform it to its declared schema, keeping any extra columns."""
    return conform_to_schema(_read(spark, input_dir, table), table)


def read_input_strict(
    spark: SparkSession, input_dir: str, table: InputTable
) -> DataFrame:
    """Read an input table without conforming it. Raise ``SchemaError`` on a schema mismatch."""
    df = _read(spark, input_dir, table)
    table.validate(df.schema)
    return df


def read_inputs(
    spark: SparkSession, input_dir: str, *tables: InputTable
) -> list[DataFrame]:
    """Read multiple input tables, listing and validating their files concurrently."""
    return map_concurrently(
        spark, lambda table: read_input(spark, input_dir, table), tables
    )


def stream_input(
    spark: SparkSession, input_dir: str, table: InputTable, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream. Its folder may be empty at startup."""
    path = _get_input_path(input_dir, table)
    file_name = f"{table.name}.parquet"
    try:
        schema = table.schema_for(spark.read.parquet(path).schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = table.ddl
    if Folder(spark, input_dir).has_file(file_name):
        # The file source accepts a single file only through a glob pattern.
        path = f"{input_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(path), table)


def fingerprint_inputs(spark: SparkSession, input_dir: str, *tables: InputTable) -> str:
    """Hash the input files' paths, sizes and modification times without opening the files."""
    files_df = spark.read.load(
        [_get_input_path(input_dir, table) for table in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _read(spark: SparkSession, input_dir: str, table: InputTable) -> DataFrame:
    path = _get_input_path(input_dir, table)
    return spark.read.schema(table.schema_for(spark.read.parquet(path).schema)).parquet(
        path
    )


def _get_input_path(input_dir: str, table: InputTable) -> str:
    return f"{input_dir}/{table.name}.parquet"
