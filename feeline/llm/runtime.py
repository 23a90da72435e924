"""Helpers for running Arrow kernels on executors and managing the session in multi-step jobs."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feeline.llm.arrays import chunk_slices
from feeline.llm.columns import with_struct_fields
from feeline.sources.files import Folder
from feeline.sources.scratch import create_scratch_folder

# Threshold for splitting hot keys. It is low because a document costs far more than a narrow row.
MIN_HOT_DOCUMENTS = 200

_ARCHIVE = "feeline-sources.zip"
_SESSION_LOCK = Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_arrow_columns(
    df: DataFrame, kernel: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``kernel`` to ``inputs`` as Arrow arrays.

    Only the input columns are serialized to Python, and there is no shuffle. The first input must
    be a non-null string or list column; the kernel receives it in row-aligned chunks of a few
    megabytes.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0)):
                outputs = zip(kernel(*batch[chunk].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return with_struct_fields(df, arrow_udf(run, return_type)(struct(*inputs)))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors without installing it."""
    sc = spark.sparkContext
    with _SESSION_LOCK:
        if not any(name.endswith(_ARCHIVE) for name in sc.listFiles):
            folder = Folder(spark, create_scratch_folder(spark))
            folder.create_bytes(_ARCHIVE, _zip_sources())
            sc.addPyFile(f"{folder.uri}/{_ARCHIVE}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, for steps that materialize their results."""
    with _SESSION_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


@cache
def _zip_sources() -> bytes:
    def add_sources(folder: Traversable, prefix: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_sources(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        add_sources(files("feeline"), "feeline")
    return buffer.getvalue()
