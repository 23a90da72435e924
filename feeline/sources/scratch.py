"""Staging and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feeline.sources.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feeline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).new_temporary_subfolder()


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read the result back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    The files are deleted on application exit.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` until the ``with`` block exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
