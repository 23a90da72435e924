"""Fault injection helpers that simulate crashes and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from feeline.sources.files import Folder

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_after(commits: int) -> Iterator[None]:
    """Inject a failure after ``commits`` successful commits and assert that the block raises.

    The data for the failing commit has already been written when the error is raised.
    """
    original_create_text = Folder.create_text
    attempts = count()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(attempts) >= commits:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    block_manager = jsc.env().blockManager()
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in list(jsc.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)
