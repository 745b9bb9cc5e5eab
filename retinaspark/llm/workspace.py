"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
import ctypes
import functools
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


def frugal(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a step over batches return its memory to the system when it ends.

    Spark keeps Python workers for later stages, where what earlier ones used would count again.
    """
    @functools.wraps(step)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from step(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU library alone
            if trim:
                trim(0)

    return run


class Workspace:
    """Tables that one call of an operator writes, to cut lineage and to compute costly rows once.

    They lie under ``spark.checkpoint.dir``, so a lost executor loses none of
    them. Results read them lazily; the folder, which this object alone made,
    goes when the application ends, and ``drop`` removes a table earlier.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/retinaspark/work/{name}-{uuid.uuid4().hex}"
        self._made: list[tuple[DataFrame, str]] = []
        atexit.register(self._remove, self.folder)

    def _remove(self, path: str) -> None:
        jvm = self.spark._jvm
        try:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
        except Exception as gone:  # the JVM may have ended before the interpreter
            if "Py4J" not in type(gone).__name__ and not isinstance(gone, (OSError, AttributeError, TypeError)):
                raise

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the written table."""
        path = f"{self.folder}/{len(self._made)}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((kept, path))
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that no later result reads."""
        self._remove(next(path for made, path in self._made if made is kept))
