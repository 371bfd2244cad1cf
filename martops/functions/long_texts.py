"""Python steps over columns of long texts, in memory that does not grow with the table.

Spark hands texts over in batches of up to tens of megabytes. As parsed Python
objects a whole batch takes many times that, so results leave in small arrays.
Jobs that write their results themselves also ask Spark for small batches.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of text whose results are held as Python objects at once; a single longer text is held whole.
SLICE_CHARS = 1 << 20
#: Bytes of text that Spark hands to Python at once inside ``small_batches``; a single longer text is handed over whole.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside hand texts to Python in batches of ``BATCH_BYTES``.

    Each worker process holds two batches, the one it works on and the next. A
    size that was set for the session is kept.
    """
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def release_memory() -> None:
    """Give memory that is free but still held back to the system.

    A worker process outlives its tasks, and what it holds is missing to the
    executor's other processes. Only the GNU C library offers to trim its heap.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def convert_texts(batches: Iterator[pa.Array], convert: Callable, kind: pa.DataType, most: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """``convert`` of every text in order, as arrays that each cover about ``most`` characters."""
    for batch in batches:
        done, size = [], 0
        for value in batch:
            text = value.as_py()
            done.append(convert(text))
            size += len(text or "")
            if size >= most:
                yield pa.array(done, kind)
                done, size = [], 0
        yield pa.array(done, kind)
        del batch
        release_memory()


def text_udf(convert: Callable, returns: T.DataType, kind: pa.DataType):
    """A column function that applies ``convert`` to each text (None for NULL); ``kind`` is ``returns`` in Arrow's terms."""

    @F.arrow_udf(returns)
    def converted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return convert_texts(batches, convert, kind)

    return converted
