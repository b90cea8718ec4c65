"""A deadlock-safe ``mapInArrow`` wrapper for functions whose output is about as large as their input."""

import sys
from collections.abc import Callable, Iterable, Iterator
from queue import SimpleQueue
from threading import Event, Thread

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``df.mapInArrow``, avoiding a deadlock when both of the worker's socket buffers are full.

    Some Linux kernels drop a packet when a socket's receive buffer reaches its limit, and then also ignore the peer's
    acknowledgements. A worker that is writing then blocks indefinitely unless it keeps reading.
    """
    return df.mapInArrow(lambda batches: func(prefetch_batches(batches)), schema)


def prefetch_batches(
    batches: Batches, timeout_seconds: float = 5.0
) -> Iterator[pa.RecordBatch]:
    """Yield ``batches``, prefetching one in a background thread, and more with backoff if the consumer stalls."""
    batch_queue = SimpleQueue()
    batch_consumed = Event()

    def enqueue_batches() -> None:
        try:
            for batch in batches:
                batch_queue.put(batch)
                while (backlog := batch_queue.qsize()) and batch_consumed.wait(
                    timeout_seconds * backlog**2
                ):
                    batch_consumed.clear()
            batch_queue.put(None)
        except Exception as error:
            batch_queue.put(error)

    Thread(target=enqueue_batches, daemon=True).start()
    while (item := batch_queue.get()) is not None:
        if isinstance(item, Exception):
            raise item
        batch_consumed.set()
        yield item
