"""Where streams keep their state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
from pyarrow import json
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupState

ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB on the executors'
    disks, so the number of keys is not bounded by memory. A micro-batch adds
    only its changes to the checkpoint, whatever the size of the state. A
    stream keeps the kind of store its checkpoint began with."""
    before = {k: spark.conf.get(k, None) for k in ON_DISK}
    for k, v in ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def packed(table: pa.Table) -> tuple[bytes]:
    """A table as one value of a state, which costs one call however many rows it has."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_table(table)
    return (sink.getvalue().to_pybytes(),)


def unpacked(entry: tuple[bytes]) -> pa.Table:
    return pa.ipc.open_stream(bytes(entry[0])).read_all()


def rows_of(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def from_lines(lines: Iterable[str], schema: pa.Schema) -> pa.Table:
    """Rows written by Spark's ``to_json``, read all at once."""
    text = "\n".join(lines).encode()
    # In one block, since no row may reach over the edge of two.
    whole = json.ReadOptions(use_threads=False, block_size=len(text) + 1)
    return json.read_json(pa.BufferReader(text), whole, json.ParseOptions(schema, unexpected_field_behavior="error"))


class _Held:
    """One state of a processor: a value, or a list of them."""

    def __init__(self, value, empty):
        self.value, self.empty = value or empty, empty

    def get(self):
        return self.value

    def update(self, value) -> None:
        self.value = value

    put = update

    def appendValue(self, value) -> None:
        self.value = [*self.value, value]

    def clear(self) -> None:
        self.value = self.empty


class _GroupHandle:
    """The states ``waiting``, ``last`` and ``timer`` of a processor, and its
    timer, as the one state of a group."""

    SCHEMA = "waiting array<binary>, last binary, timer bigint"

    def __init__(self, group: GroupState):
        waiting, last, at_ms = group.getOption or (None, None, None)
        self.group, self.at_ms = group, at_ms
        self.states = {"waiting": _Held([(entry,) for entry in waiting or ()], []),
                       "last": _Held(last and (last,), None), "timer": _Held(at_ms and (at_ms,), None)}

    def getListState(self, name: str, schema: str) -> _Held:
        return self.states[name]

    getValueState = getListState

    def registerTimer(self, at_ms: int) -> None:
        self.at_ms = at_ms

    def deleteTimer(self, at_ms: int) -> None:
        self.at_ms = None

    def save(self) -> None:
        waiting, last = self.states["waiting"].get(), self.states["last"].get()
        if self.at_ms is not None:
            self.group.update(([bytes(entry) for entry, in waiting], last and bytes(last[0]), self.at_ms))
            # A group is called once the watermark is past this time, not at it.
            self.group.setTimeoutTimestamp(max(self.at_ms - 1, 1))
        elif self.group.exists:
            self.group.remove()


def in_group_state(processor: StatefulProcessor) -> tuple[Callable, str]:
    """A processor with the states of ``_GroupHandle`` as a function for
    ``applyInPandasWithState``, and the schema of its state.

    Spark hands rows to a processor one at a time and each state through calls of
    its own. Here a group's rows come in columns, its state along with them, which
    is several times faster with many rows."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], group: GroupState) -> Iterator[pd.DataFrame]:
        handle, watermark_ms = _GroupHandle(group), group.getCurrentWatermarkMs()
        now = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark_ms)
        due = handle.at_ms is not None and handle.at_ms <= watermark_ms
        processor.init(handle)
        if not group.hasTimedOut:
            yield from processor.handleInputRows(key, frames, now)
        if due:
            handle.at_ms = None
            yield from processor.handleExpiredTimer(key, now, None)
        handle.save()

    return run, _GroupHandle.SCHEMA
