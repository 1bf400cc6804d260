"""Shuffle many small values in lists: a row for each range of keys costs far less than one for each key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chargeready.session import ship_by_value

# Keys that share their first bits are a range.
RANGE_BITS = 13
RANGES_AT_ONCE = 1 << 10
# How many values a task gathers before it sends them.
MERGE_AT = 1 << 21


def range_of(key: np.ndarray) -> np.ndarray:
    return (key >> (8 * key.itemsize - RANGE_BITS)).astype(np.int64)


def in_ranges(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each range: ``part``, and the range's values of every column as a list. The values come range by range."""
    first = np.flatnonzero(np.diff(part, prepend=part[:1] - 1))
    ends = pa.array(np.append(first, len(part)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(part[first]), *(pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns.values())], ["part", *columns])


def whole_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of some ranges at a time, from rows in the order of ``part``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), RANGES_AT_ONCE):
            rows = batch.slice(start, RANGES_AT_ONCE)
            part = rows["part"].to_numpy()
            # The last range may go on in the next rows.
            last = int(np.searchsorted(part, part[-1]))
            if held and (last or held[-1]["part"][-1].as_py() != part[0]) or last:
                yield pa.Table.from_batches([*held, rows.slice(0, last)])
                held = []
            held.append(rows.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def values_of(rows: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def dealt(rows: DataFrame) -> DataFrame:
    """Each range in one task, and there in one run."""
    return rows.repartition("part").sortWithinPartitions("part")


ship_by_value(__name__)
