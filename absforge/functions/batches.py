"""Arrow batches cut to slices that are small enough to become Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text and content in a slice. Spark's own batches may hold 64 MB or more, several times that as objects.
SLICE_BYTES = 2 << 20


def in_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows in order, in slices with up to ``size`` bytes of strings and binaries; a larger row goes alone."""
    for batch in batches:
        ends = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type) or \
                    pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
                ends += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(ends)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, before + size, "right")), at + 1)
            yield batch.slice(at, to - at)
            at = to
