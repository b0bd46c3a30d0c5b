"""Zero-copy conversion of byte strings between Arrow and NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time. Its working arrays use about 20x as much memory.
BLOCK_BYTES = 2 << 20


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the n + 1 offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow binary array at ``offsets`` (in elements, not bytes)."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``BLOCK_BYTES`` of ``column``."""
    for batch in batches:
        _, offsets = flatten(batch[column])
        _, starts = np.unique(offsets[:-1] // BLOCK_BYTES, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
