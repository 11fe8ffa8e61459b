"""Arrow batches of text as numpy arrays: words, their hashes and their rows.

Functions here run inside Spark tasks.  They work on slices of a quarter megabyte,
so a task's memory does not grow with the batch, the partition or the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

# Letters and digits of ASCII and every byte of a longer UTF-8 sequence belong to words.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # Python workers live on between stages and would keep it


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and each row's bounds in them; null counts as empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]] if len(filled) else np.empty(0, np.uint8)
    return data, bounds - bounds[0] if len(filled) else np.zeros(1, np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * BASE
    return values ^ (values >> np.uint64(32))


def _base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), [[BASE], [BASE_INVERSE]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


POWERS = _base_powers(SLICE_BYTES + 2)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, from 0 to ``size``; those for longer texts are not kept."""
    return POWERS if size < len(POWERS[0]) else _base_powers(size + 1)


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which :func:`piece_hashes` reads the hash of any piece."""
    up, _ = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def piece_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the pieces ``[start, end)``; equal pieces have equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and each row's bounds among them.

    A word is a run of letters and digits, in lower case; case, punctuation and
    white space do not count.  Null and empty texts have no words.
    """
    data, bounds = text_bytes(pc.utf8_lower(column))
    inside = WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][np.diff(bounds) > 0]  # a row's first byte begins a word, whatever stood before it
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = piece_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends)
    return hashes, np.searchsorted(starts, bounds)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words in one text; texts with fewer words have none."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        total = total * BASE + hashes[k : k + len(total)]
    return mix(total)


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, one after another, and each row's bounds in them; null counts as empty."""
    filled = pc.fill_null(column, "")
    bounds = np.zeros(len(filled) + 1, np.int64)
    np.cumsum(pc.utf8_length(filled).to_numpy(zero_copy_only=False), out=bounds[1:])
    data, _ = text_bytes(filled)
    return np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def appended(part: pa.RecordBatch, columns: dict[str, pa.Array], drop: tuple[str, ...] = ()) -> pa.RecordBatch:
    """``part`` without the columns ``drop`` and with new ones after the rest."""
    kept = {name: part.column(name) for name in part.schema.names if name not in drop and name not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)
