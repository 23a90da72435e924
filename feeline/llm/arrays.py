"""NumPy text utilities. A ragged array is stored as flat values and ``n_rows + 1`` offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import regex

SPACE = ord(" ")
NUM_CODE_POINTS = 0x110000
# Translation table that lowercases A-Z and leaves all other bytes unchanged.
LOWER_ASCII = bytes(range(256)).lower()

_CHUNK_SIZE = 4 << 20


def chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of a few million bytes or list items. A larger row gets its own slice."""
    offsets = (
        values.offsets.to_numpy()
        if hasattr(values, "offsets")
        else flatten_bytes(values)[1]
    )
    start = 0
    while start < len(values):
        max_stop = (
            np.searchsorted(offsets, int(offsets[start]) + _CHUNK_SIZE, "right") - 1
        )
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def join_bytes(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Join texts with a one-byte ``separator`` around each; also return the separator offsets."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return separator.join([b"", *parts, b""]), lengths_to_offsets(
        [len(part) + 1 for part in parts]
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of UTF-8 strings."""
    data, offsets = flatten_bytes(texts)
    return decode_code_points(data), offsets - np.searchsorted(
        find_continuation_bytes(data), offsets
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def find_continuation_bytes(data: np.ndarray) -> np.ndarray:
    """Return the positions of the UTF-8 bytes that do not start a character."""
    return np.flatnonzero(data & 0xC0 == 0x80)


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")


@cache
def unicode_class(pattern: str) -> np.ndarray:
    """Return a boolean mask of the code points that match a single-character regex."""
    all_chars = (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(NUM_CODE_POINTS, bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_ids(ids: pa.ListArray) -> list[np.ndarray]:
    """Pack each list into a buffer of little-endian unsigned 32-bit integers for hashing."""
    offsets = ids.offsets.to_numpy()
    return np.split(ids.flatten().to_numpy().astype("<u4"), offsets[1:-1] - offsets[0])


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


@dataclass(frozen=True)
class DictionaryEncodedPieces:
    """Texts split into dictionary-encoded pieces, so each distinct piece is processed once."""

    distinct: pa.LargeBinaryArray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, opens: np.ndarray) -> Self:
        """Split ragged bytes at text boundaries and before each byte flagged in ``opens``."""
        is_boundary = np.append(opens, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    @classmethod
    def at_spaces(cls, texts: pa.Array) -> Self:
        """Split before each run of spaces, so that each word keeps its leading spaces."""
        data, offsets = flatten_bytes(texts)
        opens = data == SPACE
        opens[1:] &= data[:-1] != SPACE
        return cls.cut(data, offsets, opens)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's pieces, given one value per distinct piece."""
        return row_sums(values.take(self.index), self.offsets)

    def concatenated(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``lists`` over each text's pieces, given one list per distinct piece."""
        piece_lists = lists.take(self.index)
        return to_list_array(
            piece_lists.values, piece_lists.offsets.to_numpy()[self.offsets]
        )


class PairHashTable:
    """A vectorized hash table that maps pairs of non-negative 31-bit integers to integers."""

    _EMPTY = -1
    _MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, entries: dict[tuple[int, int], int], missing: int):
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._EMPTY, np.int64)
        self._values = np.full(1 << self._bits, missing, np.int32)
        keys, slots = self._locate(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        values = np.array(list(entries.values()), np.int32)
        while len(keys):
            free = self._keys[slots] == self._EMPTY
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._after(slots[~inserted])

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair, returning the table's ``missing`` value for absent pairs."""
        keys, slots = self._locate(left, right)
        collisions = np.flatnonzero(self._taken_by_another(keys, slots))
        while len(collisions):
            slots[collisions] = self._after(slots[collisions])
            collisions = collisions[
                self._taken_by_another(keys[collisions], slots[collisions])
            ]
        return self._values.take(slots)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * self._MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def _taken_by_another(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        stored_keys = self._keys.take(slots)
        return (stored_keys != keys) & (stored_keys != self._EMPTY)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)
