"""Vectorized tokenization, hashing and ragged array helpers for executor-side code."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Large odd multipliers that diffuse each input bit across the 64-bit hash.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Hashing is vectorized for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. Text ``i`` has ``counts[i]`` entries in ``codes``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def spellings(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across tasks."""
        digests = map(xxhash.xxh3_64_intdigest, map(str.encode, self.spellings()))
        return np.fromiter(digests, np.uint64, len(self.vocabulary)).view(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(pa.array(non_empty)).dictionary_encode()
    counts = row_sums(non_empty, pc.list_value_length(token_lists).to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text word counts, tokenizing like ``split_words``.

    Avoids per-word copies and lookups, so it is faster when the word strings are not needed.
    """
    padded = pc.binary_join_element_wise(
        texts, *(pa.scalar(s, texts.type) for s in (" " * 8, ""))
    )
    data = get_string_bytes(padded)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    u64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    hashes = chain_hash(
        sizes, u64_view[starts] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        chunk = u64_view[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = chain_hash(hashes[pending], chunk)
        pending = pending[remaining > 8]
    long_word_hashes = (
        xxhash.xxh3_64_intdigest(data[starts[i] :][: sizes[i]]) for i in pending
    )
    hashes[pending] = np.fromiter(long_word_hashes, np.uint64, len(pending)).view(
        np.int64
    )
    text_ends = np.cumsum(pc.binary_length(padded).to_numpy())
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def get_string_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``strings``."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def chain_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Combine the running sequence hashes in ``state`` with ``value``, element-wise."""
    mixed = state.view(np.uint64) * _GOLDEN_RATIO_MULTIPLIER + value.view(np.uint64)
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def modulo(hashes: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``hashes % divisor`` using floor division, which is much faster in NumPy."""
    return hashes - hashes // divisor * divisor


def approx_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return indices that sort 64-bit hashes, ignoring the low bits needed to store an index.

    Packing the indices into those bits and sorting is several times faster than ``argsort``.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    return np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask


def row_starts(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in a flattened array, given the row lengths."""
    return np.cumsum(counts) - counts


def row_numbers(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(counts)), counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(counts)], prepend=0)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    indices = np.repeat(starts - row_starts(counts), counts)
    indices += np.arange(len(indices))
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )
