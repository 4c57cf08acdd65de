"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fluebook.llm.arrays import (
    binary_array,
    get_string_bytes,
    concat_ranges,
    row_starts,
    row_sums,
    split_words,
)

ID_TYPE = np.dtype("<u4")

# Each worker caches encoded words until it holds this many token ids (about 30 MB).
_MAX_CACHED_IDS = 3_000_000
# Splitting off punctuation is unsafe after these letters: those from U+0530 up may be newer than
# the tokenizer's Unicode tables, and dotted capital I ends in a combining mark when lowercased.
_FIRST_UNSURE_LETTER = "\u0530"
_DOTTED_I = "\u0130"
# If this text encodes the same whole and word by word, the tokenizer ignores case and whitespace.
_PROBE_TEXT = (
    " One  TWO,\tit's\n\n3 45 ,. \u0301e \u03a3\u03a3. \x0b\u4e2d \u6587\r\n\x0c"
    "New York 's Caf\u00e9!! dogs' of the end... "
)


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer definition and the end token id appended to every text."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "TextEncoder":
        """Load ``name`` from ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(spark.sparkContext.broadcast(path.read_text("utf-8")), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text, including end tokens."""
        ids, counts = _get_cached_tokenizer(self.definition.value).encode(texts)
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


class _LoadedTokenizer:
    """Tokenizer wrapper that encodes each distinct word only once when this gives identical ids.

    This requires a tokenizer that folds case, drops whitespace and splits punctuation from words.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, ID_TYPE)
        self._sizes = np.empty(0, np.int64)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens, *map(str.swapcase, added_tokens)])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(rows), np.array([len(row) for row in rows])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        segments = pa.concat_arrays(
            _split_trailing_punctuation(words.vocabulary)
        ).dictionary_encode()
        interleaved_codes = segments.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, lengths = _gather_token_ids(
            *self._look_up(segments.dictionary), interleaved_codes
        )
        ids, lengths = _gather_token_ids(ids, lengths[::2] + lengths[1::2], words.codes)
        return ids, row_sums(lengths, words.counts)

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words, caching those seen first since they tend to be the most common."""
        rows = np.full(len(words) + 1, -1)
        positions = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        rows[positions] = np.arange(len(positions))
        cache_misses = np.flatnonzero(rows[:-1] < 0)
        rows[cache_misses] = len(positions) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        encoded = list(map(self._encode_word, new_words.to_numpy(zero_copy_only=False)))
        ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(encoded), ID_TYPE)]
        )
        sizes = np.concatenate([self._sizes, np.fromiter(map(len, encoded), np.int64)])
        if len(self._ids) < _MAX_CACHED_IDS:
            self._words = pa.concat_arrays([self._words, new_words.cast(pa.string())])
            self._ids, self._sizes = ids, sizes
        return _gather_token_ids(ids, sizes, rows[:-1])

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            # Skip normalization and pre-tokenization, which are no-ops for these words.
            return [token.id for token in self._model.tokenize(word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


_get_cached_tokenizer = lru_cache(maxsize=1)(_LoadedTokenizer)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """ASCII-lowercase alphabetic words and split off trailing punctuation; leave others intact."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    last_letter = pc.utf8_slice_codeunits(stems, -1)
    has_safe_ending = pc.and_(
        pc.less(last_letter, _FIRST_UNSURE_LETTER), pc.not_equal(last_letter, _DOTTED_I)
    )
    can_split = pc.and_(pc.utf8_is_alpha(stems), has_safe_ending)
    stems = pc.if_else(can_split, pc.ascii_lower(stems), words)
    sizes, stem_sizes = (pc.binary_length(array).to_numpy() for array in (words, stems))
    tail_bytes = get_string_bytes(words)[
        concat_ranges(row_starts(sizes) + stem_sizes, sizes - stem_sizes)
    ]
    return [stems, binary_array(tail_bytes, sizes - stem_sizes).cast(stems.type)]


def _gather_token_ids(
    ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the flattened token ids of the selected rows and the token count per row."""
    lengths = sizes.take(rows)
    return ids.take(concat_ranges(row_starts(sizes).take(rows), lengths)), lengths
