"""Extract language-independent numeric features for each line of a text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fluebook.llm.arrays import (
    chain_hash,
    get_string_bytes,
    run_start_mask,
    row_numbers,
    row_sums,
    split_words,
)

FEATURES = (
    "upper_case",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "word_length",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "repeated_pairs",
    "length",
    "ends_sentence",
    "repeated_line",
    "blank",
)
# The leading FEATURES are ratios, which are more informative for long lines than for short ones.
NUM_RATIO_FEATURES = 10

_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SHORT_WORD_LENGTH = 3


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line ``FEATURES`` matrix, the line lengths and the line count per text.

    Blank lines are dropped, except that an entirely blank text keeps one.
    """
    lines, line_counts = _split_lines(texts)
    length = pc.utf8_length(lines).to_numpy()
    words = split_words(lines)
    line_ids = row_numbers(words.counts)
    word_count = np.maximum(words.counts, 1)

    def word_ratio(vocab_mask: np.ndarray) -> np.ndarray:
        return row_sums(vocab_mask[words.codes], words.counts) / word_count

    has_letter = _matches(words.vocabulary, r"\pL")
    is_short = has_letter & (
        pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_LENGTH
    )
    hashes = words.hashes()[words.codes]
    same_line = line_ids[1:] == line_ids[:-1]
    bigrams = chain_hash(hashes[:-1], hashes[1:])[same_line]
    line_keys = (
        row_numbers(line_counts) * len(lines) + lines.dictionary_encode().indices
    )
    repeated_line = np.ones(len(lines))
    repeated_line[np.unique(line_keys, return_index=True)[1]] = 0
    columns = [
        *(_count_char_classes(lines) / np.maximum(length, 1)),
        np.minimum(length / word_count / 20, 1),
        word_ratio(is_short),
        word_ratio(~has_letter),
        _count_repeats(hashes, line_ids, len(lines)) / word_count,
        _count_repeats(bigrams, line_ids[1:][same_line], len(lines)) / word_count,
        np.minimum(np.log1p(length) / 7, 1),
        _matches(lines, r"[.?。][\"')]?$"),
        repeated_line,
        length == 0,
    ]
    return (
        np.stack(columns, axis=1, dtype=np.float32),
        np.maximum(length, 1),
        line_counts,
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(pc.ascii_trim_whitespace(texts), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    counts = pc.list_value_length(line_lists).to_numpy()
    keep_mask = (pc.binary_length(lines).to_numpy() > 0) | np.repeat(
        counts == 1, counts
    )
    return lines.filter(pa.array(keep_mask)), row_sums(keep_mask, counts)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _count_char_classes(lines: pa.Array) -> np.ndarray:
    """Count the characters per line in each of ``_CHAR_CLASSES``."""
    class_map = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES, 1):
        class_map[list(characters.encode())] = class_id
    classes = np.frombuffer(
        get_string_bytes(lines).tobytes().translate(class_map.tobytes()), np.uint8
    )
    offsets = np.flatnonzero(classes)
    line_ids = np.searchsorted(
        np.cumsum(pc.binary_length(lines)), offsets, side="right"
    )
    counts = np.bincount(
        line_ids * len(_CHAR_CLASSES) + classes[offsets] - 1,
        minlength=len(lines) * len(_CHAR_CLASSES),
    )
    return counts.reshape(len(lines), len(_CHAR_CLASSES)).T


def _count_repeats(
    hashes: np.ndarray, line_ids: np.ndarray, num_lines: int
) -> np.ndarray:
    """Count the duplicate hashes in each line, excluding first occurrences."""
    keys = np.sort(line_ids << 32 | hashes & 0xFFFFFFFF)
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=num_lines)
