"""Identify languages with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share a size and hash
functions and are stored with one bit per language in each slot, so ANDing an n-gram's slots gives
a bitmask of the languages that contain it. A text's hits are counted per language and corrected
for expected false positives, and the language with the highest count is predicted.
"""

import math
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from fluebook.llm.arrays import (
    TokenizedTexts,
    chain_hash,
    row_numbers,
    row_sums,
    split_words,
)
from fluebook.llm.rows import text_or_empty
from fluebook.llm.tasks import annotate, map_slices
from fluebook.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Used in addition to unigrams. The first and last character may be a word boundary.
_NGRAM_LENGTHS = (3, 4)
_NUM_PROBES = 3
_SLOTS_PER_NGRAM = 8
_BLOCK_SLOTS = 1 << 20
_OTHER, _MARK, _LETTER = range(3)

_COUNTS_SCHEMA = pa.schema(
    {"language": pa.string(), "ngram": pa.int64(), "count": pa.int64()}
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "lang_score": pa.float64()})


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters where ``slots[s, b]`` holds slot ``s`` for languages ``8b`` to ``8b + 7``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask per n-gram of the languages whose filters contain it."""
        probes = [
            self.slots.take(slot, axis=0)
            for slot in _compute_probe_slots(ngrams, len(self.slots))
        ]
        return np.bitwise_and.reduce(probes)

    def identify(self, texts: pa.Array) -> dict:
        words = split_words(texts)
        vocab_size = len(words.vocabulary)

        def count_per_text(codes: np.ndarray) -> np.ndarray:
            return row_sums(
                np.bincount(codes, minlength=vocab_size)[words.codes], words.counts
            )

        ngrams, word_ids, letter_word_ids = _hash_ngrams(words)
        masks = self.masks(ngrams)
        ngram_counts = count_per_text(word_ids)
        best_lang = np.zeros(len(texts), int)
        best_score = np.full(len(texts), -1.0)
        total = 0.0
        for lang_idx, fpr in enumerate(self.false_positive_rates):
            hits = count_per_text(
                word_ids[masks[:, lang_idx // 8] & (1 << lang_idx % 8) > 0]
            )
            score = np.maximum(hits - fpr * ngram_counts, 0) / (1 - fpr) + 1 / len(
                self.languages
            )
            best_lang[score > best_score] = lang_idx + 1
            best_score = np.maximum(best_score, score)
            total = total + score
        best_lang[count_per_text(letter_word_ids) == 0] = 0
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(best_lang),
            "lang_score": np.divide(
                best_score, total, out=np.zeros(len(texts)), where=best_lang > 0
            ),
        }


def fit_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-gram counts of all labelled rows.

    Every n-gram, however rare, is added to the language where its relative frequency is highest
    and to any language where it reaches ``min_ratio`` of that maximum. With 0, a filter holds all
    n-grams seen in its language, which on a large corpus overlap too much to separate languages.
    Filters are sized for the language with the most n-grams and populated block by block.
    Duplicate rows are each counted. Raises if there are more than ``MAX_LANGUAGES`` languages.
    """
    language = col(lang_col).cast("string").alias("language")
    labelled = docs.select(language, text_or_empty(text_col).alias("text")).dropna()
    partial = map_slices(labelled, _count_ngrams, _COUNTS_SCHEMA)
    counts = materialize(
        partial.groupBy("language", "ngram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")

    max_frequency = F.max("share").over(Window.partitionBy("ngram"))
    selected_ngrams = materialize(
        counts.join(broadcast(totals), "language")
        .withColumn("share", col("count") / col("total"))
        .withColumn("highest", max_frequency)
        .filter(col("share") >= min_ratio * col("highest"))
    )
    (max_ngrams,) = (
        selected_ngrams.groupBy("language").count().agg(F.max("count")).first()
    )
    num_slots = max(
        _BLOCK_SLOTS, 1 << math.ceil(math.log2(_SLOTS_PER_NGRAM * (max_ngrams or 1)))
    )

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _compute_probe_slots(batch["ngram"].to_numpy(), num_slots):
                block, slot = np.divmod(slots, _BLOCK_SLOTS)
                yield pa.record_batch(
                    {"language": batch["language"], "block": block, "slot": slot}
                )

    def build_bitmap(group: pa.Table) -> pa.Table:
        bits = np.zeros(_BLOCK_SLOTS, bool)
        bits[group["slot"].to_numpy()] = True
        packed = pa.array([np.packbits(bits).tobytes()])
        return group.select(["language", "block"])[:1].append_column("bits", packed)

    bitmaps = (
        selected_ngrams.mapInArrow(
            assign_slots, "language string, block bigint, slot bigint"
        )
        .groupBy("language", "block")
        .applyInArrow(build_bitmap, "language string, block bigint, bits binary")
    )
    return _build_bit_sliced_filters(bitmaps.collect(), num_slots)


def identify_languages(
    model: LanguageFilters, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the predicted language's share of corrected hits.

    Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Ties go to the first language in code point order.
    Each input row produces one output row, including duplicates. Existing columns with the output
    names are overwritten, and empty input produces an empty result.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, text_col, lambda texts: bc_model.value.identify(texts), _PREDICTION_SCHEMA
    )


def _build_bit_sliced_filters(
    blocks: list[tuple[str, int, bytes]], num_slots: int
) -> LanguageFilters:
    languages = sorted({language for language, _, _ in blocks})
    slots = np.zeros((num_slots, math.ceil(len(languages) / 8)), np.uint8)
    set_bit_counts = np.zeros(len(languages))
    for language, block, packed in blocks:
        lang_idx = languages.index(language)
        offset = block * _BLOCK_SLOTS
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slots[offset : offset + _BLOCK_SLOTS, lang_idx // 8] |= bits << lang_idx % 8
        set_bit_counts[lang_idx] += bits.sum()
    return LanguageFilters(
        languages, slots, (set_bit_counts / num_slots) ** _NUM_PROBES
    )


def _compute_probe_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    stride = (ngrams >> 32) | 1
    return [(ngrams + probe * stride) & (num_slots - 1) for probe in range(_NUM_PROBES)]


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
    for language in batch["language"].unique():
        words = split_words(batch["text"].filter(pc.equal(batch["language"], language)))
        ngrams, word_ids, _ = _hash_ngrams(words)
        encoded = pa.array(ngrams).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.bincount(words.codes)[word_ids]
        )
        yield {
            "language": pa.repeat(language, len(counts)),
            "ngram": encoded.dictionary,
            "count": counts.astype(np.int64),
        }


def _hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's n-gram hashes, each n-gram's word ID and each letter's word ID."""
    lowered = pc.utf8_lower(words.vocabulary)
    joined = " ".join(["", *lowered.to_numpy(zero_copy_only=False)]) + " " * max(
        _NGRAM_LENGTHS
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table()[code_points]
    in_word = char_classes != _OTHER
    code_points = code_points.astype(np.int64) * in_word
    char_to_word = row_numbers(pc.utf8_length(lowered).to_numpy() + 1)
    size = len(char_to_word)

    hashes = chain_hash(np.ones(size, np.int64), code_points[:size])
    is_valid = np.ones(size, bool)
    ngrams = [hashes[in_word[:size]]]
    word_ids = [char_to_word[in_word[:size]]]
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        last_char = slice(length - 1, length - 1 + size)
        hashes = chain_hash(hashes, code_points[last_char])
        if length in _NGRAM_LENGTHS:
            ngrams.append(hashes[is_valid])
            word_ids.append(char_to_word[is_valid])
        is_valid = is_valid & in_word[last_char]
    return (
        np.concatenate(ngrams),
        np.concatenate(word_ids),
        char_to_word[char_classes[:size] == _LETTER],
    )


@cache
def _build_char_class_table() -> np.ndarray:
    class_map = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_map.get(category[0], _OTHER) for category in categories), np.uint8
    )
