"""Shingle sets, bottom-k sketches, and exactly verified near-duplicate clustering within a task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fluebook.llm.arrays import (
    chain_hash,
    run_start_mask,
    concat_ranges,
    row_numbers,
    row_starts,
    row_sums,
    split_words,
)
from fluebook.llm.tasks import text_slices

_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles reach ``threshold`` in Jaccard similarity.

    A sketch keeps the ``sketch_size`` smallest shingle hashes. Each sketch-based filter has a
    false-negative probability of at most ``miss_chance`` for a pair at the threshold.
    ``longest_run`` is the maximum number of consecutive sketch values in an inverted index key.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-6
    longest_run: int = 3

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size, self.longest_run) < 1:
            raise ValueError(
                "shingle_words, sketch_size and longest_run must be positive"
            )
        if not 0 < self.threshold <= 1 or not self.surely_shared(1):
            raise ValueError(
                "threshold must lie in (0, 1], and a low one needs a larger sketch"
            )

    @cached_property
    def run_length(self) -> int:
        """The maximum length at which matching texts, however short, reliably share a run."""
        return max(
            length
            for length in range(1, self.longest_run + 1)
            if length * (1 - self.threshold) < 1 and self.surely_shared(length)
        )

    @cached_property
    def least_estimate(self) -> float:
        """The lowest union-sketch Jaccard estimate expected for a matching pair."""
        return self.surely_shared(1) / self.sketch_size

    def surely_shared(self, length: int) -> int:
        """Return a lower bound on the runs of ``length`` values shared by matching full sketches.

        Each of the union's smallest values is in both sets with probability ``threshold``.
        ``probs[streak, runs]`` tracks the current streak of shared values and the run count so far.
        """
        probs = np.zeros((length, self.sketch_size + 1))
        probs[-1, 0] = 1
        for _ in range(self.sketch_size):
            shared_probs = self.threshold * probs
            next_probs = np.zeros_like(probs)
            next_probs[0] = (1 - self.threshold) * probs.sum(axis=0)
            next_probs[1:] += shared_probs[:-1]
            next_probs[-1, 1:] += shared_probs[-1, :-1]
            probs = next_probs
        return int(
            np.searchsorted(probs.sum(axis=0).cumsum(), self.miss_chance, side="right")
        )


class ShingleSets:
    """Each text's distinct shingle hashes, sorted ascending so that its sketch is a prefix.

    A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        parts = (_shingle(texts[part], shingle_words) for part in text_slices(texts))
        self.values, self.sizes = map(np.concatenate, zip(*parts, strict=True))
        self.starts = row_starts(self.sizes)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.starts[text] : self.starts[text] + self.sizes[text]]

    def sketches(self, sketch_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sketch values of all texts and the length of each sketch."""
        counts = np.minimum(self.sizes, sketch_size)
        return self.values[concat_ranges(self.starts, counts)], counts


def _shingle(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()[words.codes]
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    first_word_idx = concat_ranges(row_starts(words.counts), counts)
    words_in_text = np.repeat(words.counts, counts)
    shingles = np.zeros(len(first_word_idx), np.int64)
    for offset in range(shingle_words):
        word_hash = hashes.take(first_word_idx + offset, mode="clip") * (
            offset < words_in_text
        )
        shingles = chain_hash(shingles, word_hash)
    for start, end in pairwise([0, *np.cumsum(counts).tolist()]):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[row_starts(counts)[counts > 0]] = True
    return shingles[distinct_mask], row_sums(distinct_mask, counts)


def link_texts(
    texts: pa.Array, labels: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Merge the cluster labels of matching texts into the smallest. All texts must contain words.

    For each text, look up its sketch values in the inverted index. Later texts with enough overlap
    and a different label are filtered by the union-sketch estimate, then verified on the full
    shingle sets. A near-duplicate cluster thus costs one comparison per member, not one per pair.
    """
    sets = ShingleSets(texts, config.shingle_words)
    sketch_size = config.sketch_size
    sketch_values, counts = sets.sketches(sketch_size)
    sketches = np.full((len(texts), sketch_size), _PADDING)
    sketches[np.arange(sketch_size) < counts[:, np.newaxis]] = sketch_values
    index = _InvertedLists(sketch_values, counts)
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    labels = labels.copy()
    min_overlap = np.ceil(config.least_estimate * counts - 1e-9)
    for text in np.flatnonzero(index.values_shared() >= min_overlap):
        in_other_cluster = labels != labels[text]
        if not in_other_cluster[text:].any():
            continue
        candidates = np.flatnonzero(
            in_other_cluster & (index.overlaps(text) >= min_overlap[text])
        )
        if len(candidates):
            estimates = estimate_jaccard(
                sketches[text, : counts[text]], sketches[candidates], sketch_size
            )
            candidates = candidates[estimates >= config.least_estimate]
            matched_labels = labels[
                [
                    text,
                    *candidates[
                        _meets_jaccard_threshold(sets, text, candidates, threshold)
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def estimate_jaccard(
    sketch: np.ndarray, candidates: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Return the fraction of each union's ``sketch_size`` smallest values in both sketches."""
    sketch_rank = np.searchsorted(sketch, candidates)
    shared = sketch.take(sketch_rank, mode="clip") == candidates
    union_rank = np.arange(sketch_size) + sketch_rank - (shared.cumsum(axis=1) - shared)
    union_size = len(sketch) + (candidates != _PADDING).sum(axis=1) - shared.sum(axis=1)
    return (shared & (union_rank < sketch_size)).sum(axis=1) / np.minimum(
        union_size, sketch_size
    )


def _meets_jaccard_threshold(
    sets: ShingleSets, text: int, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each candidate's exact Jaccard similarity to ``text`` reaches ``threshold``."""
    shingles = sets[text]
    sizes = sets.sizes[candidates]
    other_shingles = sets.values[concat_ranges(sets.starts[candidates], sizes)]
    overlap = row_sums(
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles,
        sizes,
    )
    return (
        overlap * threshold.denominator
        >= (len(shingles) + sizes - overlap) * threshold.numerator
    )


class _InvertedLists:
    """Inverted index from each text's sketch values to the later texts that share them."""

    def __init__(self, sketch_values: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(sketch_values, kind="stable")
        self._texts = row_numbers(counts)[order]
        self._next = np.empty_like(order)
        self._next[order] = np.arange(1, len(order) + 1)
        self._later = (
            np.searchsorted(sketch_values[order], sketch_values, side="right")
            - self._next
        )
        self._counts = counts
        self._starts = row_starts(counts)

    def values_shared(self) -> np.ndarray:
        """Count each text's sketch values that also appear in a later text's sketch."""
        return row_sums(self._later > 0, self._counts)

    def overlaps(self, text: int) -> np.ndarray:
        """Count the sketch values that each later text shares with ``text``."""
        sketch_slice = slice(
            self._starts[text], self._starts[text] + self._counts[text]
        )
        candidates = self._texts[
            concat_ranges(self._next[sketch_slice], self._later[sketch_slice])
        ]
        return np.bincount(candidates, minlength=len(self._counts))
