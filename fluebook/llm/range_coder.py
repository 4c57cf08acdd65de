"""An adaptive context-mixing range coder for one block of token ids.

The block is split into equal-length lanes, and each step codes the next id of every lane at once.
This vectorization makes NumPy fast enough. Each lane has its own coding range, and all lanes share
one model that is reset for each block. The model mixes three predictions:

- order 0: the frequency of each id so far;
- order 1 and order 2: the usual successor of the previous id and of the previous two ids.

The mixing weights are learned online, separately for each confidence level.
"""

import numpy as np

MAX_ALPHABET = 1 << 19

_LANE_LENGTH = 512
_WEIGHT_BITS = 10
_MAX_FREQUENCY_BITS = 20
_ORDER2_BITS = 18
_LIMB_BITS = 32
# Renormalization threshold: a range too narrow to subdivide by probability is widened by one limb.
_NARROW = 1 << (_WEIGHT_BITS + _MAX_FREQUENCY_BITS)
_STEPS_PER_REFRESH = 32
# A prediction is packed as 4 * id + confidence, where confidence ranges from 0 to 3.
_STATES = 2 * 4 * 4


def encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    """Compress a non-empty array of symbols in ``[0, alphabet_size)``."""
    lanes, steps = _compute_lane_shape(len(symbols))
    padded = np.zeros(lanes * steps, np.int32)
    padded[: len(symbols)] = symbols
    model = _MixtureModel(alphabet_size, lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, 1 << _LIMB_BITS)
    # Limbs are indexed in the order the decoder reads them.
    limb_idx, limb_count = np.arange(lanes), lanes
    flushed = []
    for column in padded.reshape(lanes, steps).T.copy():
        actual = column.astype(np.int64)
        model.predict()
        cum_freq, freq = model.interval_and_learn(actual)
        width >>= model.bits
        low += width * cum_freq
        width *= freq
        narrow = np.flatnonzero(width < _NARROW)
        flushed.append(
            (limb_idx[narrow], low[narrow], slice(limb_count, limb_count + len(narrow)))
        )
        limb_idx[narrow] = np.arange(limb_count, limb_count + len(narrow))
        limb_count += len(narrow)
        low[narrow] = 0
        width[narrow] <<= _LIMB_BITS

    limbs = np.empty(limb_count, np.int64)
    limbs[limb_idx] = low
    for indices, values, successors in reversed(flushed):
        limbs[indices] = values + (limbs[successors] >> _LIMB_BITS)
    return limbs.astype("<u4").tobytes()


def decode(payload: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decompress ``count`` symbols from a payload produced by ``encode``."""
    lanes, steps = _compute_lane_shape(count)
    limbs = np.frombuffer(payload, "<u4")
    model = _MixtureModel(alphabet_size, lanes)
    code = limbs[:lanes].astype(np.int64)
    width = np.full(lanes, 1 << _LIMB_BITS)
    symbols = np.empty((steps, lanes), np.int32)
    offset = lanes
    for step in range(steps):
        model.predict()
        width >>= model.bits
        symbols[step] = actual = model.symbol_at(code // width)
        cum_freq, freq = model.interval_and_learn(actual)
        code -= width * cum_freq
        width *= freq
        narrow = np.flatnonzero(width < _NARROW)
        code[narrow] = (code[narrow] << _LIMB_BITS) + limbs[
            offset : offset + len(narrow)
        ]
        width[narrow] <<= _LIMB_BITS
        offset += len(narrow)
    return symbols.T.ravel()[:count]


def _compute_lane_shape(count: int) -> tuple[int, int]:
    lanes = -(-count // _LANE_LENGTH)
    return lanes, -(-count // lanes)


class _SuccessorPredictor:
    """Predicts the next symbol for each context using a streaming majority vote."""

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, context: np.ndarray) -> None:
        self._context, self._entry = context, self._table.take(context).astype(np.int64)
        self.symbol, self.confidence = self._entry >> 2, self._entry & 3

    def learn(self, actual: np.ndarray, hit: np.ndarray) -> None:
        after_miss = np.where(self.confidence > 0, self._entry - 1, actual << 2)
        self._table[self._context] = np.where(
            hit, self._entry + (self.confidence < 3), after_miss
        )


class _MixtureModel:
    """Mixture distribution of each lane's next symbol, as frequencies summing to ``2 ** bits``.

    A symbol's interval size is its order-0 frequency times the order-0 weight, plus the full
    weight of each higher order that predicts it.
    """

    def __init__(self, alphabet_size: int, lanes: int) -> None:
        if alphabet_size > MAX_ALPHABET:
            raise ValueError(f"a block may hold at most {MAX_ALPHABET} different ids")
        self._frequency_bits = min(alphabet_size.bit_length() + 5, _MAX_FREQUENCY_BITS)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._order1 = _SuccessorPredictor(alphabet_size)
        self._order2 = _SuccessorPredictor(1 << _ORDER2_BITS)
        self._last = self._before_last = np.zeros(lanes, np.int64)
        self._seen = np.ones(alphabet_size, np.int64)
        # Per state, decayed counts of how often order 0, 1 or 2 was the highest correct order.
        self._wins = np.tile([8, 1, 1], (_STATES, 1))
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.look_up(self._last)
        order2.look_up(
            (self._before_last * 40503 + self._last) & ((1 << _ORDER2_BITS) - 1)
        )
        agree = order1.symbol == order2.symbol
        self._state = agree * 16 + order1.confidence * 4 + order2.confidence
        self._mix = [weights.take(self._state) for weights in self._weights]

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given points."""
        scale, weight1, weight2 = self._mix
        pred1 = self._order1.symbol
        pred2 = self._order2.symbol
        start1 = scale * self._below.take(pred1) + weight2 * (pred2 < pred1)
        start2 = scale * self._below.take(pred2) + weight1 * (pred1 <= pred2)
        extra_mass = np.minimum(np.maximum(point - start1, 0), weight1)
        extra_mass += np.minimum(np.maximum(point - start2, 0), weight2)
        return self._symbol_of.take((point - extra_mass) // scale, mode="clip").astype(
            np.int64
        )

    def interval_and_learn(self, actual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model."""
        scale, weight1, weight2 = self._mix
        pred1 = self._order1.symbol
        pred2 = self._order2.symbol
        hit1, hit2 = pred1 == actual, pred2 == actual
        cum_freq = scale * self._below.take(actual)
        cum_freq += weight1 * (pred1 < actual) + weight2 * (pred2 < actual)
        freq = scale * self._frequency.take(actual) + weight1 * hit1 + weight2 * hit2

        self._order1.learn(actual, hit1)
        self._order2.learn(actual, hit2)
        self._before_last, self._last = self._last, actual
        self._pending.append(
            (actual[~(hit1 | hit2)], self._state * 3 + np.where(hit2, 2, hit1))
        )
        self._steps += 1
        if self._steps % _STEPS_PER_REFRESH == 0 or self._steps.bit_count() == 1:
            unpredicted, outcomes = map(
                np.concatenate, zip(*self._pending, strict=True)
            )
            self._seen += np.bincount(unpredicted, minlength=len(self._seen))
            self._wins -= self._wins // 2
            self._wins += np.bincount(outcomes, minlength=3 * _STATES).reshape(
                _STATES, 3
            )
            self._pending.clear()
            self._refresh()
        return cum_freq, freq

    def _refresh(self) -> None:
        self._frequency = _normalize_frequencies(
            self._seen[np.newaxis], self._frequency_bits
        )[0]
        self._below = np.cumsum(self._frequency) - self._frequency
        self._symbol_of = np.repeat(
            np.arange(len(self._seen), dtype=np.int32), self._frequency
        )
        order0, order1, order2 = _normalize_frequencies(
            self._wins, _WEIGHT_BITS
        ).T.copy()
        self._weights = (
            order0,
            order1 << self._frequency_bits,
            order2 << self._frequency_bits,
        )


def _normalize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row of ``counts`` to positive integers that sum to ``2 ** bits``."""
    freqs = 1 + counts * ((1 << bits) - counts.shape[1]) // counts.sum(
        axis=1, keepdims=True
    )
    freqs[np.arange(len(freqs)), counts.argmax(axis=1)] += (1 << bits) - freqs.sum(
        axis=1
    )
    return freqs
