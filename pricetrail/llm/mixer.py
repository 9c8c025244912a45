"""Vectorised logistic context mixing (Mahoney, 2005).

An event is a byte and its context, packed into 64 bits with the byte least significant. Its eight bits
are predicted in turn. Each predictor counts the zeros and ones observed after its part of the context
and the byte's preceding bits. The counts are exact: contexts never collide.
"""

import numpy as np

from pricetrail.llm.arrays import is_run_start

# The context length of each predictor, in bytes.
SHORT_ORDERS, LONG_ORDERS = (1, 2), (3, 4, 7)
_ORDERS = SHORT_ORDERS + LONG_ORDERS

_PSEUDO_COUNT = np.float32(0.2)

# Count thresholds at which a predictor moves to the next confidence level.
_CONFIDENCE_STEPS = (1, 4, 32)
_NUM_GATES = 2 * (len(_CONFIDENCE_STEPS) + 1) ** 3

# Each bit prefix has a calibration curve with a knot at every integer log-odds up to this magnitude.
_MAX_LOG_ODDS = 12
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 2

_LEARNING_RATE, _INERTIA = 0.05, 100.0

_SHIFTS = np.arange(7, -1, -1)[:, None]
_BITS_LEFT = np.arange(8, -1, -1).astype(np.uint64)


class BitCounts:
    """Count table for one predictor: distinct events, truncated to ``order`` bytes of context, and their counts."""

    def __init__(self, order: int, events: np.ndarray, times: np.ndarray):
        self._mask = np.uint64(context_mask(order))
        # A zero-count sentinel key ensures that the table is never empty.
        self._keys, inverse = np.unique(
            np.append(events & self._mask, np.uint64(0)), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(times, 0))
        self._begun = np.empty((counts.size, _BITS_LEFT.size))
        for prefix_len, shift in enumerate(_BITS_LEFT):
            starts = np.flatnonzero(is_run_start(self._keys >> shift))
            self._begun[:, prefix_len] = np.repeat(
                np.add.reduceat(counts, starts), np.diff(starts, append=counts.size)
            )

    def begun(self, events: np.ndarray) -> np.ndarray:
        """Return how often each event's context was followed by the first 0, 1, ... 8 bits of its byte.

        The key sharing the longest prefix with an event is one of its two neighbours in sorted order.
        """
        keys = events & self._mask
        right = np.minimum(self._keys.searchsorted(keys), self._keys.size - 1)
        nearest = right - ((self._keys[right - 1] ^ keys) < (self._keys[right] ^ keys))
        prefix_matches = (self._keys[nearest] ^ keys) >> _BITS_LEFT[:, None] == 0
        return np.multiply(
            self._begun.take(nearest, axis=0).T, prefix_matches, order="C"
        )


class BitPredictors:
    """Count tables for all predictors, built from ``events`` and their occurrence counts, ``times``.

    Given `count_short_contexts` for the whole corpus, the events may be a single partition of it, keyed
    by the three preceding bytes. Predictions for those contexts then match the ones from the full corpus.
    """

    def __init__(
        self,
        events: np.ndarray,
        times: np.ndarray,
        short_tables: list[BitCounts] | None = None,
    ):
        long_tables = [BitCounts(order, events, times) for order in LONG_ORDERS]
        self._tables = (
            short_tables or count_short_contexts(events, times)
        ) + long_tables

    def seen(
        self, events: np.ndarray, leave_out: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return counts of zeros and ones by predictor and bit. ``leave_out`` excludes each event from its own counts."""
        matching, opposite = np.empty((2, len(_ORDERS), 8 * events.size), np.float32)
        for i, table in enumerate(self._tables):
            counts = table.begun(events)
            matching[i], opposite[i] = (counts[1:] - leave_out).ravel(), (
                counts[:-1] - counts[1:]
            ).ravel()
        is_one = to_bit_planes(events).astype(np.float32)
        is_zero = 1 - is_one
        return (
            matching * is_zero + opposite * is_one,
            matching * is_one + opposite * is_zero,
        )


class Mixer:
    """Computes a gated, weighted sum of the predictors' log-odds, then calibrates it.

    The counts of the three longest contexts select the gate. Calibration applies one curve per bit
    prefix to the mixed log-odds. Both the weights and the curves are trained online with AdaGrad.
    """

    def __init__(self, predictors: BitPredictors, parameters: np.ndarray | None = None):
        n_weights = len(_ORDERS) * _NUM_GATES
        if parameters is None:
            parameters = np.append(
                np.full(n_weights, 1 / len(_ORDERS)), np.zeros(256 * _NUM_KNOTS)
            )
        self.parameters = parameters.astype(np.float32)
        self.predictors = predictors
        self._weights = self.parameters[:n_weights].reshape(len(_ORDERS), _NUM_GATES)
        self._curves = self.parameters[n_weights:]
        self._squared_steps = np.full(parameters.size, _INERTIA)

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event, in bits."""
        inputs, gates = _inputs_and_gates(events, *self.predictors.seen(events))
        calibrated = self._refine(events, self._mix(inputs, gates))[0]
        error_logits = calibrated * (1 - 2 * to_bit_planes(events).view(np.int8))
        return np.log1p(np.exp(error_logits)).reshape(8, -1).sum(axis=0) / np.log(2)

    def learn(self, events: np.ndarray, times: np.ndarray) -> None:
        """Take one gradient step on already counted events, using leave-one-out counts to treat each as unseen."""
        bits = to_bit_planes(events).astype(np.float32)
        inputs, gates = _inputs_and_gates(
            events, *self.predictors.seen(events, leave_out=True)
        )
        mixed = self._mix(inputs, gates)
        calibrated, knots, fraction = self._refine(events, mixed)

        sample_weights = np.tile(times.astype(np.float32), 8)
        mix_error, final_error = (
            sample_weights * (bits - 1 / (1 + np.exp(-logits)))
            for logits in (mixed, calibrated)
        )
        curve_grad = np.bincount(knots, final_error * (1 - fraction), self._curves.size)
        curve_grad += np.bincount(knots + 1, final_error * fraction, self._curves.size)
        grad = np.concatenate(
            [
                *(
                    np.bincount(gates, mix_error * logits, _NUM_GATES)
                    for logits in inputs
                ),
                curve_grad,
            ]
        )
        self._squared_steps += grad * grad
        self.parameters += _LEARNING_RATE * grad / np.sqrt(self._squared_steps)

    def _mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.einsum("pb,pb->b", _gather(self._weights, gates), inputs).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

    def _refine(
        self, events: np.ndarray, mixed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the calibrated log-odds, lower knot index and interpolation fraction for each mixed value."""
        prefixes = (((events & 0xFF).view(np.int64) | 256) >> (_SHIFTS + 1)).ravel()
        lower = np.floor(mixed)
        knots = prefixes * _NUM_KNOTS + lower.astype(np.int64) + _MAX_LOG_ODDS
        fraction = mixed - lower
        correction = (
            _gather(self._curves, knots) * (1 - fraction)
            + _gather(self._curves[1:], knots) * fraction
        )
        return mixed + correction, knots, fraction


def to_bit_planes(events: np.ndarray) -> np.ndarray:
    """Return the concatenated bit planes of the events' bytes, most significant first."""
    return ((events.astype(np.uint8) >> _SHIFTS.astype(np.uint8)) & 1).ravel()


def context_mask(order: int) -> int:
    """Return the bitmask that selects an event's byte and ``order`` bytes of context."""
    return (256 << 8 * order) - 1


def count_short_contexts(events: np.ndarray, times: np.ndarray) -> list[BitCounts]:
    """Build the count tables for the short contexts, whose cardinality is bounded by the alphabet."""
    return [BitCounts(order, events, times) for order in SHORT_ORDERS]


def _inputs_and_gates(
    events: np.ndarray, zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictors' log-odds and the gate index for each bit. Modifies ``zeros`` and ``ones`` in place."""
    gates = np.tile(events >> 8 * (_ORDERS[-2] + 1) > 0, 8).view(np.uint8)
    for totals in zeros[-3:] + ones[-3:]:
        gates = gates * (len(_CONFIDENCE_STEPS) + 1)
        for threshold in _CONFIDENCE_STEPS:
            gates += totals >= threshold
    zeros += _PSEUDO_COUNT
    ones += _PSEUDO_COUNT
    ones /= zeros
    return np.log(ones, out=ones), gates.astype(np.intp)


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices are always in range; "wrap" mode is just faster than numpy's "raise"."""
    return table.take(indices, axis=-1, mode="wrap")
