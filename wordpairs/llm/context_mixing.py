"""Adaptive context-mixing model for a block of token ids, combining predictions of orders 0 to 2.

Symbols are indices into the block's alphabet, and probabilities are integer masses. Order 0 gives each symbol its count
so far, plus 1. Orders 1 and 2 each predict the symbol that last followed the same one- or two-symbol context, and add a
weight to its mass. Weights are learned from past prediction outcomes, separately for each state: the last two hit flags
of both contexts, and whether the predictions agree. Counts and weights converge quickly, so they are refreshed at
increasing intervals.

The encoder has the whole block and evaluates the model in one vectorized pass with `compute_symbol_intervals`. The
decoder recovers one symbol at a time, so `Predictor` vectorizes across blocks instead.
"""

import numpy as np

from wordpairs.llm.batches import lengths_to_offsets

MAX_BLOCK_TOKENS = 8192

_REFRESH_STEPS = [32 * 3**power for power in range(6)]
_PERIOD_OF_STEP = np.searchsorted(_REFRESH_STEPS, np.arange(MAX_BLOCK_TOKENS), "right")
_PAIR_SLOTS, _PAIR_MULTIPLIER = 2048, 181
_STATES, _OUTCOMES = 32, 4
_MAX_ODDS = 1024


def _take_flat(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]` on the flattened table. Skipping the bounds check makes this a third faster."""
    return table.take(indices, mode="wrap")


def _pair_context(previous: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (previous * _PAIR_MULTIPLIER + last) & (_PAIR_SLOTS - 1)


def _state(predictions: np.ndarray, hit_history: np.ndarray) -> np.ndarray:
    return hit_history[0] * 8 + hit_history[1] * 2 + (predictions[0] == predictions[1])


def _event_index(state: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return (state * 2 + hits[1]) * 2 + hits[0]


def _weight_table(
    event_counts: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute both weights, indexed by state then row: a prediction's hit odds, minus its expected order-0 mass."""
    neither, order1_only, order2_only, both = event_counts.reshape(
        -1, _STATES, _OUTCOMES
    ).T
    hits = np.array([order1_only, order2_only + both])
    expected_mass = np.square(counts, dtype=np.int32).sum(axis=1) // totals
    weights = np.minimum(
        (totals - expected_mass + 1) * (4 * hits + 1) // (4 * neither + 8),
        totals * _MAX_ODDS,
    )
    return (
        np.maximum(weights - expected_mass, 0)
        .transpose(1, 2, 0)
        .astype(np.int32)
        .ravel()
        .view(np.int64)
    )


def _weights_at(table: np.ndarray, state: np.ndarray, rows: np.ndarray) -> np.ndarray:
    packed_weights = _take_flat(table, state * np.int64(len(table) // _STATES) + rows)
    return packed_weights.view(np.int32).reshape(-1, 2).T.copy()


def _predicted_mass(
    predictions: np.ndarray, weights: np.ndarray, symbol: np.ndarray, hits: np.ndarray
) -> tuple:
    """Return the mass that the predictions add to lower symbols and to the symbol itself."""
    mass_below = weights * (predictions < symbol)
    symbol_mass = weights * hits
    return mass_below[0] + mass_below[1], symbol_mass[0] + symbol_mass[1]


def _lookup_context_history(
    symbols: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol that last followed each step's context and that context's last two hit flags; 0 if unseen."""
    order = contexts.argsort(kind="stable")
    sorted_contexts = _take_flat(contexts, order)
    prev_occurrence = np.full(len(symbols) + 1, len(symbols))
    prev_occurrence[order[1:]] = order[:-1]
    prev_occurrence[order[1:][sorted_contexts[1:] != sorted_contexts[:-1]]] = len(
        symbols
    )
    symbols = np.concatenate([symbols, np.zeros(1, np.int16)])
    predictions = _take_flat(symbols, prev_occurrence)
    hits = (predictions == symbols).astype(np.int16)
    hits[-1] = 0
    last_hits = _take_flat(hits, prev_occurrence)
    return (
        predictions[:-1],
        (last_hits + 2 * _take_flat(last_hits, prev_occurrence))[:-1],
    )


def _cumulative_counts_by_period(
    values: np.ndarray, size: int, periods: np.ndarray
) -> np.ndarray:
    """For each period, count the occurrences of each value below `size` in all earlier periods."""
    period_counts = np.bincount(
        periods * size + values, minlength=(periods[-1] + 1) * size
    ).reshape(-1, size)
    prior_counts = np.zeros(period_counts.shape, np.int32)
    for period in range(1, len(period_counts)):
        prior_counts[period] = prior_counts[period - 1] + period_counts[period - 1]
    return prior_counts


def compute_symbol_intervals(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (mass below, symbol mass, total mass) for each 16-bit symbol in a block, given the preceding symbols."""
    history = np.concatenate([np.zeros(2, np.int16), symbols])
    periods = _PERIOD_OF_STEP[: len(symbols)]
    contexts = history[1:-1], _pair_context(history[:-2], history[1:-1])
    predictions, hit_history = map(
        np.array,
        zip(
            *(_lookup_context_history(symbols, context) for context in contexts),
            strict=True
        ),
    )
    state = _state(predictions, hit_history)
    hits = predictions == symbols

    counts = _cumulative_counts_by_period(symbols, alphabet_size, periods) + 1
    cum_counts = counts.cumsum(axis=1, dtype=np.int32)
    indices = periods * alphabet_size + symbols
    event_counts = _cumulative_counts_by_period(
        _event_index(state, hits), _STATES * _OUTCOMES, periods
    )
    table = _weight_table(event_counts, counts, cum_counts[:, -1])
    weights = _weights_at(table, state, periods)
    count = _take_flat(counts, indices)
    mass_below, symbol_mass = _predicted_mass(predictions, weights, symbols, hits)
    return (
        _take_flat(cum_counts, indices) - count + mass_below,
        count + symbol_mass,
        _take_flat(cum_counts[:, -1], periods) + weights[0] + weights[1],
    )


def _count_by_column(values: np.ndarray, size: int) -> np.ndarray:
    counts = np.empty((values.shape[1], size), np.int16)
    for start in range(0, len(counts), 32):
        columns = values[:, start : start + 32]
        indices = (columns + np.arange(columns.shape[1]) * size).ravel()
        counts[start : start + 32] = np.bincount(
            indices, minlength=columns.shape[1] * size
        ).reshape(-1, size)
    return counts


class Predictor:
    """Decoder-side model, vectorized across blocks with one block per array lane.

    Memory lookups dominate the cost, so each lane has a single table: each symbol's cumulative count interleaved with
    its order-1 context entry, followed by the entries of the hashed order-2 contexts. An entry packs the predicted
    symbol above two bits of hit history.
    """

    def __init__(self, alphabet_sizes: np.ndarray, steps: int) -> None:
        n_lanes = len(alphabet_sizes)
        width = int(alphabet_sizes.max()) + 1
        self.symbols = np.zeros((steps, n_lanes), np.int16)
        self._events = np.zeros((steps, n_lanes), np.uint8)
        self._counts = (np.arange(width) < alphabet_sizes[:, None]).astype(np.int16)
        self._event_counts = np.zeros((n_lanes, _STATES * _OUTCOMES), np.int32)
        self._tables = np.zeros(n_lanes * (2 * width + _PAIR_SLOTS), np.int16)
        self._lanes = np.arange(n_lanes)
        self._symbol_rows = self._lanes * (2 * width + _PAIR_SLOTS)
        self._pair_rows = self._symbol_rows + 2 * width - 1
        # Offset the view by one so that the same index addresses a symbol's cumulative count and its context entry.
        self._memories, self._slots = self._tables[1:], np.stack(
            [self._symbol_rows, self._pair_rows]
        )
        self._step = self._refreshed = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Compute the predictions for the next symbol and return the total mass."""
        if self._step in _REFRESH_STEPS:
            self._refresh()
        context_entries = _take_flat(self._memories, self._slots)
        self._guesses, self._records = context_entries >> 2, context_entries & 3
        self._state = _state(self._guesses, self._records)
        self._weights = _weights_at(self._weight_table, self._state, self._lanes)
        return self._count_totals + self._weights[0] + self._weights[1]

    def accept(self, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the symbol whose interval contains `mass`, update the model and return (mass below, symbol mass)."""
        symbol = self._symbol_at(mass)
        hits = self._guesses == symbol
        self._memories[self._slots] = (self._records & 1) * 2 + hits + symbol * 4
        slot = np.add(self._symbol_rows, 2 * symbol, out=self._slots[0])
        np.add(
            self._pair_rows,
            _pair_context(self.symbols[self._step - 1], symbol),
            out=self._slots[1],
        )
        self.symbols[self._step], self._events[self._step] = symbol, _event_index(
            self._state, hits
        )
        self._step += 1

        counts_below = _take_flat(self._tables, slot)
        mass_below, symbol_mass = _predicted_mass(
            self._guesses, self._weights, symbol, hits
        )
        return (
            counts_below + mass_below,
            _take_flat(self._tables[2:], slot) - counts_below + symbol_mass,
        )

    def _symbol_at(self, mass: np.ndarray) -> np.ndarray:
        """Subtract the predictions' share of `mass`, then look up the symbol in the order-0 counts."""
        excess = mass - _take_flat(self._tables, self._symbol_rows + 2 * self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        excess[0] -= self._weights[1] * second_is_lower
        excess[1] -= self._weights[0] * ~second_is_lower
        excess = np.minimum(np.maximum(excess, 0), self._weights)
        return _take_flat(
            self._count_owners, self._count_rows + (mass - excess[0] - excess[1])
        )

    def _refresh(self) -> None:
        recent_steps, (n_lanes, width) = (
            slice(self._refreshed, self._step),
            self._counts.shape,
        )
        self._refreshed = self._step
        self._counts += _count_by_column(self.symbols[recent_steps], width)
        self._event_counts += _count_by_column(
            self._events[recent_steps], _STATES * _OUTCOMES
        )
        cum_counts = np.cumsum(self._counts, axis=1, dtype=np.int16)
        self._tables.reshape(n_lanes, -1)[:, : 2 * width : 2] = (
            cum_counts - self._counts
        )
        self._count_totals = cum_counts[:, -1].astype(np.int32)
        self._count_owners = np.repeat(
            np.tile(np.arange(width, dtype=np.int16), n_lanes), self._counts.ravel()
        )
        self._count_rows = lengths_to_offsets(self._count_totals)[:-1]
        self._weight_table = _weight_table(
            self._event_counts, self._counts, self._count_totals
        )
