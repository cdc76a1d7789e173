"""A gated recurrent network over word units with a class-factored output, in numpy.

A unit is one of the most frequent words or, for all other words, the class of their ending. The output
first chooses a class, then a word of that class, so its cost grows with the root of the number of words.
Texts run side by side in lanes. The state is carried from window to window and reset where a text begins,
so a text's log-likelihood covers it from its first word to its end however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
# Frequent words in classes of 32, and classes of endings for the rest.
CLASS_WORDS = 32
WORD_CLASSES = 31
ENDINGS = 32
WORDS = WORD_CLASSES * CLASS_WORDS
CLASSES = WORD_CLASSES + ENDINGS
UNITS = WORDS + ENDINGS
# The end of a text is the first unit; it is also what comes before a text.
END = 0
LANES = 512
STEPS = 32

SHAPES = {"input": (UNITS, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN + 1, CLASSES),
          "words": (WORD_CLASSES, HIDDEN + 1, CLASS_WORDS)}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parameters in one flat array."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name], at = flat[at:at + n].reshape(shape), at + n
    return out


def initial(unit_counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """Parameters that predict units by their frequency alone."""
    flat = np.random.default_rng(seed).normal(0, 0.1, SIZE).astype(np.float32)
    p = named(flat)
    per_word = unit_counts[:WORDS].reshape(WORD_CLASSES, CLASS_WORDS) + 1.0
    p["words"][:, -1] = np.log(per_word / per_word.sum(axis=1, keepdims=True))
    p["classes"][-1] = np.log(np.append(per_word.sum(axis=1), unit_counts[WORDS:] + 1.0) / (unit_counts.sum() + UNITS))
    return flat


def lanes(sizes: np.ndarray) -> list[np.ndarray]:
    """Texts of each lane, so that all lanes are about equally long."""
    order = np.argsort(-sizes, kind="stable")
    row, lane = np.divmod(np.arange(len(order)), LANES)
    lane = np.where(row % 2, LANES - 1 - lane, lane)
    return [order[lane == i] for i in range(min(LANES, len(order)))]


def windows(units: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(inputs, targets, places) of STEPS positions of all lanes; places index ``units``, -1 beyond a lane's end.

    An input is the unit before the target; -1 stands for the start of a text.
    """
    sizes = np.diff(first)
    rows = []
    for texts in lanes(sizes):
        n = sizes[texts]
        rows.append(np.repeat(first[texts] - np.cumsum(n) + n, n) + np.arange(n.sum()))
    before = np.append(-1, units[:-1])
    before[first[:-1]] = -1
    rows.sort(key=len, reverse=True)
    for at in range(0, len(rows[0]) if rows else 0, STEPS):
        active = [r[at:at + STEPS] for r in rows if len(r) > at]
        place = np.full((STEPS, len(active)), -1)
        for i, r in enumerate(active):
            place[:len(r), i] = r
        yield before[place], units[place], place


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def forward(p: dict[str, np.ndarray], state: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each input and what the backward pass needs."""
    states = np.empty((len(inputs), *state.shape), np.float32)
    trace = []
    for t, unit in enumerate(inputs):
        begins = unit < 0
        if begins.any():
            state = np.where(begins[:, None], np.float32(0), state)
        x = p["input"][np.maximum(unit, END)]
        g = state @ p["state"]
        gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * g[:, 2 * HIDDEN:])
        trace.append((begins, state, g, keep, reset, new))
        state = new + keep * (state - new)
        states[t] = state
    return states, trace


def _class_of(units: np.ndarray) -> np.ndarray:
    return np.where(units < WORDS, units // CLASS_WORDS, units - WORDS + WORD_CLASSES)


def outputs(p: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray,
            slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target after each state; with ``slopes`` also the loss's slope by the states."""
    ones = np.ones((len(states), 1), np.float32)
    full = np.concatenate([states, ones], axis=1)
    kind = _class_of(targets)
    at = np.arange(len(targets))
    logs = _log_softmax(full @ p["classes"])
    out = logs[at, kind]
    back = None
    if slopes is not None:
        slope = np.exp(logs)
        slope[at, kind] -= 1
        slopes["classes"] += full.T @ slope
        back = slope @ p["classes"].T
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(WORD_CLASSES + 1))
    for c in range(WORD_CLASSES):
        rows = order[bounds[c]:bounds[c + 1]]
        if len(rows):
            logs = _log_softmax(full[rows] @ p["words"][c])
            word = targets[rows] - c * CLASS_WORDS
            out[rows] += logs[np.arange(len(rows)), word]
            if slopes is not None:
                slope = np.exp(logs)
                slope[np.arange(len(rows)), word] -= 1
                slopes["words"][c] += full[rows].T @ slope
                back[rows] += slope @ p["words"][c].T
    return out, None if back is None else back[:, :HIDDEN]


def gradient(p: dict[str, np.ndarray], state: np.ndarray, inputs: np.ndarray, targets: np.ndarray,
             used: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(flat gradient, state after the window, summed loss) of one window, truncated at its start."""
    states, trace = forward(p, state, inputs)
    flat = np.zeros(SIZE, np.float32)
    slopes = named(flat)
    back = np.zeros(states.shape, np.float32)
    logs, back[used] = outputs(p, states[used], targets[used], slopes)
    by_input = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
    by_state = np.empty_like(by_input)
    carried = np.zeros_like(state)
    for t in range(len(inputs) - 1, -1, -1):
        begins, old, g, keep, reset, new = trace[t]
        d = back[t] + carried
        d_new = d * (1 - keep) * (1 - new * new)
        x = by_input[t]
        x[:, :HIDDEN] = d * (old - new) * keep * (1 - keep)
        x[:, HIDDEN:2 * HIDDEN] = d_new * g[:, 2 * HIDDEN:] * reset * (1 - reset)
        x[:, 2 * HIDDEN:] = d_new
        s = by_state[t]
        s[:, :2 * HIDDEN] = x[:, :2 * HIDDEN]
        s[:, 2 * HIDDEN:] = d_new * reset
        carried = np.where(begins[:, None], np.float32(0), d * keep + s @ p["state"].T)
    old = np.stack([x[1] for x in trace]).reshape(-1, HIDDEN)
    slopes["state"] += old.T @ by_state.reshape(-1, 3 * HIDDEN)
    unit = np.maximum(inputs.ravel(), END)
    order = np.argsort(unit, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(unit[order]) > 0))
    slopes["input"][unit[order][first]] += np.add.reduceat(by_input.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
    return flat, states[-1], -float(logs.sum())


class Trainer:
    """Adam steps over windows, with the running averages kept from call to call."""

    def __init__(self, flat: np.ndarray, rate: float):
        self.flat, self.rate = flat.copy(), rate
        self.mean, self.square = np.zeros_like(flat), np.zeros_like(flat)
        self.step = self.tokens = 0

    def learn(self, units: np.ndarray, first: np.ndarray) -> None:
        """One pass over the given texts: units[first[i]:first[i + 1]] each."""
        state = None
        for inputs, targets, place in windows(units, first):
            state = np.zeros((inputs.shape[1], HIDDEN), np.float32) if state is None else state[:inputs.shape[1]]
            used = place >= 0
            flat, state, _ = gradient(named(self.flat), state, inputs, targets, used)
            flat /= used.sum()
            self.step += 1
            self.tokens += int(used.sum())
            self.mean += np.float32(0.1) * (flat - self.mean)
            self.square += np.float32(0.01) * (flat * flat - self.square)
            rate = self.rate * np.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step)
            self.flat -= np.float32(rate) * self.mean / (np.sqrt(self.square) + np.float32(1e-6))


def log_likelihood(flat: np.ndarray, units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of the units of every text."""
    p = named(flat)
    out = np.zeros(len(units))
    state = None
    for inputs, targets, place in windows(units, first):
        state = np.zeros((inputs.shape[1], HIDDEN), np.float32) if state is None else state[:inputs.shape[1]]
        states, _ = forward(p, state, inputs)
        state = states[-1]
        used = place >= 0
        out[place[used]] = outputs(p, states[used], targets[used])[0]
    sums = np.append(0, np.cumsum(out))
    return sums[first[1:]] - sums[first[:-1]]
