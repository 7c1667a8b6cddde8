"""A gated recurrent network over word ids, with its training, in numpy.

The output softmax is factored: the network first predicts a word's class, then the word among the
members of its class, so a word costs two short softmaxes instead of one over the vocabulary.
Texts are laid end to end in parallel lanes. The state is carried from window to window of a lane and
set to zero where a text starts, so every text is read as a whole, however long it is. Training
cuts the gradient, not the state, at the edge of a window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

#: Classes, members of each class, and units of the state.
CLASSES, MEMBERS, UNITS = 64, 64, 16
#: Steps of a window.
WINDOW = 32

Weights = dict[str, np.ndarray]


def start_weights(counts: np.ndarray, seed: int = 7) -> Weights:
    """Weights under which every word is as likely as its share of ``counts``, whatever came before.

    Word ``i`` is member ``i % MEMBERS`` of class ``i // MEMBERS``.
    """
    share = np.zeros(CLASSES * MEMBERS)
    share[: len(counts)] = counts
    share = share.reshape(CLASSES, MEMBERS) + 1e-9
    random = np.random.default_rng(seed)

    def small(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    return {
        "inputs": small(CLASSES * MEMBERS, 3 * UNITS, scale=0.1),
        "carry": small(UNITS, 3 * UNITS, scale=0.5 / UNITS**0.5),
        "gates": np.zeros(3 * UNITS, np.float32),
        "classes": small(UNITS, CLASSES, scale=0.01),
        "class_start": np.log(share.sum(1)).astype(np.float32),
        "members": small(CLASSES, UNITS, MEMBERS, scale=0.01),
        "member_start": np.log(share).astype(np.float32),
    }


def lanes(texts: Sequence[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Lay texts end to end in at most ``width`` lanes of about equal length, the longest lane first.

    Returns the ids ``[step, lane]``, -1 after the last text of a lane, where texts start, and each
    text's lane and first step.
    """
    heap = [(0, lane) for lane in range(max(1, min(width, len(texts))))]
    places: list[tuple[int, int]] = [(0, 0)] * len(texts)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        used, lane = heap[0]
        places[i] = (lane, used)
        heapq.heapreplace(heap, (used + len(texts[i]), lane))
    rank = {lane: i for i, (_, lane) in enumerate(sorted(heap, reverse=True))}
    places = [(rank[lane], first) for lane, first in places]
    ids = np.full((max(used for used, _ in heap), len(heap)), -1, np.int32)
    starts = np.zeros(ids.shape, bool)
    for text, (lane, first) in zip(texts, places):
        ids[first : first + len(text), lane] = text
        starts[first : first + 1, lane] = True
    return ids, starts, places


def windows(ids: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Steps and lanes of each window, without lanes that have ended."""
    for first in range(0, len(ids), WINDOW):
        yield slice(first, first + WINDOW), slice(0, int((ids[first] >= 0).sum()))


def _choose(logits: np.ndarray, chosen: np.ndarray, with_slope: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the ``chosen`` column of each row under a softmax, and its slope by ``logits``.

    Logits stay near the logarithms of word shares, so no exponential overflows. ``logits`` is overwritten.
    """
    rows = np.arange(len(chosen))
    found = logits[rows, chosen]
    parts = np.exp(logits, out=logits)
    total = parts @ np.ones(parts.shape[1], parts.dtype)
    found -= np.log(total)
    if not with_slope:
        return found, None
    parts *= (-1 / total)[:, None]
    parts[rows, chosen] += 1
    return found, parts


def _turned(values: np.ndarray) -> np.ndarray:
    """A copy with the last two axes swapped: units by lanes in the recurrence, lanes by units elsewhere."""
    return np.ascontiguousarray(values.transpose(0, 2, 1))


def read_window(w: Weights, ids: np.ndarray, starts: np.ndarray, state: np.ndarray):
    """Run the gates over one window; returns the states before each step, what training needs, and the last state."""
    kind, steps, width = w["carry"].dtype, *ids.shape
    states = np.empty((steps + 1, UNITS, width), kind)
    states[0] = state.T
    # A sigmoid is a hyperbolic tangent of half its argument, so both gates are halved beforehand.
    half = np.repeat(np.array([0.5, 0.5, 1], kind), UNITS)
    given, carry = _turned((w["inputs"][ids] + w["gates"]) * half), np.ascontiguousarray((w["carry"] * half).T)
    gates, carried, fresh = np.empty((steps, 2 * UNITS, width), kind), np.empty(given.shape, kind), np.empty((steps, UNITS, width), kind)
    begins = starts.any(axis=1).tolist()
    for t in range(steps):
        now, gate, own, new, after = states[t], gates[t], carried[t], fresh[t], states[t + 1]
        if begins[t]:
            now[:, starts[t]] = 0
        np.matmul(carry, now, out=own)
        np.add(given[t, : 2 * UNITS], own[: 2 * UNITS], out=gate)
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        np.multiply(gate[UNITS:], own[2 * UNITS :], out=new)
        new += given[t, 2 * UNITS :]
        np.tanh(new, out=new)
        np.subtract(now, new, out=after)
        after *= gate[:UNITS]
        after += new
    return _turned(states[:-1]), (states[:-1], gates[:, :UNITS], gates[:, UNITS:], fresh, carried[:, 2 * UNITS :]), states[-1].T


def _with_start(weights: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Output weights with their start values as one more row, for states with a last unit of 1."""
    return np.concatenate([weights, start[..., None, :]], axis=-2)


def predict(w: Weights, states: np.ndarray, ids: np.ndarray, gradient: Weights | None = None):
    """Natural log-probability of each word after its state; with ``gradient``, also the slope by state.

    ``gradient`` receives the slopes of the summed log-probability by the output weights.
    """
    learns = gradient is not None
    # Words of one class follow each other, so only the products with its members are made class by class.
    order = np.argsort((ids // MEMBERS).astype(np.int8), kind="stable")
    of_class, member = np.divmod(ids[order], MEMBERS)
    edges = np.searchsorted(of_class, np.arange(CLASSES + 1)).tolist()
    spans = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    classes, members = _with_start(w["classes"], w["class_start"]), _with_start(w["members"], w["member_start"])
    given = np.ones((len(ids), UNITS + 1), classes.dtype)
    given[:, :UNITS] = states[order]
    class_logs, class_slope = _choose(given @ classes, of_class, learns)
    logits = np.empty((len(ids), MEMBERS), classes.dtype)
    for c, here in spans:
        np.matmul(given[here], members[c], out=logits[here])
    member_logs, member_slope = _choose(logits, member, learns)
    found = np.empty_like(member_logs)
    found[order] = class_logs + member_logs
    if not learns:
        return found
    by_classes, by_members, by_given = given.T @ class_slope, np.zeros_like(members), np.empty_like(given[:, :UNITS])
    for c, here in spans:
        np.matmul(given[here].T, member_slope[here], out=by_members[c])
        np.matmul(member_slope[here], w["members"][c].T, out=by_given[here])
    by_given += class_slope @ w["classes"].T
    gradient["classes"], gradient["class_start"] = by_classes[:-1], by_classes[-1]
    gradient["members"], gradient["member_start"] = by_members[:, :-1], by_members[:, -1]
    by_state = np.empty_like(by_given)
    by_state[order] = by_given
    return found, by_state


def slopes(w: Weights, ids: np.ndarray, starts: np.ndarray, state: np.ndarray) -> tuple[float, Weights, np.ndarray]:
    """Summed log-probability of a window, its slopes by all weights, and the last state."""
    before, (states, update, reset, fresh, carried), last = read_window(w, ids, starts, state)
    real = ids >= 0
    gradient: Weights = {}
    logs, by_state = predict(w, before[real], ids[real], gradient)
    outside = np.zeros_like(before)
    outside[real] = by_state
    outside = _turned(outside)
    # All factors that do not depend on later steps are worked out at once.
    to_fresh = (1 - update) * (1 - fresh * fresh)
    to_update = (states - fresh) * update * (1 - update)
    to_reset = carried * reset * (1 - reset)
    by_fresh, by_carried = np.empty_like(fresh), np.empty((len(ids), 3 * UNITS, ids.shape[1]), fresh.dtype)
    begins, behind = starts.any(axis=1).tolist(), np.zeros_like(fresh[0])
    for t in range(len(ids) - 1, -1, -1):
        new, own = by_fresh[t], by_carried[t]
        np.multiply(behind, to_fresh[t], out=new)
        np.multiply(behind, to_update[t], out=own[:UNITS])
        np.multiply(new, to_reset[t], out=own[UNITS : 2 * UNITS])
        np.multiply(new, reset[t], out=own[2 * UNITS :])
        behind *= update[t]
        behind += w["carry"] @ own
        behind += outside[t]
        if begins[t]:
            behind[:, starts[t]] = 0
    by_given = _turned(by_carried)
    gradient["carry"] = before.reshape(-1, UNITS).T @ by_given.reshape(-1, 3 * UNITS)
    by_given[..., 2 * UNITS :] = by_fresh.transpose(0, 2, 1)
    gradient["gates"] = by_given.sum((0, 1))
    gradient["inputs"] = by_given
    return float(logs.sum()), gradient, last


class Trainer:
    """Weights that follow the slopes of window after window, with a step size of their own for each (AdaGrad)."""

    def __init__(self, weights: Weights, rate: float = 0.1, width: int = 64):
        self.weights = {name: value.copy() for name, value in weights.items()}
        self._seen = {name: np.full(value.shape, 1e-9, np.float32) for name, value in weights.items()}
        self._rate, self._width = rate, width
        self.words = 0

    def _step(self, name: str, slope: np.ndarray, at=slice(None)) -> None:
        self._seen[name][at] += slope * slope
        self.weights[name][at] += self._rate * slope / np.sqrt(self._seen[name][at])

    def read(self, texts: Sequence[np.ndarray]) -> None:
        """Learn from whole texts, given as word ids."""
        ids, starts, _ = lanes(texts, self._width)
        state = np.zeros((ids.shape[1], UNITS), np.float32)
        for at in windows(ids):
            window = ids[at]
            n = int((window >= 0).sum())
            _, gradient, state = slopes(self.weights, window, starts[at], state[at[1]])
            by_word = gradient.pop("inputs")
            order = np.argsort(window.ravel().astype(np.int16), kind="stable")
            words, first = np.unique(window.ravel()[order], return_index=True)
            total = np.add.reduceat(by_word.reshape(-1, 3 * UNITS)[order], first)
            self._step("inputs", total[words >= 0] / n, words[words >= 0])
            for name, slope in gradient.items():
                self._step(name, slope / n)
            self.words += n


def log_probabilities(w: Weights, texts: Sequence[np.ndarray], width: int = 256) -> Iterator[float]:
    """Natural log-probability of each whole text, given as word ids."""
    ids, starts, places = lanes(texts, width)
    logs = np.zeros(ids.shape, np.float32)
    state = np.zeros((ids.shape[1], UNITS), np.float32)
    for at in windows(ids):
        window = ids[at]
        before, _, state = read_window(w, window, starts[at], state[at[1]])
        real = window >= 0
        logs[at][real] = predict(w, before[real], window[real])
    for text, (lane, start) in zip(texts, places):
        yield float(logs[start : start + len(text), lane].sum(dtype=np.float64))
