"""A small gated recurrent language model in numpy.

Words are numbered by falling frequency and cut into classes of equal size; the output is the
probability of the class times that of the word within it. Documents run side by side in lanes, with the
state carried from window to window and cleared where a document begins.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

END, RARE = 0, 1      # numbers of the end of a document and of any word outside the vocabulary
LANES, WINDOW, RATE = 256, 24, 0.03   # documents side by side and steps before each change of the weights, and its size


@dataclass
class Lanes:
    """Word numbers and documents step by step, longest lane first; ``first[t]:first[t + 1]`` are those of step t.

    Lanes that have ended take no room, so one very long document costs no more than its words.
    """

    words: np.ndarray
    document: np.ndarray
    begins: np.ndarray
    first: np.ndarray

    def window(self, at: int, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, document starts and live cells of some steps by the lanes that are live in the first of them."""
        cuts = self.first[at:at + steps + 1]
        live = np.arange(cuts[1] - cuts[0]) < np.diff(cuts)[:, None]
        words, begins = np.zeros(live.shape, np.int32), np.zeros(live.shape, bool)
        words[live], begins[live] = self.words[cuts[0]:cuts[-1]], self.begins[cuts[0]:cuts[-1]]
        return words, begins, live


def pack(words: np.ndarray, first: np.ndarray, most: int) -> Lanes:
    """Deal documents (``first[i]:first[i + 1]``, each with its end) to at most ``most`` lanes of like length."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    heap = [(0, lane) for lane in range(max(1, min(most, len(sizes))))]
    place = np.zeros((2, len(sizes)), np.int64)
    for d in order.tolist():
        filled, lane = heap[0]
        place[:, d] = filled, lane
        heapq.heapreplace(heap, (filled + int(sizes[d]), lane))
    lengths = np.array([filled for filled, _ in sorted(heap, key=lambda x: x[1])])
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    live = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    steps = np.concatenate(([0], np.cumsum(live)))
    out = Lanes(np.zeros(len(words), np.int32), np.zeros(len(words), np.int32), np.zeros(len(words), bool), steps)
    for d in np.flatnonzero(sizes).tolist():
        cells = steps[place[0, d]:place[0, d] + sizes[d]] + rank[place[1, d]]
        out.words[cells], out.document[cells], out.begins[cells[0]] = words[first[d]:first[d + 1]], d, True
    return out


def cut(first: np.ndarray, longest: int) -> np.ndarray:
    """Where documents begin if those of more than ``longest`` words go on as further documents."""
    parts = -(-np.diff(first) // longest)
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(first[:-1], parts) + turn * longest, first[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _softmax(x: np.ndarray, own: np.ndarray, error: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The log probability of one column of each row and, if asked, how far all are from giving it certainty."""
    rows = np.arange(len(x))
    x = x - x.max(1, keepdims=True)
    mine = x[rows, own]
    np.exp(x, out=x)
    total = x.sum(1)
    if not error:
        return mine - np.log(total), None
    x /= total[:, None]
    x[rows, own] -= 1
    return mine - np.log(total), x


class GatedModel:
    """Gates get a row of ``given`` for the word before and ``carried`` times the state."""

    def __init__(self, weights: np.ndarray, hidden: int = 12, seed: int = 5):
        """``weights`` are the smoothed counts of all words in order; the untrained model gives each
        word its share of them."""
        draw, n = np.random.default_rng(seed), len(weights)
        self.hidden, self.size = hidden, max(1, int(np.ceil(np.sqrt(n))))
        self.classes = -(-n // self.size)
        share = np.zeros(self.classes * self.size)
        share[:n] = weights / weights.sum()
        share = share.reshape(self.classes, self.size)
        in_class = share.sum(1, keepdims=True)
        self.params = {
            "given": draw.normal(0, 0.3, (n, 3 * hidden)), "carried": draw.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
            "class": np.zeros((hidden, self.classes)), "class_bias": np.log(in_class[:, 0]),
            "word": np.zeros((self.classes, hidden, self.size)),
            "word_bias": np.log(np.maximum(share / in_class, 1e-30)),
        }
        self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.params.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for k, v in self.params.items():
            self.params[k] = flat[at:at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def _step(self, word: np.ndarray, state: np.ndarray):
        h, given, carried = self.hidden, self.params["given"][word], state @ self.params["carried"]
        gates = _sigmoid(given[:, :2 * h] + carried[:, :2 * h])
        reset, keep = gates[:, :h], gates[:, h:]
        new = np.tanh(given[:, 2 * h:] + reset * carried[:, 2 * h:])
        return new + keep * (state - new), reset, keep, new, carried[:, 2 * h:]

    def _outputs(self, states: np.ndarray, words: np.ndarray, grads: dict | None = None):
        """Natural log probabilities of ``words``; with ``grads``, adds to them and returns the states' too."""
        p, kind, inside = self.params, words // self.size, words % self.size
        out, error = _softmax(states @ p["class"] + p["class_bias"], kind, grads is not None)
        back = None
        if grads is not None:
            grads["class"] += states.T @ error
            grads["class_bias"] += error.sum(0)
            back = error @ p["class"].T
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[c]:cuts[c + 1]]
            here = states[at]
            logs, error = _softmax(here @ p["word"][c] + p["word_bias"][c], inside[at], grads is not None)
            out[at] += logs
            if grads is not None:
                grads["word"][c] += here.T @ error
                grads["word_bias"][c] += error.sum(0)
                back[at] += error @ p["word"][c].T
        return out, back

    def score(self, words: np.ndarray, first: np.ndarray, lanes: int = 256, window: int = 32) -> np.ndarray:
        """The natural log probability of every document; ``words`` hold an END after each."""
        total = np.zeros(len(first) - 1)
        if not len(words):
            return total
        packed = pack(words, first, lanes)
        n = int(packed.first[1])
        state, before = np.zeros((n, self.hidden), np.float32), np.full(n, END)
        for at in range(0, len(packed.first) - 1, window):
            cuts, states = packed.first[at:at + window + 1], []
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                past = state[:stop - start] * ~packed.begins[start:stop, None]
                state = self._step(before[:stop - start], past)[0]
                before = packed.words[start:stop]
                states.append(state)
            part = slice(int(cuts[0]), int(cuts[-1]))
            logs, _ = self._outputs(np.concatenate(states), packed.words[part])
            total += np.bincount(packed.document[part], logs, len(total))
        return total

    def gradients(self, words: np.ndarray, before: np.ndarray, keep: np.ndarray, state: np.ndarray, live: np.ndarray):
        """Loss and gradients over one window (steps by lanes), back to its first step; and the last state.

        ``keep`` is 0 where a document begins; ``live`` is False where a lane has ended.
        """
        h, p = self.hidden, self.params
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        tape = []
        for t in range(len(words)):
            past = state * keep[t][:, None]
            state, *gates = self._step(before[t], past)
            tape.append((state, past, *gates))
        states, past, reset, stay, new, carried = map(np.stack, zip(*tape))
        logs, back = self._outputs(states[live], words[live], grads)
        pulls = np.zeros(states.shape, back.dtype)
        pulls[live] = back
        # What the pull on a state is worth for each gate, for all steps at once.
        to_new = (1 - stay) * (1 - new ** 2)
        to_stay = (past - new) * stay * (1 - stay)
        to_reset = to_new * carried * reset * (1 - reset)
        inner = np.empty((*words.shape, 3 * h), back.dtype)
        pull = np.zeros_like(state)
        for t in reversed(range(len(words))):
            pull = pull + pulls[t]
            inner[t, :, :h], inner[t, :, h:2 * h] = pull * to_reset[t], pull * to_stay[t]
            pulls[t] = pull * to_new[t]
            inner[t, :, 2 * h:] = pulls[t] * reset[t]
            pull = (pull * stay[t] + inner[t] @ p["carried"].T) * keep[t][:, None]
        grads["carried"] += past.reshape(-1, h).T @ inner.reshape(-1, 3 * h)
        inputs = np.concatenate([inner[:, :, :2 * h], pulls], 2)
        order = np.argsort(before.ravel(), kind="stable")
        met, begin = np.unique(before.ravel()[order], return_index=True)
        grads["given"][met] = np.add.reduceat(inputs.reshape(-1, 3 * h)[order], begin)
        return -logs.sum(), grads, state

    def train(self, words: np.ndarray, first: np.ndarray, lanes: int = LANES, window: int = WINDOW, rate: float = RATE) -> None:
        """One pass of truncated backpropagation over the documents, with Adam steps.

        A document longer than the mean lane is cut, so that all lanes end at about the same time.
        """
        if not len(words):
            return
        packed = pack(words, cut(first, max(window, -(-len(words) // lanes))), lanes)
        n = int(packed.first[1])
        state, last = np.zeros((n, self.hidden), np.float32), np.full(n, END, np.int32)
        mean, square = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for turn, at in enumerate(range(0, len(packed.first) - 1, window), 1):
            now, begins, live = packed.window(at, window)
            before = np.vstack([last[:now.shape[1]], now[:-1]])
            _, grads, state = self.gradients(now, before, (~begins).astype(np.float32), state[:now.shape[1]], live)
            last, size = now[-1], live.sum()
            norm = np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values())) / size
            # A window with few lanes left tells little, so it moves the model less.
            step = rate * min(1.0, size / (lanes * window)) * np.sqrt(1 - 0.99 ** turn) / (1 - 0.9 ** turn)
            for k, g in grads.items():
                g *= min(1.0, 1 / max(norm, 1e-9)) / size
                mean[k] *= 0.9
                mean[k] += 0.1 * g
                np.multiply(g, g, out=g)
                square[k] *= 0.99
                square[k] += 0.01 * g
                np.sqrt(square[k], out=g)
                g += 1e-6
                np.divide(mean[k], g, out=g)
                g *= step
                self.params[k] -= g
