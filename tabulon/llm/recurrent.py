"""A small recurrent text classifier, trained with numpy.

A word enters as two vectors: one of its own, and the mean of those of its
character n-grams, so unseen words with known parts are recognised. Gated
recurrent units read a window of words in both directions, attention pools
their states, and a linear layer gives the window's score.

A text is read as overlapping windows and scores as its highest window. So
training needs labels of whole texts only: in each pass the highest window of
every text stands for it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import numpy as np

WORD = re.compile(r"\w+")
#: Longer runs of word characters are read as words of so many, which overlap by so many.
LONGEST, OVERLAP = 40, 20
WINDOW, STRIDE = 32, 24
WORD_ROWS, PART_ROWS, WIDTH, STATES = 1 << 14, 1 << 14, 8, 8
#: Pull of the tables' rows towards zero.
DECAY = 1e-6
#: Words whose inputs a classifier remembers at once.
MEMORY = 50_000


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; long runs, as in scripts without spaces, give several."""
    words = []
    for run in WORD.findall(text.lower()):
        if len(run) <= LONGEST:
            words.append(run)
        else:
            words += (run[i : i + LONGEST] for i in range(0, len(run) - OVERLAP, LONGEST - OVERLAP))
    return words


def parts_of(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words' byte 3- to 5-grams, their ends marked, word after word; and how many each word has."""
    marked = [f"<{word}>".encode() for word in words]
    data = np.frombuffer(b"".join(marked) + bytes(5), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    owner = np.append(word, np.full(5, -1))
    grams = np.zeros((len(word), 3), np.int64)
    value = data[: len(word)] * 331 + data[1 : len(word) + 1]
    for i, n in enumerate((3, 4, 5)):
        value = value * 331 + data[n - 1 : len(word) + n - 1]
        grams[:, i] = np.where(owner[n - 1 : len(word) + n - 1] == word, (value * 0x9E3779B1 >> 16) % PART_ROWS, -1)
    there = grams >= 0
    return grams[there], np.bincount(word, there.sum(axis=1), len(words)).astype(np.int64)


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[first], np.add.reduceat(values[order], first)


def windows_of(count: int) -> np.ndarray:
    """Positions of the words in each window of a text of ``count`` words; -1 beyond its end."""
    starts = np.arange(0, max(1, count - WINDOW + STRIDE), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < count, at, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Numbering(dict):
    """Numbers words from 1 as they are looked up; ``new`` has those not yet taken in."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self) + 1
        return number


class Classifier:
    """Parameters by name, and the passes over windows."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        small = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
        self.p = {
            "words": small(WORD_ROWS, WIDTH) / 3, "parts": small(PART_ROWS, WIDTH),
            "in": small(2, 2 * WIDTH, 3 * STATES), "in_bias": np.zeros((2, 3 * STATES), np.float32), "state": small(2, STATES, 3 * STATES),
            "attend": small(2 * STATES), "out": small(2 * STATES), "bias": np.full(1, -1, np.float32),
        }
        self._known = Numbering()
        self._inputs = np.zeros((1, 2, 3 * STATES), np.float32)

    def vectors(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The input vectors of words, and the table rows that they come from."""
        own = np.array([zlib.crc32(w.encode()) % WORD_ROWS for w in words])
        rows, sizes = parts_of(words)
        return self._vectors(own, rows, sizes), own, rows, sizes

    def _vectors(self, own: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        starts = np.cumsum(sizes) - sizes
        return np.hstack([self.p["words"][own], np.add.reduceat(self.p["parts"][rows], starts) / sizes[:, None]]).astype(np.float32)

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([vectors @ self.p["in"][k] + self.p["in_bias"][k] for k in (0, 1)], axis=1)

    def _read(self, inputs: np.ndarray, present: np.ndarray, k: int, keep: list | None = None) -> np.ndarray:
        """States after each word, in the order of the text; direction ``k``."""
        state, size = np.zeros((inputs.shape[0], STATES), np.float32), STATES
        states = np.empty((WINDOW, len(inputs), size), np.float32)
        for t in range(WINDOW) if k == 0 else reversed(range(WINDOW)):
            x, memory = inputs[:, t], state @ self.p["state"][k]
            gates = _sigmoid(x[:, : 2 * size] + memory[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + reset * memory[:, 2 * size :])
            after = np.where(present[:, t, None], new + update * (state - new), state)
            if keep is not None:
                keep.append((t, state, update, reset, new, memory[:, 2 * size :]))
            states[t] = state = after
        return states

    def _score(self, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(present.T, states @ self.p["attend"], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"], weight, pooled

    def scores(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The score of each window; ``at`` has its words as rows of ``inputs``, or -1."""
        out = []
        for start in range(0, len(at), 4096):
            part = at[start : start + 4096]
            states = np.concatenate([self._read(inputs[part, k], part >= 0, k) for k in (0, 1)], axis=2)
            out.append(self._score(states, part >= 0)[0])
        return np.concatenate(out)

    def gradients(self, vectors: np.ndarray, at: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the log loss of windows: by parameter, and by input vector."""
        present, inputs, kept = at >= 0, self._project(vectors), ([], [])
        states = np.concatenate([self._read(inputs[at, k], present, k, kept[k]) for k in (0, 1)], axis=2)
        logit, weight, pooled = self._score(states, present)
        d_logit = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        d_pooled = d_logit[:, None] * self.p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0)) * present.T
        d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * self.p["attend"]
        grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_attend, states)}
        size, d_inputs = STATES, np.empty((WINDOW, len(at), 2, 3 * STATES), np.float32)
        for name in ("in", "in_bias", "state"):
            grads[name] = np.zeros_like(self.p[name])
        for k in (0, 1):
            carried = np.zeros((len(at), size), np.float32)
            for t, state, update, reset, new, memory in reversed(kept[k]):
                total = carried + d_states[t, :, k * size : (k + 1) * size]
                here = total * present[:, t, None]
                d_new = here * (1 - update) * (1 - new * new)
                d_x = np.hstack([here * (state - new) * update * (1 - update), d_new * memory * reset * (1 - reset), d_new])
                d_memory = d_x.copy()
                d_memory[:, 2 * size :] *= reset
                grads["state"][k] += state.T @ d_memory
                carried = total - here + here * update + d_memory @ self.p["state"][k].T
                d_inputs[t, :, k] = d_x
        words = at.T.ravel()
        used, sums = summed(words[words >= 0], d_inputs.reshape(-1, 6 * size)[words >= 0])
        sums = sums.reshape(-1, 2, 3 * size)
        d_vectors = np.zeros_like(vectors)
        for k in (0, 1):
            grads["in"][k], grads["in_bias"][k] = vectors[used].T @ sums[:, k], sums[:, k].sum(axis=0)
            d_vectors[used] += sums[:, k] @ self.p["in"][k].T
        return grads, d_vectors

    def fit(self, texts: Sequence[str], labels: Sequence[int], passes: int = 8, batch: int = 128, rate: float = 0.015, seed: int = 2) -> Classifier:
        """Trains on texts with labels 0 and 1, by Adam."""
        draw, number = np.random.default_rng(seed), {}
        found = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int64) for t in texts]
        if not number:
            return self
        _, own, rows, sizes = self.vectors(list(number))
        starts = np.cumsum(sizes) - sizes
        spans = [np.where((at := windows_of(len(words))) >= 0, words[at] if len(words) else -1, -1) for words in found]
        every, ends = np.concatenate(spans), np.cumsum([len(s) for s in spans])
        begins, label = ends - [len(s) for s in spans], np.array(labels, np.float32)
        moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in self.p.items()}
        step = 0
        for turn in range(passes):
            if turn < 3:
                chosen = [draw.integers(begins, ends) for _ in range(4)]
            elif turn % 2:
                scores = self.scores(self._project(self._vectors(own, rows, sizes)), every)
                chosen = [np.array([b + scores[b:e].argmax() for b, e in zip(begins, ends, strict=True)])]
                chosen.append(np.where(label == 0, draw.integers(begins, ends), chosen[0]))
            order = draw.permutation(len(texts) * len(chosen))
            windows, truth = np.concatenate(chosen)[order], np.tile(label, len(chosen))[order]
            for start in range(0, len(windows), batch):
                at = every[windows[start : start + batch]]
                used, back = np.unique(at, return_inverse=True)
                used, back = (used[1:], back - 1) if used[0] < 0 else (used, back)
                if not len(used):
                    continue
                counts = sizes[used]
                pieces = rows[np.repeat(starts[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
                vectors = self._vectors(own[used], pieces, counts)
                # Now and then a word must be known by its parts alone.
                seen = draw.random(len(used)) < 0.6
                vectors[:, :WIDTH] *= seen[:, None]
                grads, d_vectors = self.gradients(vectors, back.reshape(at.shape), truth[start : start + batch])
                by_part = np.repeat(d_vectors[:, WIDTH:] / counts[:, None], counts, axis=0)
                for name, at_rows, values in (("words", own[used], d_vectors[:, :WIDTH] * seen[:, None]), ("parts", pieces, by_part)):
                    grads[name] = DECAY * self.p[name]
                    touched, sums = summed(at_rows, values)
                    grads[name][touched] += sums
                step += 1
                for name, (mean, power) in moments.items():
                    mean += 0.1 * (grads[name] - mean)
                    power += 0.001 * (grads[name] ** 2 - power)
                    self.p[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """For each whole text the score, from 0 to 1, of its highest window."""
        out = np.empty(len(texts))
        for start in range(0, len(texts), 256):
            if len(self._known) > MEMORY:
                self._known, self._inputs = Numbering(), self._inputs[:1]
            spans = []
            for text in texts[start : start + 256]:
                words = words_of(text or "")
                spans.append(np.array([*map(self._known.__getitem__, words), -1])[windows_of(len(words))])
            if self._known.new:
                self._inputs = np.concatenate([self._inputs, self._project(self.vectors(self._known.new)[0])])
                self._known.new = []
            scores = self.scores(self._inputs, np.concatenate(spans))
            begins = np.cumsum([0, *(len(s) for s in spans[:-1])])
            out[start : start + 256] = _sigmoid(np.maximum.reduceat(scores, begins))
        return out
