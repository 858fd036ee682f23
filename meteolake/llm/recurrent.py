"""A bidirectional gated recurrent network with attention pooling, in numpy.

A text is its words; a word is a learned vector, if the network knows it,
beside the mean of learned vectors of its character triples.  Two recurrent
layers read a window of words, one from each end; attention weighs the states
and their weighted mean gives the window's logit.  Both layers run as one
stacked matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

from meteolake.llm.words import words_of

SIZE, STATE, TRIPLES, WINDOW = 12, 12, 4096, 48
Parameters = dict[str, np.ndarray]


def window_starts(n_words: int, step: int) -> range:
    """Starts of windows that cover all words; a text without words has one empty window."""
    return range(0, max(1, n_words - WINDOW + step), step)


def windows_of(rows: np.ndarray, step: int) -> np.ndarray:
    """Overlapping windows of word rows, one per line, the last ones filled up with 0."""
    starts = window_starts(len(rows), step)
    padded = np.zeros(starts[-1] + WINDOW, np.int32)
    padded[: len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


class WordTable:
    """Numbers words from 1 and holds what the network reads of each: its vocabulary number and character triples."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.rows: dict[bytes, int] = {}

    def number(self, words: Sequence[bytes]) -> np.ndarray:
        rows = self.rows
        return np.fromiter((rows.get(word) or rows.setdefault(word, len(rows) + 1) for word in words), np.int32, len(words))

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vocabulary numbers, and hashed triples with the start of each word's; row 0 is the filling."""
        known = np.fromiter((self.vocabulary.get(word, 0) for word in self.rows), np.int32, len(self.rows))
        text = np.frombuffer(b"\0" + b"\0\0".join(self.rows) + b"\0\0\0", np.uint8).astype(np.uint32)
        triples = ((text[:-2] * np.uint32(961) + text[1:-1] * np.uint32(31) + text[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        # A word of n bytes between its two marks has n triples, and its successor's begin two further on.
        sizes = np.fromiter(map(len, self.rows), np.int64, len(self.rows))
        starts = np.concatenate(([0], np.cumsum(sizes + 2)[:-1])) if len(sizes) else sizes
        picked = ranges(starts, sizes)
        return np.concatenate(([0], known)), triples[picked].astype(np.int32), np.concatenate(([0, 0], np.cumsum(sizes)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def word_inputs(net: Parameters, known: np.ndarray, triples: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The input vector of each word; the filling's is zero."""
    inputs = np.zeros((len(known), 2 * SIZE), np.float32)
    for first in range(0, len(known), 16_384):  # in parts, as the triples of all words take much memory
        part = slice(first, min(first + 16_384, len(known)))
        own = bounds[part.start : part.stop + 1] - bounds[part.start]
        sums = np.zeros((own[-1] + 1, SIZE))
        np.cumsum(net["triples"][triples[bounds[part.start] : bounds[part.stop]]], axis=0, out=sums[1:])
        inputs[part, :SIZE] = net["words"][known[part]]
        inputs[part, SIZE:] = (sums[own[1:]] - sums[own[:-1]]) / np.maximum(np.diff(own), 1)[:, None]
    inputs[0] = 0
    return inputs


def _sum_by(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` summed by the place that each belongs to."""
    order = np.argsort(places, kind="stable")
    found, starts = np.unique(places[order], return_index=True)
    sums = np.zeros((size, values.shape[1]), np.float32)
    if len(found):
        sums[found] = np.add.reduceat(values[order], starts)
    return sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(net: Parameters, projected: np.ndarray, windows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
    """States of both layers at each step, attention, pooled state and logit of every window."""
    steps = windows.T
    state = np.zeros((2, len(windows), STATE), np.float32)
    states = np.empty((WINDOW, 2, len(windows), STATE), np.float32)
    for t in range(WINDOW):
        x = np.stack((projected[0][steps[t]], projected[1][steps[WINDOW - 1 - t]]))
        h = state @ net["recur"]
        gates = _sigmoid(x[..., : 2 * STATE] + h[..., : 2 * STATE])
        update, reset = gates[..., :STATE], gates[..., STATE:]
        new = np.tanh(x[..., 2 * STATE :] + reset * h[..., 2 * STATE :])
        if keep is not None:
            keep.append((state, update, reset, new, h[..., 2 * STATE :]))
        state = new + update * (state - new)
        states[t] = state
    joined = np.concatenate((states[:, 0], states[::-1, 1]), axis=-1)
    scores = joined @ net["attend"] + np.where(steps > 0, 0, -30).astype(np.float32)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weights, joined)
    return joined, weights, pooled, pooled @ net["out"] + net["bias"]


def project(net: Parameters, inputs: np.ndarray) -> np.ndarray:
    """What each word adds to the gates of both layers, ready for :func:`window_logits`."""
    return inputs @ net["input"] + net["gates"][:, None]


def window_logits(net: Parameters, projected: np.ndarray, windows: np.ndarray, batch: int = 1024) -> np.ndarray:
    """The logit of each window of word rows."""
    found = [_read(net, projected, windows[at : at + batch])[3] for at in range(0, len(windows), batch)]
    return np.concatenate(found) if found else np.zeros(0, np.float32)


def _gradients(net: Parameters, table: tuple, windows: np.ndarray, targets: np.ndarray) -> Parameters:
    """Gradients of the mean log loss by backpropagation through time."""
    known, triples, bounds = table
    rows, places = np.unique(windows, return_inverse=True)
    if rows[0]:
        rows, places = np.concatenate(([0], rows)), places + 1
    windows = places.reshape(windows.shape)
    sizes = np.diff(bounds)[rows]
    own = triples[ranges(bounds[rows], sizes)]
    inputs = word_inputs(net, known[rows], own, np.concatenate(([0], np.cumsum(sizes))))
    kept: list = []
    joined, weights, pooled, logits = _read(net, project(net, inputs), windows, kept)
    error = ((_sigmoid(logits) - targets) / len(windows)).astype(np.float32)
    found = {"out": error @ pooled, "bias": error.sum()}
    to_pooled = error[:, None] * net["out"]
    to_score = weights * np.einsum("bh,tbh->tb", to_pooled, joined - pooled)
    found["attend"] = np.einsum("tb,tbh->h", to_score, joined)
    to_joined = weights[..., None] * to_pooled + to_score[..., None] * net["attend"]
    found["recur"] = np.zeros_like(net["recur"])
    to_inputs_at = np.empty((2, WINDOW, len(windows), 3 * STATE), np.float32)
    carried = np.zeros((2, len(windows), STATE), np.float32)
    for t in reversed(range(WINDOW)):
        before, update, reset, new, h_new = kept[t]
        carried = carried + np.stack((to_joined[t, :, :STATE], to_joined[WINDOW - 1 - t, :, STATE:]))
        to_new = carried * (1 - update) * (1 - new * new)
        to_update = carried * (before - new) * update * (1 - update)
        to_reset = to_new * h_new * reset * (1 - reset)
        to_h = np.concatenate((to_update, to_reset, to_new * reset), axis=-1)
        to_x = np.concatenate((to_update, to_reset, to_new), axis=-1)
        found["recur"] += before.transpose(0, 2, 1) @ to_h
        to_inputs_at[0, t], to_inputs_at[1, WINDOW - 1 - t] = to_x
        carried = carried * update + to_h @ net["recur"].transpose(0, 2, 1)
    to_words = np.stack([_sum_by(windows.T.ravel(), layer.reshape(-1, 3 * STATE), len(rows)) for layer in to_inputs_at])
    found["gates"] = to_words.sum(axis=1)
    found["input"] = inputs.T @ to_words
    to_inputs = (to_words @ net["input"].transpose(0, 2, 1)).sum(axis=0)
    to_inputs[0] = 0
    found["words"] = _sum_by(known[rows], to_inputs[:, :SIZE], len(net["words"]))
    found["words"][0] = 0
    to_triples = np.repeat(to_inputs[:, SIZE:] / np.maximum(sizes, 1)[:, None], sizes, axis=0)
    found["triples"] = _sum_by(own, to_triples, TRIPLES)
    return found


def new_network(n_words: int, draw: np.random.Generator) -> Parameters:
    """Random parameters for a vocabulary of ``n_words`` words."""
    shapes = {
        "words": (n_words + 1, SIZE), "triples": (TRIPLES, SIZE), "input": (2, 2 * SIZE, 3 * STATE), "gates": (2, 3 * STATE),
        "recur": (2, STATE, 3 * STATE), "attend": (2 * STATE,), "out": (2 * STATE,), "bias": (),
    }
    net = {name: np.asarray(draw.normal(0, 0.25, shape), np.float32) for name, shape in shapes.items()}
    net["words"][0] = 0
    return net


def known_words(texts: Sequence[Sequence[bytes]], share: float = 0.01, least: int = 7) -> dict[bytes, int]:
    """Numbers from 1 for the words that occur in a ``share`` of the texts and in at least ``least``.

    Rarer words would be learned by heart; of them the network sees the characters.
    """
    counts = Counter(word for words in texts for word in set(words))
    chosen = sorted((word for word, count in counts.items() if count >= max(least, share * len(texts))), key=lambda word: (-counts[word], word))
    return {word: number for number, word in enumerate(chosen, 1)}


def train(texts: Sequence[bytes], labels: Sequence[int], prior: float, **options: int) -> tuple:
    """(vocabulary, parameters, slope, intercept) of a network; see :func:`train_with_threshold`."""
    return train_with_threshold(texts, labels, prior, **options)[0]


def train_with_threshold(
    texts: Sequence[bytes], labels: Sequence[int], prior: float, steps: int = 360, batch: int = 192, seed: int = 11
) -> tuple[tuple, float]:
    """A network that tells texts of label 1 from the others, and the score from which a text counts as label 1.

    The network is (vocabulary, parameters, slope, intercept).

    A text of label 1 may be harmless but for one passage.  After a first
    third of ``steps``, only its highest windows count as examples.  A
    quarter of the texts is left out of this.  The learning rate falls over
    ``steps``; training then goes on until the loss on that quarter stops
    falling, and the parameters with the least loss are kept.  The quarter
    also sets the threshold, and slope and intercept, which turn a text's
    highest logit into a probability at the share ``prior`` of label 1.  If it
    has under 20 texts of a label, all texts take its place, and training ends
    after ``steps``.
    """
    draw = np.random.default_rng(seed)
    split = [words_of(text) for text in texts]
    labels = np.asarray(labels, np.float32)
    if not 0 < labels.sum() < len(labels):
        return ({}, new_network(0, draw), 0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))), 1.0
    vocabulary = known_words(split)
    words = WordTable(vocabulary)
    parts = [windows_of(words.number(text), WINDOW) for text in split]
    windows, owners = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    table, net = words.features(), new_network(len(vocabulary), draw)
    fitted = draw.random(len(texts)) >= 0.25
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in net.items()}

    def best(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits = window_logits(net, project(net, word_inputs(net, *table)), windows[rows])
        most = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(most, owners[rows], logits)
        return most, rows[logits >= most[owners[rows]]]

    negative = np.flatnonzero((labels[owners] == 0) & fitted[owners])
    toxic = np.flatnonzero((labels[owners] == 1) & fitted[owners])
    positive = toxic
    aside = ~fitted if 20 <= labels[~fitted].sum() <= (~fitted).sum() - 20 else np.ones(len(texts), bool)
    aside_windows = np.flatnonzero(aside[owners])
    kept, least, waited, step = net, np.inf, 0, 0
    while len(negative) and len(toxic):
        if step >= steps // 3 and step % (steps // 6) == 0:
            loss = calibrated_loss(best(aside_windows)[0][aside], labels[aside], prior)
            waited += 1
            if loss < 0.99 * least or aside.all():
                kept, least, waited = dict(net), loss, 0
            if step >= steps and (waited >= 2 or aside.all()):
                break
        if step >= steps // 3 and step % (steps // 6) == 0:
            positive = best(toxic)[1]
            hard = best(negative)[1]
        pool = hard if step > steps // 3 and step % 3 == 0 else negative
        chosen = np.concatenate((draw.choice(positive, batch // 2), draw.choice(pool, batch // 2)))
        found = _gradients(net, table, windows[chosen], labels[owners[chosen]])
        for name, gradient in found.items():
            first, second = moments[name]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient * gradient - second)
            rate = 0.015 * (1 - 0.9 * min(1, step / steps))
            first_now, second_now = first / (1 - 0.9 ** (step + 1)), second / (1 - 0.99 ** (step + 1))
            net[name] = (net[name] * (1 - 0.3 * rate) - rate * first_now / (np.sqrt(second_now) + 1e-7)).astype(np.float32)
        step += 1
    net = kept
    most = best(np.arange(len(windows)))[0]
    slope, intercept = calibrate(most[aside], labels[aside], prior)
    scores = _sigmoid(slope * most[aside].astype(np.float64) + intercept)
    return (vocabulary, net, slope, intercept), best_threshold(scores, labels[aside])


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best balance (F1) of label 1 found and others spared, midway between two scores."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(labels[order])
    balance = 2 * hits / (np.arange(1, len(scores) + 1) + labels.sum())
    below = np.append(scores[1:], 0.0)
    last = int(np.argmax(np.where(scores > below, balance, -1)))
    return float((scores[last] + below[last]) / 2)


def calibrated_loss(logits: np.ndarray, labels: np.ndarray, prior: float) -> float:
    """Mean log loss of the probabilities that :func:`calibrate` makes of ``logits``."""
    slope, intercept = calibrate(logits, labels, prior)
    signs = np.where(labels == 1, -1.0, 1.0)
    return float(np.logaddexp(0, signs * (slope * logits + intercept)).mean())


def calibrate(logits: np.ndarray, labels: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, classes weighted to the share ``prior`` and labels smoothed."""
    ones, zeros = labels.sum(), (1 - labels).sum()
    weights = np.where(labels == 1, prior / ones, (1 - prior) / zeros) * len(labels)
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    design = np.stack((logits, np.ones_like(logits)), axis=1).astype(np.float64)
    fit = np.zeros(2)
    for _ in range(30):
        chance = _sigmoid(design @ fit)
        slope = design.T @ (weights * (chance - targets)) + 1e-2 * fit
        curve = (design * (weights * chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(fit[0]), float(fit[1])


def score_texts(texts: Sequence[bytes], vocabulary: dict, net: Parameters, slope: float, intercept: float) -> np.ndarray:
    """Probability of label 1 for every text, from the highest of its overlapping windows."""
    words = WordTable(vocabulary)
    parts = [windows_of(words.number(words_of(text)), WINDOW // 2) for text in texts]
    if not parts:
        return np.zeros(0)
    logits = window_logits(net, project(net, word_inputs(net, *words.features())), np.concatenate(parts))
    starts = np.cumsum([0, *(len(part) for part in parts[:-1])])
    return _sigmoid(slope * np.maximum.reduceat(logits, starts).astype(np.float64) + intercept)
