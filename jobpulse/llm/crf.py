"""A small linear-chain conditional random field over token shapes, in numpy."""

from __future__ import annotations

import re

import numpy as np

TOKEN = re.compile(r"\w+(?:[-./]\w+)*|[^\w\s]")


def shape(token: str) -> str:
    """Digits become 9, capitals A, other letters a; all else stays. Beyond 12 characters the end is dropped."""
    return "".join("9" if "0" <= c <= "9" else "A" if c.isupper() else "a" if c.isalpha() else c for c in token[:12])


def seen_from(token: str) -> dict[int, list[str]]:
    """What a token tells about others, by their distance: its shape, length and word."""
    form, word = shape(token), token.lower()
    return {
        0: [f"shape={form}", f"length={len(token)}", f"word={word}"],
        1: [f"before={form}", f"word-1={word}"], 2: [f"word-2={word}"],
        -1: [f"after={form}", f"word+1={word}"], -2: [f"word+2={word}"],
    }


def features(tokens: list[str], i: int) -> list[str]:
    """What the model sees of token i: itself, two neighbours on each side, and three shapes in a row."""
    at = lambda k: tokens[k] if 0 <= k < len(tokens) else ""
    near = [f for away in (0, 1, 2, -1, -2) for f in seen_from(at(i - away))[away]]
    return [*near, "around=" + " ".join(shape(at(k)) for k in (i - 1, i, i + 1))]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Model:
    """Weights of the features and of label transitions; label 0 is "outside"."""

    def __init__(self, labels: list[str], known: dict[str, int]):
        self.labels, self.known = labels, known
        self.emit = np.zeros((len(known) + 1, len(labels)))
        self.move = np.zeros((len(labels), len(labels)))

    def rows(self, tokens: list[str]) -> list[list[int]]:
        """Feature numbers of each token; unknown features share the last row, which stays 0."""
        return [[self.known.get(f, len(self.known)) for f in features(tokens, i)] for i in range(len(tokens))]

    def decode(self, score: np.ndarray) -> np.ndarray:
        """Most likely labels of a batch of runs by Viterbi. score: steps x labels x runs."""
        best, move = np.empty_like(score), self.move.astype(score.dtype)
        best[0] = score[0]
        for t in range(1, len(score)):
            best[t] = (best[t - 1][:, None] + move[:, :, None]).max(axis=0) + score[t]
        path = np.empty((len(score), score.shape[2]), np.int32)
        path[-1] = best[-1].argmax(axis=0)
        for t in range(len(score) - 1, 0, -1):
            path[t - 1] = (best[t - 1] + move[:, path[t]]).argmax(axis=0)
        return path


class Reader:
    """Labels long runs of tokens with a model.

    Tokens that tell the model the same share a number, whose scores are added up once. A run is
    decoded in windows side by side, each with tokens around it that only settle its ends."""

    #: Tokens of a window, those around it on each side, windows decoded at once, and tokens whose numbers are remembered.
    WINDOW, AROUND, ROWS, REMEMBERED = 200, 20, 500, 200_000

    def __init__(self, model: Model):
        self.model, self.numbers, self.kinds, self.tables = model, {}, {}, {}
        forms = {part for f in model.known if f.startswith("around=") for part in f[7:].split(" ")}
        self.forms = {f: i + 1 for i, f in enumerate(sorted(forms))}
        size = len(self.forms) + 1
        self.around = np.full((size, size, size), len(model.known), np.int32)
        for f, i in model.known.items():
            if f.startswith("around="):
                self.around[tuple(self.forms[part] for part in f[7:].split(" "))] = i
        self.words = {f.partition("=")[2] for f in model.known if f.startswith("word")}
        self.alike: dict[tuple, int] = {}
        self.emit = model.emit.astype(np.float32)
        self.beyond = np.where(np.arange(len(model.labels)) == 0, 0, -1e6)

    def number(self, token: str) -> int:
        """The token's number; tokens that the model can't tell apart have the same."""
        found = self.numbers.get(token)
        if found is None:
            form, word = shape(token), token.lower()
            same = (form, len(token), word if word in self.words else None)
            found = self.alike.get(same)
            if found is None:
                known, unknown = self.model.known, len(self.model.known)
                kind = (self.forms.get(form, 0), *(tuple(known.get(f, unknown) for f in fs) for fs in seen_from(token).values()))
                found = self.kinds.setdefault(kind, len(self.kinds))
                if len(self.alike) < self.REMEMBERED:
                    self.alike[same] = found
            if len(self.numbers) >= self.REMEMBERED:
                self.numbers.clear()
            self.numbers[token] = found
        return found

    def _scores(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Scores of the tokens at some places, each with two others on both sides."""
        if len(self.tables.get("form", ())) < len(self.kinds):
            self.tables = {"form": np.array([k[0] for k in self.kinds])}
            for i, away in enumerate((0, 1, 2, -1, -2)):
                self.tables[away] = np.array([self.emit[list(k[i + 1])].sum(axis=0) for k in self.kinds])
        forms = self.tables["form"]
        score = self.emit[self.around[forms[numbers[at - 1]], forms[numbers[at]], forms[numbers[at + 1]]]]
        for away in (0, 1, 2, -1, -2):
            score += self.tables[away][numbers[at - away]]
        return score

    def entities(self, numbers: np.ndarray) -> list[tuple[int, int]]:
        """(place, label) of the tokens that aren't outside, in order. The run begins and ends with
        two empty tokens."""
        last, found = len(numbers) - 3, []
        for start in range(2, last + 1, self.WINDOW * self.ROWS):
            firsts = np.arange(start, min(start + self.WINDOW * self.ROWS, last + 1), self.WINDOW)
            at = firsts + np.arange(-self.AROUND, self.WINDOW + self.AROUND)[:, None]
            inside = (at >= 2) & (at <= last)
            score = self._scores(numbers, np.clip(at, 2, last).ravel()).reshape(*at.shape, -1)
            score[~inside] = self.beyond
            path = self.model.decode(np.ascontiguousarray(score.transpose(0, 2, 1)))[self.AROUND : -self.AROUND].T
            rows, steps = np.nonzero(path)
            found += zip((firsts[rows] + steps).tolist(), path[rows, steps].tolist())
        return found


def train(sentences: list[tuple[list[str], list[str]]], steps: int = 200, decay: float = 0.02) -> Model:
    """Fit a model to (tokens, labels) pairs by gradient ascent on the penalized log-likelihood."""
    labels = ["outside", *sorted({x for _, ls in sentences for x in ls} - {"outside"})]
    model = Model(labels, {f: i for i, f in enumerate(sorted({f for ts, _ in sentences for k in range(len(ts)) for f in features(ts, k)}))})
    n, longest = len(sentences), max(len(t) for t, _ in sentences)
    width = len(features(["x"], 0))
    rows = np.full((n, longest, width), len(model.known))
    gold, mask = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for k, (tokens, given) in enumerate(sentences):
        rows[k, : len(tokens)] = model.rows(tokens)
        gold[k, : len(tokens)] = [labels.index(x) for x in given]
        mask[k, : len(tokens)] = True
    lengths, size = mask.sum(axis=1), len(labels)
    want_emit, want_move = np.zeros_like(model.emit), np.zeros_like(model.move)
    np.add.at(want_emit, (rows[mask], gold[mask][:, None]), 1)
    np.add.at(want_move, (gold[:, :-1][mask[:, 1:]], gold[:, 1:][mask[:, 1:]]), 1)
    speed = [np.full_like(model.emit, 1e-8), np.full_like(model.move, 1e-8)]
    for _ in range(steps):
        score = model.emit[rows].sum(axis=2)
        ahead, behind = np.zeros((n, longest, size)), np.zeros((n, longest, size))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = _log_sum(ahead[:, t - 1][:, :, None] + model.move, 1) + score[:, t]
        for t in range(longest - 2, -1, -1):
            step = _log_sum(model.move + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where((t + 1 < lengths)[:, None], step, 0)
        total = _log_sum(ahead[np.arange(n), lengths - 1], 1)
        seen = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + model.move + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        pairs = (pairs * mask[:, 1:, None, None]).sum(axis=(0, 1))
        have = np.zeros_like(model.emit)
        np.add.at(have, rows[mask], seen[mask][:, None, :])
        for weights, slope, pace in ((model.emit, want_emit - have, speed[0]), (model.move, want_move - pairs, speed[1])):
            slope = slope - decay * weights
            pace += slope**2
            weights += 0.5 * slope / np.sqrt(pace)
        model.emit[-1] = 0
    return model
