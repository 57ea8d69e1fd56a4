"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are alike as far as they share subsequences of four characters; each character
skipped makes a match count for less, so an insult is recognized with letters inserted or
left out. The machine works on Nystrom features: a word's likeness to a set of landmark
words. Being linear in the subsequences, the trained machine folds into one weight per
subsequence, and scoring a word is a few table look-ups. A text is judged by its worst
three words, since a single odd word is often chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that training reads at most, of each class (about; chosen by hash).
TRAINING_DOCS = 3000
LANDMARKS = 250
#: Clean words that training looks at, most frequent first.
CLEAN_WORDS = 8000
#: How unlikely a word's share in toxic texts must be by chance (log-likelihood ratio).
MIN_SURPRISE = 15
#: Four characters within a window of six.
PICKS = [(0, *c) for c in combinations(range(1, 6), 3)]
SKIP = 0.6
#: No word counts for less.
FLOOR = -1.0
#: Distinct words whose scores a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Characters of text (about) whose words are held in memory at a time.
HELD_CHARS = 2_000_000

_MARKS = re.compile(r"[\W_]+")
_SPELLED = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")


def words_of(text: str) -> list[str]:
    """Lower-case words as they stand; letters spelled apart count as one more word."""
    lower = text.lower()
    return lower.split() + ["".join(m.group().split()) for m in _SPELLED.finditer(lower)]


def _subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word number, subsequence, weight) of words marked at both ends, one pick at a time."""
    marked = [f"^{_MARKS.sub('', w)}$" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in marked])
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    for pick in PICKS:
        at = np.flatnonzero(left > pick[-1])
        key = np.zeros(len(at), np.uint64)
        for step in pick:
            key = (key + codes[at + step]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        yield owner[at], key, SKIP ** (pick[-1] - 3)


def _norms(words: list[str]) -> np.ndarray:
    total = np.zeros(len(words))
    for owner, _, weight in _subsequences(words):
        total += np.bincount(owner, minlength=len(words)) * weight**2
    return np.sqrt(np.maximum(total, 1))


@dataclass
class Weights:
    """A weight per subsequence (sorted keys), and the slopes and offset that turn a text's
    worst words into a probability."""

    keys: np.ndarray
    values: np.ndarray
    bias: float = 0.0
    line: tuple[float, ...] = (1.0, 0.0, 0.0, -3.0)

    def __post_init__(self):
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64(0xFFFFF)] = True

    def score_words(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for owner, key, weight in _subsequences(words) if len(self.keys) else ():
            hit = np.flatnonzero(self.maybe[key & np.uint64(0xFFFFF)])
            place = np.minimum(np.searchsorted(self.keys, key[hit]), len(self.keys) - 1)
            value = np.where(self.keys[place] == key[hit], self.values[place], 0)
            total += np.bincount(owner[hit], value * weight, len(words))
        return total / _norms(words) + self.bias

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(worst @ self.line[:-1] + self.line[-1], -30, 30)))


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalized kernel values, words x landmarks."""
    parts = list(_subsequences(landmarks))
    keys, place = np.unique(np.concatenate([k for _, k, _ in parts]), return_inverse=True)
    table = np.zeros((len(keys), len(landmarks)), np.float32)
    np.add.at(table, (place, np.concatenate([o for o, _, _ in parts])), np.concatenate([np.full(len(k), w) for _, k, w in parts]))
    table /= _norms(landmarks)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), 500):
        some = words[at : at + 500]
        for owner, key, weight in _subsequences(some):
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[place] == key
            rows, first = np.unique(owner[hit], return_index=True)
            if len(rows):
                out[at + rows] += weight * np.add.reduceat(table[place[hit]], first, axis=0)
        out[at : at + 500] /= _norms(some)[:, None]
    return out


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last column of x is the bias."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        slack = 1 - y * (x @ w)
        on = slack > 0
        slope = ridge * w - x[on].T @ (cost[on] * slack[on] * y[on])
        step = np.linalg.solve(ridge * np.eye(len(w)) + (x[on] * cost[on, None]).T @ x[on], slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _unlike(texts: list[set[str]]) -> list[set[str]]:
    """Texts without near copies of earlier ones, which would count their words again.

    Invented or rare, the longest words tell texts apart: a copy shares two of its three."""
    seen, kept = set(), []
    for text in filter(None, texts):
        longest = sorted(text, key=lambda w: (-len(w), w))[:3]
        if sum(w in seen for w in longest) < 2:
            kept.append(text)
        seen.update(longest)
    return kept


def _marking_words(bad: list[set[str]], good: list[set[str]]) -> list[str]:
    """Words far more frequent in toxic texts than chance allows, most frequent first."""
    in_bad, in_good = Counter(w for t in bad for w in t), Counter(w for t in good for w in t)
    share = len(bad) / (len(bad) + len(good))

    def surprise(word: str) -> float:
        a, b = in_bad[word], in_good[word]
        return 2 * (a * np.log(a / ((a + b) * share)) + (b * np.log(b / ((a + b) * (1 - share))) if b else 0))

    often = lambda w: in_bad[w] / len(bad) > 10 * in_good[w] / len(good)
    return sorted((w for w, n in in_bad.items() if n > 1 and len(w) > 2 and often(w) and surprise(w) > MIN_SURPRISE), key=lambda w: (-in_bad[w], w))


def train(toxic: list[str], clean: list[str]) -> Weights:
    """Learn from labelled texts. Words that mark toxic texts are the positive examples,
    words of clean texts the negative ones, those most like a positive first."""
    pool: dict[str, str] = {}  # one copy of each word, or the sets would take much memory
    bad, good = (_unlike([{pool.setdefault(w, w) for w in words_of(t)} for t in texts]) for texts in (toxic, clean))
    telling = _marking_words(bad, good) if bad and good else []
    if not telling:
        return Weights(np.zeros(0, np.uint64), np.zeros(0), bias=FLOOR)
    in_good = Counter(w for t in good for w in t)
    telling = telling[: LANDMARKS // 2]
    ordinary = [w for w, _ in sorted(in_good.items(), key=lambda x: (-x[1], x[0])) if w not in set(telling)][:CLEAN_WORDS]
    closest = _kernel(ordinary, telling).max(axis=1)
    landmarks = telling + [ordinary[i] for i in np.argsort(-closest, kind="stable")[: LANDMARKS - len(telling)]]
    among = _kernel(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    examples = telling + ordinary
    y = np.array([1.0] * len(telling) + [-1.0] * len(ordinary))
    x = np.column_stack([_kernel(examples, landmarks) @ whiten, np.ones(len(examples))])
    w = _svm(x, y, np.where(y > 0, 5.0 * max(1, len(ordinary) / len(telling) / 20), 1.0))
    alpha = whiten @ w[:-1] / _norms(landmarks)
    parts = list(_subsequences(landmarks))
    keys, place = np.unique(np.concatenate([k for _, k, _ in parts]), return_inverse=True)
    weights = np.concatenate([alpha[o] * weight for o, _, weight in parts])
    machine = Weights(keys, np.bincount(place, weights), bias=float(w[-1]))
    worst = _worst(machine, {}, [*toxic, *clean])
    truth = np.array([1.0] * len(toxic) + [0.0] * len(clean))
    x = np.column_stack([worst, np.ones(len(worst))])
    line = np.zeros(x.shape[1])
    for _ in range(50):  # logistic regression on the worst words
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(line)), x.T @ (p - truth) + 0.1 * line)
        line -= np.clip(step, -2, 2)
        line[:-1] = np.maximum(line[:-1], 0)
    machine.line = tuple(line.tolist())
    return machine


def _runs(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in runs of about HELD_CHARS; null becomes the empty text."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= HELD_CHARS:
            yield run
            run, size = [], 0
    yield run


def _worst(machine: Weights, known: dict[str, float], texts: list[str | None]) -> np.ndarray:
    """The three highest word scores of each text; missing words score lowest."""
    worst = []
    for run in _runs(texts):
        lists = [words_of(t) for t in run]
        new = list({w for s in lists for w in s if w not in known})
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list({w for s in lists for w in s})
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            known.update(zip(some, np.maximum(machine.score_words(some), FLOOR).tolist()))
        score = known.__getitem__
        worst += [(*sorted(map(score, s), reverse=True)[:3], FLOOR, FLOOR, FLOOR)[:3] for s in lists]
    return np.array(worst).reshape(-1, 3)


def fit(docs: DataFrame, labels: DataFrame) -> Weights:
    """Train on labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about TRAINING_DOCS of each class are read, chosen by a hash of doc_id. Null labels,
    null texts and labels without a document are left out. Without toxic examples every text
    gets a low score."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").alias("mark"))
    counts = {r["mark"]: r["count"] for r in marked.groupBy("mark").count().collect()}
    share = F.lit(0.0)
    for mark, n in counts.items():
        share = F.when(F.col("mark") == mark, min(1.0, TRAINING_DOCS / n)).otherwise(share)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About 2 * TRAINING_DOCS ids at any scale, so they go to the texts and no text is shuffled.
    texts = docs.select("doc_id", "text").where("text is not null")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "mark", "text").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([r["text"] for r in rows if r["mark"] == 1], [r["text"] for r in rows if r["mark"] == 0])


def toxicity(text: Column | str, machine: Weights) -> Column:
    """Probability that a text is toxic, from 0 to 1; null and empty texts get the lowest one."""

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for texts in batches:
            yield pa.array(machine.probability(_worst(machine, known, texts.to_pylist())), pa.float64())

    return of.asNondeterministic()(text)
