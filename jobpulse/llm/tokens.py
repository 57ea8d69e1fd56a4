"""SentencePiece encoding and decoding of whole texts with a byte-pair model.

A byte-pair encoding has the prefix property: the last token of the encoding of a
prefix is unique, and a token may follow another exactly when the two survive merging
side by side. Encoding therefore fills a table with each prefix's last token (an
Aho-Corasick automaton lists the pieces that end at a position, a pair test picks the
one that fits) and reads the ids backwards from the end. The work is linear in the text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct text segments whose ids a Python worker remembers before it starts afresh.
REMEMBERED_SEGMENTS = 250_000
#: And token pairs whose fit it remembers.
REMEMBERED_PAIRS = 250_000


class Codec:
    """Encoder and decoder for one serialized model.

    The model must be a byte-pair model with byte fallback that takes text as it is, but
    for a space that it may add in front; others raise ValueError.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("not a byte-pair model with byte fallback")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("the model changes text before encoding it")
        self.lead = SPACE if norm.add_dummy_prefix else ""
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        #: What each id adds to a decoded text; bytes above 127 stand as lone surrogates.
        self.surface: list[str] = []
        for i, p in enumerate(spec.pieces):
            shown = p.piece.replace(SPACE, " ")
            if p.type == 6:
                byte = int(p.piece[3:5], 16)
                self.byte_ids[byte] = i
                shown = chr(byte) if byte < 128 else chr(0xDC00 + byte)
            elif p.type == 1:
                self.scores[p.piece], self.ids[p.piece] = p.score, i
            elif p.type == 2:
                shown = spec.trainer_spec.unk_surface
            else:
                shown = ""
            self.surface.append(shown)
        self.histories: dict[str, tuple | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.splitter = self._splitter()
        self.remembered: dict[str, bytes] = {}

    def _splitter(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before a space that follows other
        text, between a word and punctuation, and around line breaks and tabs, each only
        if the model's pieces keep to it."""
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile(r"(?s).+")
        alone = re.escape("".join(c for c in "\n\r\t" if not any(c in p for p in self.ids)))
        lone = f"[{alone}]|" if alone else ""
        if any(re.search(rf"\w[^\w{SPACE}]", p) for p in self.ids):
            return re.compile(f"{lone}{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+")
        marks = rf"[^\w{SPACE}{alone}]"
        return re.compile(rf"{lone}{SPACE}+{marks}*\w*|{marks}+\w*|\w+")

    def history(self, piece: str) -> tuple | None:
        """The merges that build a piece from its characters, in order, as (score, left edge
        symbol, right edge symbol before it); None if merging doesn't end in the piece."""
        if piece not in self.histories:
            parts, steps = list(piece), []
            while len(parts) > 1:
                best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
                score = self.scores.get(parts[best] + parts[best + 1])
                if score is None:
                    break
                steps.append((score, parts[0], parts[-1]))
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            steps.append((-np.inf, parts[0], parts[-1]))
            self.histories[piece] = tuple(steps) if len(parts) == 1 else None
        return self.histories[piece]

    def fits(self, left: str, right: str) -> bool:
        """Whether both tokens survive when their characters are merged side by side.

        Replays both histories by score, leftmost first on ties, and looks for a merge
        across the seam that would come before the next step on either side."""
        a, b = self.history(left), self.history(right)
        fit = a is not None and b is not None
        i = j = 0
        while fit:
            (next_a, _, edge_a), (next_b, edge_b, _) = a[i], b[j]
            across = self.scores.get(edge_a + edge_b)
            if across is not None and across > next_a and across >= next_b:
                fit = False
            elif i == len(a) - 1 and j == len(b) - 1:
                break
            elif j == len(b) - 1 or (i < len(a) - 1 and next_a >= next_b):
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = fit
        return fit

    def encode_segment(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as the model's space mark."""
        last: list[str | None] = [None, *text]  # a character that ends no longer token stands alone
        settled, pairs, fits = 0, self.pairs, self.fits
        for stop, piece in self.automaton.iter(text):
            if stop < settled:
                continue
            start = stop + 1 - len(piece)
            if start:
                before = last[start]
                fit = pairs.get((before, piece))
                if fit is None:
                    fit = fits(before, piece)
            else:
                fit = self.history(piece) is not None
            if fit:
                last[stop + 1] = piece
                settled = stop + 1
        ids, end = [], len(text)
        while end:
            piece = last[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(piece.encode("utf-8", "replace")))
            end -= len(piece)
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers; an empty text has none."""
        out, remembered = [], self.remembered
        for segment in self.splitter.findall(self.lead + text.replace(" ", SPACE)) if text else ():
            packed = remembered.get(segment)
            if packed is None:
                packed = np.array(self.encode_segment(segment), np.int32).tobytes()
                if len(remembered) >= REMEMBERED_SEGMENTS:
                    remembered.clear()
                if len(segment) <= 64:
                    remembered[segment] = packed
            out.append(packed)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        text = "".join(map(self.surface.__getitem__, ids))
        if self.lead and text.startswith(" "):
            text = text[1:]
        try:
            text.encode()
        except UnicodeEncodeError:
            return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str) -> bytes:
    """The serialized model (well under a megabyte), to be sent along with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function: text to its token ids (array of int). Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            packed = [codec.encode(t) if t else b"" for t in texts.to_pylist()]
            offsets = np.zeros(len(packed) + 1, np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return ids.asNondeterministic()


def decoder(model: bytes) -> Callable[[Column | str], Column]:
    """A column function: token ids to text. Null becomes the empty text."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for ids in batches:
            flat, at = ids.flatten().to_numpy(), 0
            out = []
            for n in ids.value_lengths().fill_null(0).to_pylist():
                out.append(codec.decode(flat[at : at + n].tolist()))
                at += n
            yield pa.array(out, pa.string())

    return text.asNondeterministic()
