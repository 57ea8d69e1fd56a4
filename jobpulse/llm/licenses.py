"""Find license notices in texts by conditional compression, confirmed by exact wording.

Every sentence or line that mentions licensing is compressed with each license's template as the
dictionary. Licenses that save bytes are ranked by how many; the first ones whose name or wording
the sentence truly has are its notices. Names and wordings are aligned within the sentence, so other
words around them don't count, and numbers and names that tell licenses apart must agree. Pieces of
one wording that follow each other make one notice, ranked again as a whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
    "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
    "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. ",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission. ",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS "
    "OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, "
    "OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by the Free Software "
    "Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT "
    "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details. "
    "You should have received a copy of the GNU {0}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_CC = "This work is licensed under a Creative Commons Attribution{0} {1} License."
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice "
    'and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH "
    "THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

#: Standard wording by license id: the whole text of short licenses, the notice that longer ones prescribe.
TEMPLATES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    "MIT": _MIT,
    "GPL-2.0": _GNU.format("", 2),
    "GPL-3.0": _GNU.format("", 3),
    "LGPL-2.1": _GNU.format("Lesser ", "2.1").replace("program", "library"),
    "LGPL-3.0": _GNU.format("Lesser ", 3),
    "AGPL-3.0": _GNU.format("Affero ", 3),
    "BSD-2-Clause": _BSD[0] + _BSD[2],
    "BSD-3-Clause": "".join(_BSD),
    "ISC": _ISC,
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-3.0": _CC.format("", "3.0 Unported"),
    "CC-BY-4.0": _CC.format("", "4.0 International"),
    "CC-BY-SA-3.0": _CC.format("-ShareAlike", "3.0 Unported"),
    "CC-BY-SA-4.0": _CC.format("-ShareAlike", "4.0 International"),
    "CC-BY-NC-3.0": _CC.format("-NonCommercial", "3.0 Unported"),
    "CC-BY-NC-4.0": _CC.format("-NonCommercial", "4.0 International"),
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "All-rights-reserved": "All rights reserved.",
}
#: License families: full name, pattern of the names in the words that ``_words`` leaves, and known versions.
#: A name without a version stands for the family.
FAMILIES = {
    "Apache": ("Apache License", r"apache(?: software)?", ("2.0",)),
    "MIT": ("MIT License", r"mit", ()),
    "AGPL": ("GNU Affero General Public License", r"(?:gnu )?(?:affero (?:general )?public|agpl)", ("3.0",)),
    "LGPL": ("GNU Lesser General Public License", r"(?:gnu )?(?:lesser (?:general )?public|lgpl)", ("2.1", "3.0")),
    "GPL": ("GNU General Public License", r"(?:gnu (?:general )?public|general public|(?:gnu )?gpl)", ("2.0", "3.0")),
    "ISC": ("ISC License", r"isc", ()),
    "BSD-2-Clause": ("2-Clause BSD License", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", ()),
    "BSD-3-Clause": ("3-Clause BSD License", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)", ()),
    "MPL": ("Mozilla Public License", r"(?:mozilla public|mpl)", ("2.0",)),
    "CC0": ("CC0 Public Domain Dedication", r"(?:(?:creative commons )?cc 0|creative commons zero)", ("1.0",)),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial License", r"(?:cc|creative commons) by nc", ("3.0", "4.0")),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike License", r"(?:cc|creative commons) by sa", ("3.0", "4.0")),
    "CC-BY": ("Creative Commons Attribution License", r"(?:cc|creative commons) by(?! (?:sa|nc|nd)\b)", ("3.0", "4.0")),
}
_NAME = re.compile("(?:" + "|".join(f"(?P<{k.replace('-', '_')}>{p})" for k, (_, p, _) in FAMILIES.items()) + r")(?P<license> license)?(?: (?P<version>[0-9][0-9.]*)(?: license)?)?(?= |$)")
#: What makes a name a grant: the words right before it.
_GRANT = re.compile(r"(?:^| )(?P<verb>\w+ )?(?:under|licensed?|licenses)(?: either| both| dual)? $|(?P<spdx>spdx license identifier) $")
_VERBS = frozenset("licensed released available distributed published provided offered shared issued dedicated".split())
_SENTENCE_END = re.compile(r"[.!?](?=\s+[A-Z]|\s*$)")
#: Short names of the families. "mit" is also a German word, so it counts in capitals or after "under".
_SHORT = sorted({k.split("-")[0].lower() for k in FAMILIES})
_OTHERS = "|".join(k for k in _SHORT if k != "mit")
#: Words without which neither a name nor a wording can match.
_MENTION = re.compile(
    rf"(?i:licen[sc]e|rights|copyright|permission|permitted|redistribut|public domain|creative ?commons|\b(?:{_OTHERS})(?![^\W\d_uv])|\bunder\s+(?:\w+\s+){{0,4}}mit\b)|\bMIT\b"
)
_HINTS = ("licen", "right", "permi", "redistribut", "public domain", "commons", "under", *(k for k in _SHORT if k != "mit"))
_WORD = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*")
#: Words that notices have or lack without a change of meaning.
_FILLERS = frozenset("the a an v version terms conditions of and or international unported einer".split())
_SAME = {
    "licence": "license", "licenced": "licensed", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl", "attribution": "by",
    "sharealike": "sa", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd",
    "lizenz": "license", "lizenziert": "licensed", "unter": "under", "namensnennung": "by",
}
_TELLING = frozenset("mit isc apache gnu lesser affero bsd mozilla cc sa nc nd".split())
#: Of the aligned words, how many may differ from the wording.
MAX_DIFFERENT = 0.2
#: Words in a row that begin and end an aligned stretch, and words that are a notice amid others.
RUN, CLEAR = 3, 10
NOTICES = "array<struct<license:string,start:int,end:int,saved:int,different:double>>"


def _words(text: str) -> list[str]:
    """Words and numbers in one spelling, without fillers: "GPLv3.0" and "GPL, version 3" agree."""
    found = (_SAME.get(w, w) for w in _WORD.findall(text.lower().replace("share alike", "sharealike").replace("non-commercial", "noncommercial")))
    return [w.removesuffix(".0") for w in found if w not in _FILLERS]


@functools.lru_cache(maxsize=1)
def _wordings() -> tuple[dict[str, list[str]], dict[tuple, set[str]]]:
    """Each template's words, and which templates have each run of words."""
    words, having = {k: _words(t) for k, t in TEMPLATES.items()}, {}
    for name, ws in words.items():
        for run in zip(*(ws[i:] for i in range(RUN))):
            having.setdefault(run, set()).add(name)
    return words, having


@functools.lru_cache(maxsize=1)
def _compressors() -> tuple:
    import zstandard as z

    texts = dict(TEMPLATES)
    for family, (name, _, versions) in FAMILIES.items():
        for license in (family, *(f"{family}-{v}" for v in versions)):
            version = license.removeprefix(family).strip("-") if versions else ""
            texts[license] = f"{texts.get(license, '')} This work is licensed under the {name}{version and f', version {version}'}. Released under {family.replace('-', ' ', 1)} {version}. SPDX-License-Identifier: {license}"
    made = {k: z.ZstdCompressor(level=3, dict_data=z.ZstdCompressionDict(t.lower().encode(), dict_type=z.DICT_TYPE_RAWCONTENT)) for k, t in texts.items()}
    return z.ZstdCompressor(level=3), made


def savings(text: str, licenses: Iterable[str] | None = None) -> dict[str, int]:
    """Bytes that each license's wording and names save as a dictionary, most first; all licenses if none are given."""
    plain, made = _compressors()
    data = text.lower().encode("utf-8", "replace")
    alone = len(plain.compress(data))
    saved = {k: alone - len(made[k].compress(data)) for k in (made if licenses is None else licenses)}
    return dict(sorted(saved.items(), key=lambda x: (-x[1], x[0])))


def _named(words: list[str]) -> list[str]:
    """Licenses that a sentence grants by name."""
    text, found, granted = " ".join(words), [], -1
    for m in _NAME.finditer(text):
        if m.start() and text[m.start() - 1] != " ":
            continue
        family = next(k for k in FAMILIES if m[k.replace("-", "_")])
        rest, grant = text[m.end() :], _GRANT.search(text[max(0, m.start() - 60) : m.start()])
        whole = m.start() == 0 and rest in ("", f" {m.group()}", f" {family.lower()}") and (m["license"] or m["version"])
        plain = m["license"] or m["version"] or not rest or grant and (grant["spdx"] or (grant["verb"] or "").strip() in _VERBS or "licensed" in grant.group())
        if not (grant and plain or m.start() == granted or whole or rest.startswith(" licensed") or family.startswith("CC") and m["version"]):
            continue
        granted, versions = m.end() + 1, FAMILIES[family][2]
        if not m["version"] or not versions:
            found.append(family)
        else:
            found += [f"{family}-{v}" for v in versions if v.removesuffix(".0") == m["version"]]
    return list(dict.fromkeys(found))


def _repeated(words: list[str], ranked: Iterable[str]) -> dict[str, float]:
    """Of some licenses, those whose wording a sentence or line repeats, and the share of aligned words that differ."""
    wordings, having = _wordings()
    found = {}
    alike = set().union(*(having.get(run, ()) for run in zip(*(words[i:] for i in range(RUN)))))
    for name in (k for k in ranked if k in alike):
        runs = [m for m in SequenceMatcher(None, wordings[name], words, autojunk=False).get_matching_blocks() if m.size >= RUN]
        if not runs:
            continue
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        different = 1 - sum(m.size for m in runs) / (end - start)
        enough = end - start >= min(CLEAR, len(wordings[name]), (1 - MAX_DIFFERENT) * len(words))
        telling = {w for w in words[start:end] if w[0].isdigit() or w in _TELLING}
        if different <= MAX_DIFFERENT and enough and telling <= set(wordings[name]):
            found[name] = different
    return found


@functools.lru_cache(maxsize=100_000)
def recognize(block: str) -> tuple[tuple[str, ...], dict[str, float]]:
    """Licenses that a sentence or line names, and those whose wording it repeats with the share of
    different words. Only licenses whose template saves bytes are looked at, those that save most first."""
    words, ranked = _words(block), [k for k, saved in savings(block).items() if saved > 0]
    named = set(_named(words)) if ranked else ()
    return tuple(k for k in ranked if k in named), _repeated(words, ranked)


def _continues(text: str, start: int, a: int, b: int, license: str, repeated: dict[str, float]) -> bool:
    """Whether text[a:b] goes on with the wording that text[start:a] repeats, and doesn't begin it
    anew. The end of a wrapped line may be too short to be told without the words before it."""
    wording, words = _wordings()[0][license], _words(text[a:b])
    if len(words) >= RUN:
        return license in repeated and words[: RUN + 1] != wording[: RUN + 1]
    return f" {' '.join(_words(text[max(start, a - 100) : b])[-RUN - 1 :])} " in f" {' '.join(wording)} "


def _sentences(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Sentences of a line, without white space around them."""
    while start < end:
        stop = _SENTENCE_END.search(text, start, end)
        stop = stop.end() if stop else end
        part = text[start:stop]
        if part.strip():
            yield start + len(part) - len(part.lstrip()), start + len(part.rstrip())
        start = stop


def notices_of(text: str) -> list[dict]:
    """Notices in a text: sentences that name a license, and stretches that repeat its wording."""
    found: list[dict] = []
    floor, lower = 0, text.lower()

    def add(license: str, start: int, end: int, different: float) -> None:
        found.append({"license": license, "start": start, "end": end, "saved": savings(text[start:end], [license])[license], "different": different})

    for mention in _MENTION.finditer(text) if "MIT" in text or any(h in lower for h in _HINTS) else ():
        if mention.start() < floor:
            continue
        at = max(text.rfind("\n", floor, mention.start()) + 1, floor)
        piece = None  # the wording being repeated: start, end, differences by license
        while at < len(text):
            end = text.find("\n", at)
            end = len(text) if end < 0 else end
            for a, b in _sentences(text, at, end):
                named, repeated = recognize(text[a:b])
                both = {k: max(d, repeated.get(k, 0)) for k, d in piece[2].items() if _continues(text, piece[0], a, b, k, repeated)} if piece else {}
                if both:
                    piece = (piece[0], b, both)
                    continue
                if piece:
                    add(*_best(text, *piece))
                    piece = None
                if repeated and all(any(r.startswith(n) for r in repeated) for n in named):
                    piece = (a, b, repeated)
                else:
                    for license in named:
                        add(license, a, b, 0.0)
            floor = at = end + 1
            if not piece:
                break
        if piece:
            add(*_best(text, *piece))
    return found


def _best(text: str, start: int, end: int, different: dict[str, float]) -> tuple[str, int, int, float]:
    """Of the licenses whose wording was confirmed, the one whose template saves most; then the nearest, then the shortest."""
    saved = savings(text[start:end], different)
    name = min(different, key=lambda k: (-saved[k], different[k], len(TEMPLATES[k]), k))
    return name, start, end, different[name]


def notices(text: Column | str) -> Column:
    """License notices of a text: license, start and end (code points), bytes that the template
    saves, and the share of words that differ. Null and empty texts have none."""

    @F.arrow_udf(NOTICES)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.int32()), ("different", pa.float64())]
        for texts in batches:
            yield pa.array([notices_of(t or "") for t in texts.to_pylist()], pa.list_(pa.struct(fields)))

    return of.asNondeterministic()(text)
