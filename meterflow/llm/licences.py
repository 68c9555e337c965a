"""Licence notices found by phrases and by templates with optional and replaceable wording."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_slices

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label and wordings of each notice or licence.  ``[ ... ]`` may be left out, and
#: may nest; ``<n>`` stands for up to n words of any kind, such as a name or a year.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [, ] version 2.0 [ (the license) ]",
    "gpl-2.0": (
        "licensed under the [ terms of the ] gnu general public license [ as published by the free software foundation ] [ , ] [ either ] version 2",
        "redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation [ either ] version 2",
    ),
    "gpl-3.0": (
        "licensed under the [ terms of the ] gnu general public license [ as published by the free software foundation ] [ , ] [ either ] version 3",
        "redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation [ either ] version 3",
    ),
    "cc-by-4.0": (
        "licensed under [ a ] [ creative commons attribution ] cc by 4.0",
        "licensed under [ a ] [ the ] creative commons attribution 4.0 international [ public ] license",
    ),
    "cc-by-nc-4.0": (
        "licensed under [ a ] [ creative commons attribution noncommercial ] cc by nc 4.0",
        "licensed under [ a ] [ the ] creative commons attribution-noncommercial 4.0 international [ public ] license",
    ),
    "cc-by-sa-4.0": (
        "licensed under [ a ] [ creative commons attribution sharealike ] cc by sa 4.0",
        "licensed under [ a ] [ the ] creative commons attribution-sharealike 4.0 international [ public ] license",
    ),
    "mit": """
        permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files [ (the "software") ], to deal in the software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software
        is furnished to do so, subject to the following conditions: the above copyright notice and this permission notice
        [ (including the next paragraph) ] shall be included in all copies or substantial portions of the software. the software is
        provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
        merchantability, fitness for a particular purpose and noninfringement. in no event shall the <12> be liable for any claim,
        damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with
        the software or the use or other dealings in the software
    """,
    "bsd": """
        redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: [ 1 ] redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer. [ 2 ] redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        [ [ 3 ] neither the name of <12> nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. ] this software is provided by <12> "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
        disclaimed. in no event shall <12> be liable for any direct, indirect, incidental, special, exemplary, or consequential
        damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business
        interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including
        negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage
    """,
    "copyright-notice": "copyright [ (c) ] <8> all rights reserved",
}

#: A-Z in lower case; every other byte that belongs to no word becomes a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, Latin letters and non-ASCII characters."""
    return text.translate(_FOLD).split()


class TokenAutomaton:
    """A notice template compiled into a nondeterministic automaton over words.

    ``steps[state]`` maps a word to the next state; ``None`` stands for any
    word.  ``skips[state]`` are states reachable without reading a word.
    ``lead`` holds the mandatory words before the first markup.
    """

    def __init__(self, template: str):
        self.steps: list[dict[bytes | None, int]] = [{}]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        lead: list[bytes] | None = []
        self.lead = lead
        for item in re.findall(r"[\[\]]|<\d+>|[^\s\[\]<>]+", template):
            here = len(self.steps) - 1
            if item in "[]" or item[0] == "<":
                lead = None
            if item == "[":
                opened.append(here)
            elif item == "]":
                self.skips[opened.pop()].add(here)
            elif item[0] == "<":
                first = here
                for _ in range(int(item[1:-1])):
                    self.steps[-1][None] = self._state()
                for state in range(first, len(self.steps) - 1):
                    self.skips[state].add(len(self.steps) - 1)
            else:
                for word in words_of(item.encode()):
                    before = len(self.steps) - 1
                    self.steps[before][word] = self._state()
                    if lead is not None:
                        lead.append(word)
        self.end = len(self.steps) - 1
        if not self.lead:
            raise ValueError("a template must start with mandatory words")

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()] - states:
                states.add(state)
                todo.append(state)
        return states

    def accepts(self, words: list[bytes]) -> bool:
        """Whether some beginning of ``words`` has exactly the template's mandatory wording."""
        states = self._closure({0})
        for word in words:
            if self.end in states:
                return True
            states = self._closure({s[w] for s in (self.steps[i] for i in states) for w in (word, None) if w in s})
            if not states:
                return False
        return self.end in states


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def _word_places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Numbers of the words at which ``phrase`` starts, found in one pass over the line."""
    word, last = 0, 0
    for at in _places(line, phrase):
        word += line.count(b" ", last, at)
        last = at
        yield word


def scan_licences(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] | None = None,
    templates: dict[str, str | tuple[str, ...]] | None = None,
) -> DataFrame:
    """Licence labels of every whole text, one row per row of ``docs``.

    Returns ``key, n_words, n_base, first_word, last_word, base_labels, labels,
    score, template_labels``.  ``n_base`` counts the places where the words of a
    phrase stand consecutively, and ``first_word`` and ``last_word`` are the
    smallest and largest start.  ``template_labels`` come from templates whose
    mandatory wording stands in the text exactly, with any optional parts.
    ``score`` is 1 with a template, 0.5 with phrases only and 0 otherwise.
    Null and empty texts have no words, no labels and score 0; repeated rows and
    null keys are kept; other columns are ignored.
    """
    bases = [(b" " + b" ".join(words_of(p.encode())) + b" ", label) for p, label in (phrases or PHRASES).items()]
    wordings = [(label, t) for label, texts in (templates or TEMPLATES).items() for t in ([texts] if isinstance(texts, str) else texts)]
    automata = [(label, TokenAutomaton(t)) for label, t in wordings]
    leads = [(b" " + b" ".join(a.lead) + b" ", label, a) for label, a in automata]

    def scan(words: list[bytes]) -> tuple:
        line = b" " + b" ".join(words) + b" "
        found = [(at, label) for phrase, label in bases for at in _places(line, phrase)]
        starts = [line.count(b" ", 0, at) for at, _ in ((min(found), max(found)) if found else ())]
        noticed = {label for lead, label, automaton in leads if any(automaton.accepts(words[i : i + len(automaton.steps)]) for i in _word_places(line, lead))}
        base = {label for _, label in found}
        joined = [",".join(sorted(x)) for x in (base, base | noticed, noticed)]
        score = 1.0 if noticed else 0.5 if base else 0.0
        return len(words), len(found), *(starts or (None, None)), *joined[:2], score, joined[2]

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "template_labels"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "_text"):
            columns = zip(*(scan(words_of(t)) for t in texts), strict=True)
            values = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *values], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    types = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, template_labels string"
    return docs.select(F.col(key), F.col(text).cast("string").alias("_text")).mapInArrow(run, f"`{key}` {kind}, {types}")
