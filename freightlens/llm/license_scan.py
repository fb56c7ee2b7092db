"""Find licence notices in documents by template matching.

A template is a notice's wording with marked-up regions, in the notation of
public licence lists: text between ``<<beginOptional>>`` and ``<<endOptional>>``
may be left out, ``<<var>>`` stands for any words, such as a name, up to the
wording that follows it, and ``a|b`` for either of two words. Each template is
compiled into an automaton over words. It accepts a passage whose mandatory
wording matches word for word; case and punctuation don't matter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freightlens.llm.words import NOT_ALPHANUMERIC, Words, gram_hashes, gram_starts, text_chunks

#: Label and wording that name a licence outright.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: The MIT licence from the grant to the end of the disclaimer.
MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
<<beginOptional>> the software<<endOptional>> to deal in the software without restriction including without limitation the rights
to use copy modify merge publish distribute sublicense|sublicence and or sell copies of the software and to permit persons to whom
the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice<<beginOptional>> including the next paragraph<<endOptional>>
shall be included in all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall <<var>> be liable for any claim damages or
other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the
use or other dealings in the software
"""
#: The BSD licences: what all of them open with, the clauses that some add, and the disclaimer.
BSD_SOURCE_AND_BINARY = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met
<<beginOptional>> 1|a<<endOptional>> redistributions of source code must retain the above copyright notice
this list of conditions and the following disclaimer
<<beginOptional>> 2|b<<endOptional>> redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
"""
BSD_ADVERTISING = """
<<beginOptional>> 3|c<<endOptional>> all advertising materials mentioning features or use of this software must
display the following acknowledgement|acknowledgment this product includes software developed by <<var>>
"""
BSD_NAMES = [
    """
<<beginOptional>> 3|4|c|d<<endOptional>> neither the name|names of <<var>> nor the names of <<var>> may be used to
endorse or promote products derived from this software without specific prior written permission
""",
    """
<<beginOptional>> 3|4|c|d<<endOptional>> the name|names of <<var>> may not be used to
endorse or promote products derived from this software without specific prior written permission
""",
]
BSD_DISCLAIMER = """
this software is provided by <<var>> as is and any express|expressed or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<var>> be liable for any direct
indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or
services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract
strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of
the possibility of such damage
"""
#: The notice that the Apache licence asks to put into each file.
APACHE = """
licensed under the apache license version 2<<beginOptional>> 0<<endOptional>>
<<beginOptional>> the license you may not use this file|work|software except in compliance with the license you may obtain a copy of
the license at http|https www apache org licenses license 2 0<<beginOptional>> txt|html<<endOptional>> unless required by applicable
law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions
of any kind either express or implied see the license for the specific language governing permissions and limitations under the
license<<endOptional>>
"""
#: The notice of the GNU licences, with blanks for the kind of licence and its version.
GNU = """
free software you can redistribute it and or modify it under the terms of the gnu {kind} license as published by
the free software foundation<<beginOptional>> either<<endOptional>> version {version}<<beginOptional>> of the license<<endOptional>>
<<beginOptional>> or at your option any later version<<endOptional>>
<<beginOptional>> this program|library|file|software is distributed in the hope that it will be useful but without any warranty without
even the implied warranty of merchantability or fitness for a particular purpose see the gnu {kind} license for more details
<<endOptional>>
"""
GNU_ONE_VERSION = """
free software you can redistribute it and or modify it under the terms of the gnu {kind} license version {version} as published by
the free software foundation
"""
GNU_SHORT = """
licensed under the<<beginOptional>> terms of the<<endOptional>> gnu {kind} license
<<beginOptional>> as published by the free software foundation<<endOptional>><<beginOptional>> either<<endOptional>> version {version}
"""
GNU_LICENSES = [
    ("gpl-2", "general public", "2"),
    ("gpl-3", "general public", "3"),
    ("lgpl-2.1", "lesser general public", "2 1"),
    ("lgpl-3", "lesser general public", "3"),
    ("agpl-3", "affero general public", "3"),
]
#: The notice of the non-commercial Creative Commons licences, with a blank for what they add.
CREATIVE_COMMONS = """
licensed under<<beginOptional>> a|the<<endOptional>><<beginOptional>> creative commons<<endOptional>> attribution {terms}
<<beginOptional>> 1|2|3|4 0|5<<endOptional>><<beginOptional>> international|unported|generic<<endOptional>>
<<beginOptional>> public<<endOptional>> license|licence
"""
#: Label and template of whole notices.
NOTICES = [
    ("mit", MIT),
    ("mit", MIT.replace("noninfringement", "non infringement")),
    ("mit", "released under the<<beginOptional>> terms of the<<endOptional>> mit license"),
    ("apache-2", APACHE),
    ("apache-2", "licensed under the apache 2<<beginOptional>> 0<<endOptional>> license"),
    *[(label, text.format(kind=k, version=v)) for label, k, v in GNU_LICENSES for text in (GNU, GNU_ONE_VERSION, GNU_SHORT)],
    ("bsd-2", BSD_SOURCE_AND_BINARY + BSD_DISCLAIMER),
    *[("bsd-3", BSD_SOURCE_AND_BINARY + names + BSD_DISCLAIMER) for names in BSD_NAMES],
    *[("bsd-4", BSD_SOURCE_AND_BINARY + BSD_ADVERTISING + names + BSD_DISCLAIMER) for names in BSD_NAMES],
    ("cc-by-nc", CREATIVE_COMMONS.format(terms="noncommercial")),
    ("cc-by-nc", CREATIVE_COMMONS.format(terms="non commercial")),
    ("cc-by-nc-sa", CREATIVE_COMMONS.format(terms="noncommercial sharealike")),
    ("cc-by-nc-nd", CREATIVE_COMMONS.format(terms="noncommercial noderivatives|noderivs")),
    ("cc-by-nc", "licensed under cc by nc<<beginOptional>> 4 0<<endOptional>>"),
]
ANY = None


@dataclass
class Automaton:
    """Steps of a template: a word's hash, or ANY for a replaceable region.

    An optional region is a group: leaving it means jumping to its end. ``others``
    has the words that may stand in place of a step's own.
    """

    label: str
    words: list[int | None]
    jumps: dict[int, list[int]]
    others: dict[int, list[int]]

    def runs(self, words: np.ndarray, starts: list[int]) -> dict[int, int]:
        """Start and end of the accepted runs that begin at the sorted ``starts``.

        All runs are followed in one pass. Where two reach the same step, the
        one that began later goes on, so a notice broken off earlier doesn't
        swallow the text before a whole one, and a text full of beginnings
        takes time in proportion to its length.
        """
        ends: dict[int, int] = {}
        todo, states, at = starts[::-1], {}, 0
        while states or todo:
            if not states:
                at = todo[-1]
            if todo and todo[-1] == at:
                states[0] = todo.pop()
            if at == len(words):
                break
            states = self._reach(self._step(states, words.item(at)))
            at += 1
            start = states.pop(len(self.words), None)
            if start is not None:
                ends[start] = at
                # A whole notice has no use for later wording in its replaceable regions.
                states = {s: began for s, began in states.items() if began != start or self.words[s] is not ANY}
        return ends

    def _step(self, states: dict[int, int], word: int) -> dict[int, int]:
        after: dict[int, int] = {}
        for step, start in states.items():
            if self.words[step] is ANY:
                target = step
            elif self.words[step] == word or word in self.others.get(step, ()):
                target = step + 1
            else:
                continue
            after[target] = max(start, after.get(target, start))
        return after

    def _reach(self, states: dict[int, int]) -> dict[int, int]:
        todo = list(states)
        while todo:
            step = todo.pop()
            for target in self.jumps.get(step, ()):
                if states.get(target, -1) < states[step]:
                    states[target] = states[step]
                    todo.append(target)
        return states

    def is_open(self) -> bool:
        """Whether a replaceable region has no wording after it to end it."""
        return any(word is ANY and len(self.words) in self._reach({step: 0}) for step, word in enumerate(self.words))


def word_hashes(text: str) -> list[int]:
    data = text.encode()
    return Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), NOT_ALPHANUMERIC).hashes.tolist()


def compile_template(label: str, template: str) -> Automaton:
    """Compile a template; it must begin with two mandatory words and not end in a replaceable region."""
    words: list[int | None] = []
    jumps: dict[int, list[int]] = {}
    others: dict[int, list[int]] = {}
    opened: list[int] = []
    for part in re.split(r"(<<\w+>>)", template):
        if part == "<<beginOptional>>":
            opened.append(len(words))
        elif part == "<<endOptional>>":
            jumps.setdefault(opened.pop(), []).append(len(words))
        elif part == "<<var>>":
            jumps.setdefault(len(words), []).append(len(words) + 1)
            words.append(ANY)
        else:
            for word in part.split():
                first, *rest = word.split("|")
                words += word_hashes(first)
                if rest:
                    others[len(words) - 1] = word_hashes(" ".join(rest))
    automaton = Automaton(label, words, jumps, others)
    if opened or len(words) < 2 or ANY in words[:2] or {0, 1} & (jumps.keys() | others.keys()) or automaton.is_open():
        raise ValueError(f"a template needs closed regions and mandatory words, two of them to begin with: {template!r}")
    return automaton


class LicenseScanner:
    """Runs the automata wherever the first two words of a template stand."""

    def __init__(self, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]):
        self.templates = [compile_template(*template) for template in [*phrases, *notices]]
        self.n_phrases = len(phrases)
        self.by_start: dict[int, list[int]] = defaultdict(list)
        for number, template in enumerate(self.templates):
            self.by_start[int(gram_hashes(np.array(template.words[:2], np.uint64), 2)[0])].append(number)
        self.starts = np.fromiter(self.by_start, np.uint64)

    def scan(self, texts: pa.Array) -> list[tuple]:
        """For each text: words, phrase places, first, last, phrase labels, all labels, score."""
        out = []
        for _, data, bounds in text_chunks(texts):
            cut = Words(data, bounds, NOT_ALPHANUMERIC)
            words, of_text = cut.hashes, cut.of_text
            pairs = gram_hashes(words, 2)
            likely = np.flatnonzero(np.isin(pairs, self.starts) & gram_starts(of_text, 2, len(pairs)))
            by_text = np.searchsorted(likely, of_text)
            for i, (a, b) in enumerate(zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True)):
                begun: dict[int, list[int]] = defaultdict(list)
                for at in likely[by_text[i] : by_text[i + 1]].tolist():
                    for number in self.by_start[int(pairs[at])]:
                        begun[number].append(at - a)
                places, base, labels, covered = [], set(), set(), np.zeros(b - a, bool)
                for number, starts in begun.items():
                    label = self.templates[number].label
                    for start, end in self.templates[number].runs(words[a:b], starts).items():
                        labels.add(label)
                        covered[start:end] = True
                        if number < self.n_phrases:
                            base.add(label)
                            places.append(start)
                ends = (min(places), max(places)) if places else (None, None)
                score = float(covered.mean()) if labels else 0.0
                out.append((b - a, len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score))
        return out


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence wording in each document, one row for each row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases: how many places, the first and last of them in words from 0, and
    which licences. ``labels`` has those of the notices too, and ``score`` is
    the share of the document's words that belong to licence wording. Null and
    empty texts have no words and no labels.
    """
    scanner = LicenseScanner(phrases, notices)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches):
        for batch in batches:
            found = scanner.scan(batch["text"])
            columns = [pa.array([row[i] for row in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", *names])

    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(
        scan,
        f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document of the corpus."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
