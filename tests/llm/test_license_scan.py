from __future__ import annotations

import numpy as np
import pytest
from texts import alphanumeric_words

from freightlens.llm.license_scan import PHRASES, compile_template, licensed_documents, scan_licenses, word_hashes


MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""


def phrases_in(text: str | None) -> tuple:
    words = alphanumeric_words(text)
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_are_found_wherever_they_stand(make_docs, odd_texts):
    texts = [
        *odd_texts,
        "Under the MIT license. under the mit license",
        "(CC-BY-NC) cc by", "nc", "apache license, version 2.0 under the mit", "license",
        "under the mit licenseé", "cc by nc by nc cc by nc",
    ]
    rows = {r["id"]: tuple(r)[1:6] for r in scan_licenses(make_docs(texts)).collect()}
    assert rows == {i: phrases_in(t) for i, t in enumerate(texts)}


def test_corpus_phrases(spark, corpus):
    texts = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    rows = licensed_documents(spark, corpus).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted(((r["doc_id"], *phrases_in(r["text"])) for r in texts), key=repr)
    for r in rows:
        assert 0 <= r["score"] <= 1
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))


def length(template, text: str) -> int:
    """Words of the run that ``template`` accepts at the start of ``text``."""
    return template.runs(np.array(word_hashes(text), np.uint64), [0]).get(0, 0)


def test_templates_take_optional_and_replaceable_wording():
    template = compile_template("x", "copyright held by <<var>> under<<beginOptional>> the<<endOptional>> terms")
    assert length(template, "copyright held by under terms") == 5
    assert length(template, "Copyright held by: Ann B. Example, under the terms of") == 9
    assert length(template, "copyright held by " + "x " * 40 + "under terms") == 45
    assert length(template, "copyright held by those under age under the terms") == 9
    assert length(template, "copyright owned by x under terms") == 0


def test_a_broken_notice_does_not_reach_into_the_next():
    template = compile_template("x", "held by <<var>> under terms")
    text = "held by a under terms and more held by b and more held by c under terms"
    words = np.array(word_hashes(text), np.uint64)
    assert template.runs(words, [0, 7, 12]) == {0: 5, 12: 17}


def test_many_beginnings_take_time_in_proportion(make_docs):
    beginning = MIT[: MIT.index("AUTHORS")]
    row = scan_licenses(make_docs([beginning * 300 + MIT])).first()
    assert row["labels"] == "mit"
    assert row["score"] == pytest.approx(len(alphanumeric_words(MIT)) / row["n_words"])


def test_whole_notices_are_accepted_only_with_all_their_conditions(make_docs):
    name_clause = BSD[BSD.index("3. Neither") : BSD.index("THIS SOFTWARE")]
    advertising = (
        "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the University of California, Berkeley and its contributors.\n"
    )
    credit = "3. The end-user documentation included with the redistribution, if any, must include the following acknowledgment:\n"
    texts = {
        MIT: "mit",
        "Copyright 2020 Ann\n" + MIT.replace("NONINFRINGEMENT", "NON-INFRINGEMENT").replace("\n", "\n# ") + "\nimport x": "mit",
        MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "members of the board " * 10): "mit",
        BSD: "bsd-3",
        BSD.replace(name_clause, ""): "bsd-2",
        BSD.replace(name_clause, advertising + name_clause.replace("3.", "4.")): "bsd-4",
        BSD.replace("1.", "*").replace("2.", "*").replace("3.", "*").replace("THE REGENTS", "THE COPYRIGHT HOLDERS"): "bsd-3",
        MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS", 1): "",
        MIT.replace("and/or sell", "but not sell"): "",
        MIT[:300]: "",
        BSD.replace(name_clause, credit + name_clause.replace("3.", "4.")): "",
        BSD.replace("must reproduce", "need not reproduce"): "",
        BSD[:200]: "",
    }
    rows = {r["id"]: r["labels"] for r in scan_licenses(make_docs(list(texts))).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts.values())


def test_notices_in_source_files(make_docs):
    gnu = (
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} License "
        "as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    )
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at\n\n  http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    )
    texts = {
        gnu.format("General Public", 3): "gpl-3",
        gnu.format("General Public", 2): "gpl-2",
        gnu.format("Lesser General Public", "2.1"): "lgpl-2.1",
        gnu.format("Affero General Public", 3): "agpl-3",
        gnu.format("General Public", 3).replace("and/or modify", "but not modify"): "",
        apache: "apache-2",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    }
    rows = {r["id"]: r for r in scan_licenses(make_docs(list(texts))).collect()}
    assert [rows[i]["labels"] for i in range(len(texts))] == list(texts.values())
    assert rows[5]["score"] == 1


def test_templates_take_either_of_two_words():
    template = compile_template("x", "free to use|copy|change it")
    assert [length(template, f"free to {w} it") for w in ("use", "copy", "change", "sell", "")] == [4, 4, 4, 0, 0]


def test_templates_that_cant_be_looked_up_are_refused():
    for template in ("word", "<<var>> a b", "a<<beginOptional>> b", "a<<beginOptional>> b<<endOptional>> c", "a b|c d", "a b <<var>>"):
        with pytest.raises(ValueError, match="template"):
            compile_template("x", template)


def test_no_documents(make_docs):
    assert scan_licenses(make_docs([])).count() == 0
