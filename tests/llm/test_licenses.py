import re

from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm.license_templates import license_text, long_texts
from tidings.llm.licenses import PHRASES, accepts_at, compile_template, scan_licenses, words_of

TEXTS = [
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0. Apache\nLicense! MIT license, mit LICENSE",
    "Licensed under the Apache License, Version 2.0.",
    "Licensed under the Apache License, Version 3.0; permit license; cc bypass",
    "Copyright 2020 Some Made Up Name. All rights reserved.",
    "Licensed under the GNU Lesser General Public License.",
    "Licensed under CC BY-SA 4.0",
    "Licensed under CC BY 4.0",
]


def test_phrases_equal_brute_force(spark):
    docs = odd_documents(spark, TEXTS)
    rows = docs.select("text", scan_licenses(F.col("text")).alias("s")).select("text", "s.*").collect()
    assert len(rows) == docs.count()
    for row in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        places = [(k, p) for p in PHRASES for k in range(len(own)) if own[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({PHRASES[p] for _, p in places}))


def test_notices(spark):
    docs = odd_documents(spark, TEXTS).where("doc_id between 7 and 14").dropDuplicates(["doc_id"])
    found = {r.doc_id: r.s.labels for r in docs.select("doc_id", scan_licenses(F.col("text")).alias("s")).collect()}
    assert found == {
        7: "gpl,gpl-notice",
        8: "apache,cc-by,cc-by-nc-notice,mit",
        9: "apache,apache-2.0-notice",
        10: "apache",
        11: "",
        12: "lgpl-notice",
        13: "cc-by,cc-by-sa-notice",
        14: "cc-by,cc-by-notice",
    }


def test_markup():
    template = compile_template("take <<optional>>this <<any 2>><<end>> or leave it")
    accepts = lambda text: accepts_at(template, words_of(text), 0)
    assert accepts("Take or leave it") and accepts("take this or leave it") and accepts("take this old hat, or leave it!")
    assert not accepts("take this very old hat or leave it") and not accepts("take that or leave it") and not accepts("take or leave")


def test_words_to_choose_from():
    template = compile_template("take <<one of tea coffee>> now")
    assert [accepts_at(template, words_of(f"take {x} now"), 0) for x in ("tea", "Coffee", "milk", "")] == [True, True, False, False]


# Usual wording of licenses and headers, with made-up holders.
MIT = """Copyright (c) 2019 Ada Example
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{2}
THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL EXAMPLE WORKS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by Example Works."""
ENDORSEMENT = """* Neither the name of Example Works nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
# with the License. You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0
# Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
# "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
# language governing permissions and limitations under the License."""
MPL_OLD = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/
Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or
implied. See the License for the specific language governing rights and limitations under the License."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
 * distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
GNU = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version 2 of the License, or any later version."""


def test_license_texts_and_headers(spark):
    wanted = [
        (MIT, "mit-text"),
        (MIT.replace("without restriction", "with restrictions"), ""),
        (BSD.format("1.", "2.", ""), "bsd-2-clause-text"),
        (BSD.format("*", "*", ENDORSEMENT), "bsd-3-clause-text"),
        (BSD.format("a)", "b)", ADVERTISING + ENDORSEMENT), "bsd-4-clause-text"),
        (ISC, "isc-text"),
        (APACHE, "apache,apache-2.0-header,apache-2.0-notice"),
        (MPL_OLD, "mpl-1.1-header"),
        (MPL, "mpl-2.0-header"),
        (GNU.format(""), "gpl,gpl-header"),
        (GNU.format("Lesser "), "lgpl-header"),
        ("This tool is licensed under the MIT License.", "mit,mit-notice"),
    ]
    docs = odd_documents(spark, [t for t, _ in wanted]).where("doc_id >= 7").dropDuplicates(["doc_id"])
    found = {r.doc_id - 7: r.s.labels for r in docs.select("doc_id", scan_licenses(F.col("text")).alias("s")).collect()}
    assert found == {k: labels for k, (_, labels) in enumerate(wanted)}


def test_whole_terms(spark):
    names = [label.removesuffix("-text") for label in long_texts()]
    whole = [re.sub(r"(?m)^( *)(\d+)\. ", r"\1(\2) ", license_text(n)).replace("\n", "\n// ") for n in names]
    cut = [" ".join(words[: len(words) // 2]) for words in map(str.split, whole)]
    docs = odd_documents(spark, whole + cut).where("doc_id >= 7").dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", scan_licenses(F.col("text")).alias("s")).collect()
    found = {r.doc_id - 7: [x for x in r.s.labels.split(",") if x.endswith("-text")] for r in rows}
    assert found == {k: [f"{names[k]}-text"] if k < len(names) else [] for k in range(2 * len(names))}
