"""Find licence notices in documents by word bigrams.

A document is cut into passages at line and sentence ends, and its paragraphs are
passages as well, so that licence texts are found whether they are wrapped or not.
Paragraphs end at lines without a letter or digit.  A passage is lower-cased, everything but letters and digits becomes a blank, and its set of
word bigrams is compared with that of each known notice.  The Dice coefficient
is twice the shared bigrams over the sum of both sizes, so a notice can only
match passages of similar size: others are dropped by their number of words
before any bigram is made.  Paragraphs are compared with licence texts only, and dropped
first if they lack certain words of them (see :func:`telling_words`).  All steps are Spark expressions over one row, without
a shuffle.

Null and empty texts have no notices.  Repeated rows are reported each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
#: Licence names (SPDX where there is one) and the notices by which texts refer to them.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)
#: Paragraphs of common licence texts.  Each is a template, and so is each licence as one paragraph.
TEXTS = (
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    )),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    )),
    ("BSD-3-Clause", (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    )),
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    )),
    ("GPL-3.0", (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    )),
)
#: Where a passage ends: a line break, or the end of a sentence before a capital.
_ENDS = r"\n|(?<=[.!?;:])\s+(?=\p{Lu})"
#: Where a paragraph ends: a line without a letter or digit.
_PARAGRAPH_ENDS = r"\n[^\p{L}\p{N}\n]*\n"


def notice_bigrams(notice: str) -> list[str]:
    """The distinct word bigrams of a notice, as the scan makes them."""
    words = re.sub(r"[\W_]+", " ", notice.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(templates: Sequence[list[str]], similarity: float) -> list[str]:
    """A few words of which any passage similar to one of the templates has at least one.

    A similar passage shares at least ``r = similarity / (2 - similarity)`` of a
    template's bigrams.  So words that occur in more than ``1 - r`` of them cannot all
    be missing.  Words that occur in many bigrams are taken first, long ones if possible.
    """
    chosen: list[str] = []
    needed = [similarity / (2 - similarity) * len(template) for template in templates]
    left = [set(template) for template in templates]
    while open_ones := [rest for rest, least in zip(left, needed) if len(rest) > least - 1e-6]:
        held = Counter(word for rest in open_ones for bigram in rest for word in set(bigram.split()))
        chosen.append(max(held, key=lambda w: (len(w) > 5, held[w], w)))
        left = [{b for b in rest if chosen[-1] not in b.split()} for rest in left]
    return chosen


def _bigrams(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def _made(rows: DataFrame, name: str, value: Column, condition) -> DataFrame:
    """Add a column and keep the rows where it meets a condition.

    The value goes through a generator, so it is made once; a plain filter
    would be pushed down and make it again.
    """
    return rows.select("*", F.explode(F.filter(F.array(value), condition)).alias(name))


def _similar(docs: DataFrame, passages: Column, known: Sequence[tuple[str, list[str]]], similarity: float) -> DataFrame:
    """Each passage of ``passages``, an array per document, with the most similar of the ``known`` bigram sets."""
    smallest, largest = min(len(b) for _, b in known), max(len(b) for _, b in known)
    ratio = similarity / (2 - similarity)
    templates = F.array(*(F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, b)).alias("bigrams")) for name, b in known))
    found = docs.select("doc_id", F.posexplode(passages).alias("passage_no", "passage"))
    # Bigrams number at most one less than words, and a word takes a blank or mark.
    found = found.where(F.length("passage") >= 4 * ratio * smallest)
    words = F.split(F.trim(F.regexp_replace(F.lower("passage"), r"[^\p{L}\p{N}]+", " ")), " ")
    worded = _made(found, "words", words, lambda w: F.size(w) - 1 >= ratio * smallest)
    fits = lambda b: (F.size(b) >= ratio * smallest) & (F.size(b) <= largest / ratio) & F.arrays_overlap(b, every)
    every = F.array(*map(F.lit, sorted({b for _, bigrams in known for b in bigrams})))
    near = _made(worded, "bigrams", _bigrams(F.col("words")), fits)
    size = F.size("bigrams")
    fitting = F.filter(templates, lambda t: (F.size(t["bigrams"]) >= ratio * size) & (F.size(t["bigrams"]) * ratio <= size))
    compared = F.transform(
        fitting,
        lambda t: F.struct((-2.0 * F.size(F.array_intersect(F.col("bigrams"), t["bigrams"])) / (size + F.size(t["bigrams"]))).alias("dice"), t["name"].alias("license")),
    )
    best = _made(near, "best", F.array_min(compared), lambda b: b["dice"] <= -similarity)
    return best.select("doc_id", "passage_no", "passage", "best.license", (-F.col("best.dice")).alias("dice"))


def license_notices(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    notices: Sequence[tuple[str, str]] = NOTICES,
    texts: Sequence[tuple[str, Sequence[str]]] = TEXTS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``doc_id, kind, passage_no, passage, license, dice`` for each passage that matches a licence.

    ``kind`` is ``notice`` for a line or sentence that matches one of ``notices`` and
    ``text`` for a paragraph that matches one of ``texts``; each kind is numbered on
    its own.  A passage that matches several is given to the most similar one, on ties
    to the first by name.  A notice within a matching paragraph is reported as well.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    short = [(name, notice_bigrams(notice)) for name, notice in notices]
    found = _similar(rows, F.split("text", _ENDS), short, similarity).withColumn("kind", F.lit("notice"))
    # A template that is a notice too is found as one.
    whole = [(name, notice_bigrams(t)) for name, parts in texts for t in dict.fromkeys([*parts, " ".join(parts)])]
    whole = [(name, bigrams) for name, bigrams in whole if (name, bigrams) not in short]
    if whole:
        telling = telling_words([b for _, b in whole], similarity)
        lowered = F.lower("text")
        rows = rows.where(reduce(lambda a, b: a | b, (lowered.contains(word) for word in telling)))
        likely = F.filter(F.split("text", _PARAGRAPH_ENDS), lambda p: F.lower(p).rlike("|".join(telling)))
        found = found.unionByName(_similar(rows, likely, whole, similarity).withColumn("kind", F.lit("text")))
    return found.select(F.col("doc_id").alias(doc_id), "kind", "passage_no", "passage", "license", "dice")
