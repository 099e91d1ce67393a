"""Licence scans: texts and lines that are, as a whole, a known licence or licence notice.

Texts are compared in a canonical form: lower case, copyright lines and the licence's title
left out, equivalent spellings made equal, and punctuation and white space reduced to single
spaces. The digests of these forms are joined with those of the known texts.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clusterkit.llm.licence_digests import LONG_LICENCES
from clusterkit.llm.words import pieces

BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
BSD_THIRD_TERM = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Known notices and short licences by SPDX identifier. Long ones are known by digest.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TERMS + BSD_THIRD_TERM + BSD_DISCLAIMER),
]

# Words that licence texts spell in several ways, as pattern and common form.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("sub license", "sublicense"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("https ", "http "),
]

COPYRIGHT_LINE = r"(?m)^[^\w\n]*(copyright\b.*(\d{4}|\binc\b)|copyright (\(c\)|[©\[{<])|\(c\) *\d{4}|©|all rights reserved).*$"

# Titles that stand before the terms, in canonical form.
TITLE = re.compile(
    r"(mit|isc) (?=permission )|(license )?(the )?(mit|expat|isc|apache|mozilla public|gnu (lesser |library )?general public"
    r"|((new|modified|revised|simplified|[23] clause) )*bsd( (new|or|revised|simplified|[23] clause))*) license"
    r"( (mit|expat|isc|bsd( [23] clause)?))?( version \d( \d)?)?( (\d+ )?(january|february|june) (\d+ )?\d{4})? "
    r"|(creative commons )?(legal code )?(attribution( noncommercial)?( sharealike)? 4 0 international"
    r"|cc0 1 0 universal)( public license)? ")

# BSD and ISC licences name their owners within the terms, and BSD terms are numbered or not.
NAMING_STARTS = ("redistribution and use in source and binary forms", "permission to use copy modify and")
OWNERS = [
    (re.compile(r"\b(?:[1-3]|[a-c]|i{1,3}) (?=redistributions |neither the name )"), ""),
    (re.compile(r"neither the names? of .{1,300}? may be used"), "neither the name may be used"),
    (re.compile(r"software is provided by .{1,300}? as is"), "software is provided as is"),
    (re.compile(r"as is and .{1,300}? disclaims? all"), "as is and all"),
    (re.compile(r"in no event shall .{1,300}? be liable"), "in no event shall anyone be liable"),
    (re.compile(r"copy modify and distribute"), "copy modify and or distribute"),
]

UNITS = T.ArrayType(T.StructType([T.StructField("line", T.IntegerType()),
                                  T.StructField("digest", T.BinaryType())]))


def _common_spelling(text: str) -> str:
    for spelling, common in EQUIVALENT_SPELLINGS:
        text = text.replace(spelling, common)
    return text


def _terms(unit: str) -> str:
    """A text or line in canonical form without title and without names of owners."""
    unit = unit[title.end():] if (title := TITLE.match(unit)) else unit
    if unit.startswith(NAMING_STARTS):
        for owner, common in OWNERS:
            unit = owner.sub(common, unit)
    return unit


def canonical_lines(texts: pa.Array) -> list[list[str]]:
    """The canonical form of each text's lines; empty for copyright lines and lines without
    words. A null text is one empty line."""
    form = pc.utf8_lower(texts.fill_null(""))
    for pattern, plain in (("\r\n?", "\n"), (COPYRIGHT_LINE, ""), (r"[^\p{L}\p{N}\n]+", " ")):
        form = pc.replace_substring_regex(form, pattern, plain)
    return [[line.strip() for line in _common_spelling(text).split("\n")] for text in form.to_pylist()]


def text_digest(text: str) -> str:
    """The digest by which a whole text is known, in hexadecimal."""
    lines = canonical_lines(pa.array([text]))[0]
    return sha256(_terms(_common_spelling(" ".join(filter(None, lines)))).encode()).hexdigest()


@F.arrow_udf(UNITS)
def unit_digests(texts: pa.Array) -> pa.Array:
    """SHA-256 of the canonical form of each whole text, as line 0, and of each of its lines
    where it has several. What holds no words has no digest."""
    found, ends = [], [0]
    for part in pieces(texts):
        for lines in canonical_lines(part):
            # Spellings can also be broken over two lines of the whole text.
            whole = _common_spelling(" ".join(filter(None, lines)))
            units = [whole, *lines] if len(lines) > 1 else [whole]
            found += [(at, sha256(_terms(unit).encode()).digest()) for at, unit in enumerate(units) if unit]
            ends.append(len(found))
    units = pa.StructArray.from_arrays(
        [pa.array([at for at, _ in found], pa.int32()), pa.array([digest for _, digest in found], pa.binary())],
        names=["line", "digest"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), units)


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``licence`` of each known text, by default of all that the library knows."""
    texts = spark.createDataFrame(known or KNOWN_TEXTS, "licence string, text string")
    digests = (texts.select("licence", F.inline(unit_digests("text"))).where("line = 0")
               .select("digest", "licence"))
    if not known:
        digests = digests.unionByName(spark.createDataFrame(
            [(bytes.fromhex(digest), licence) for licence, digest in LONG_LICENCES],
            "digest binary, licence string"))
    return digests.distinct()


def scan_licences(docs: DataFrame, known: DataFrame | None = None, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """Every known licence found: ``doc_id``, ``line`` and ``licence``.

    ``line`` is null where the entire text is the licence, else the number, from 1, of the
    line that is one. Null texts and texts without words hold none. ``known`` has ``digest``
    and ``licence``; it lists licences, not documents, so it is small enough to broadcast.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    return (docs.select(F.col(doc_id).alias("doc_id"), F.inline(unit_digests(text)))
            .join(F.broadcast(known), "digest")
            .select("doc_id", F.when(F.col("line") > 0, F.col("line")).alias("line"), "licence"))
