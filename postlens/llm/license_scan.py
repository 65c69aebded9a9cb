"""License scans: canonical texts looked up among known licence digests.

A text is reduced to what makes it a licence: letter case, punctuation, line breaks,
copyright statements and spelling variants go, and what is left gets a digest. Whole documents
and each of their lines are looked up, so a notice inside a document counts too.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

#: Licence id and text: short licences, and the notices that name one. Longer licences are in the folder ``licenses``.
KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

#: Spellings that mean the same, as patterns of a lower-case text.
EQUIVALENT = [
    (r"licenc", "licens"),
    (r"https?://", ""),
    (r"&", " and "),
    (r"creative commons attribution", "cc by"),
    (r"non-?commercial", "nc"),
    (r"share-?alike", "sa"),
    (r"\bv(?:ersion|er\.?|\.)? ?(?=[0-9])", "version "),
]

#: How a copyright statement begins, in lower case: a licence also speaks of copyright without stating one.
STATEMENT = (r"(?:\bcopyright\s*(?:©|\(c\)|[<\[(]?(?:(?:19|20)[0-9]{2}|19[xy]{2}|yyyy|year)\b)"
             r"|\(c\)\s*(?:19|20)[0-9]{2}\b|©)")
#: How a licence goes on after a copyright statement.
GOES_ON = (r"\b(?:permission (?:is|to)|redistribution and use|all rights reserved|everyone is permitted"
           r"|(?:licen[cs]ed|released) under|this (?:program|library|software) (?:is|comes)|gnomovision comes)\b"
           ).replace(" ", r"\s+")
#: A statement may hold names and an address, but neither a blank line nor the end of a sentence.
INSIDE = r"(?:(?!\n[ \t\r]*\n|(?<=[a-z]{3})(?<!\binc|\bltd|\bcorp)[.;:]\s+[a-z]{2}).)"

#: What names the holder or an office inside a licence, as patterns of plain words, and what stands for it.
NAMING = [
    (r"\bneither the names? of .{1,200}? nor the names of .{0,20}?contributors\b", "neither holder nor contributors"),
    (r"\bsoftware is provided by .{1,200}? as is\b", "software is provided as is"),
    (r"\bin no event shall .{1,200}? be liable\b", "in no event shall holder be liable"),
    (r"\b(?:51 franklin|59 temple|675 mass) [a-z0-9 ]{1,60}? usa\b", ""),
]


def canonical(text: Column) -> Column:
    """Letters and digits of a text in lower case, one blank between words.

    Copyright statements are dropped: up to where a licence goes on, or else the line
    that begins with one. Null gives an empty text.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, rf"(?s){STATEMENT}{INSIDE}{{0,200}}?[.\s]*(?={GOES_ON})", " ")
    text = F.regexp_replace(text, rf"(?m)^[^\p{{L}}\p{{N}}\n©]*{STATEMENT}[^\n]*$", "")
    text = F.regexp_replace(text, r"\ball\s+rights\s+reserved\b", "")
    for pattern, instead in EQUIVALENT:
        text = F.regexp_replace(text, pattern, instead)
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for pattern, instead in NAMING:
        text = F.regexp_replace(text, pattern, instead)
    return F.btrim(F.regexp_replace(text, " +", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def full_licenses() -> list[tuple[str, str]]:
    """Licence id and text of the longer licences, in the forms in which they are usually copied.

    These are: with and without the appendix on how to apply the licence, with and
    without numbers before the conditions, and with a title where the text has none.
    """
    found = []
    for file in sorted(resources.files("postlens.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = [text]
        if end := re.search("END OF TERMS AND CONDITIONS", text):
            forms.append(text[:end.end()])
            forms.append(text[:end.start()])
        if name.startswith("BSD"):
            clauses = name[4]
            forms.append(re.sub(r"(?m)^[0-9]\. ", "* ", text))
            forms = [title + form for form in forms for title in (
                "", "BSD License\n\n", f"BSD {clauses}-Clause License\n\n", f"The {clauses}-Clause BSD License\n\n")]
        found += [(name, form) for form in forms]
    return found


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest and license of known texts; a text listed twice keeps its first name in the alphabet."""
    table = spark.createDataFrame(known or KNOWN + full_licenses(), "license string, text string")
    return table.select(digest(F.col("text")).alias("digest"), "license").groupBy("digest").agg(
        F.min("license").alias("license"))


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """doc_id, whole_license and licenses of every document.

    ``whole_license`` names the licence that the entire text is, else null;
    ``licenses`` lists, sorted, the licences of the whole text and of its lines.
    Null and empty texts have none. Rows with one doc_id are taken together, and
    other columns are ignored. ``known`` (digest, license) defaults to the
    built-in list and must be small enough to broadcast.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    lines = F.array_distinct(F.split(F.coalesce("text", F.lit("")), "\n"))
    units = docs.select("doc_id", F.posexplode_outer(F.concat(F.array("text"), lines)).alias("unit", "text"))
    found = (units.select("doc_id", "unit", digest(F.col("text")).alias("digest"))
             .join(F.broadcast(known), "digest", "left"))
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("unit") == 0, F.col("license"))).alias("whole_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"))
