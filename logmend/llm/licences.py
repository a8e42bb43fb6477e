"""Licence scan by sentence rules.

Sentences that speak of rights are normalised and mapped to known licence sentences.
The resulting sequence of sentence names is then matched against ordered rules, longest
first, so that a whole licence text is told from a licence that shares sentences with it.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Known licence sentences: name and what a normalised sentence (lower case, words and
# numbers separated by single spaces) must contain.  A sentence may hold several.
SENTENCES = {
    "spdx": r"spdx license identifier(?= )",
    "apache-2": r"licensed under the apache license,? (version )?2 0",
    "apache-2-terms": r"you may not use this file except in compliance with the license",
    "mit": r"(released|licensed|available|distributed) under (the terms of )?(the )?mit license"
           r"|license osi approved mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"above copyright notices? and this permission notice .{0,60}(be included|appear) in all",
    "as-is": r"software is provided (by .{0,200} )?as is (without warranty|and any express|and the author)",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd-source": r"redistributions of source code must retain the (above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (above )?copyright notice",
    "bsd-adverts": r"all advertising materials mentioning features or use of this software must display",
    "bsd-names": r"names? of .{0,300}may (not )?be used to endorse or promote products",
    "bsd": r"(released|licensed|distributed) under (the terms of )?the "
           r"((?P<id>[23] clause) bsd|bsd (?P<id2>[23] clause)) license",
    "isc-grant": r"permission to use copy modify and (or )?distribute this software for any purpose",
    "hpnd-grant": r"permission to use copy modify (and )?distribute (and sell )?this software and its "
                  r"documentation for any purpose",
    "hpnd-notice": r"provided that the above copyright notice appears? in all copies",
    "isc-notice": r"provided that the above copyright notice and this permission notice appear in",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including",
    "zlib-marked": r"altered source versions must be plainly marked as such",
    "agpl": r"gnu affero general public license( as published by .{0,80})? version (?P<id>3)",
    "lgpl": r"gnu (lesser|library) general public license( as published by .{0,80})? version "
            r"(?P<id>[23]( 1)?)",
    "gpl": r"gnu general public license( as published by .{0,80})? version (?P<id>[123])",
    "gfdl": r"gnu free documentation license version (?P<id>1 [123])",
    "or-later": r"or at your option any later version|or any later version published by",
    "mpl": r"subject to the (terms of the )?mozilla public license v(ersion)? ?(?P<id>[12] [01])",
    "epl": r"eclipse public license( version| v)? ?(?P<id>[12] 0)",
    "cddl": r"common development and distribution license( cddl)?( version| v)? ?(?P<id>1 [01])",
    "eupl": r"european union public licence( version| v)? ?(?P<id>1 [012])",
    "boost": r"boost software license version 1 0",
    "artistic": r"the artistic license (?P<id>2 0)|the (?P<id2>artistic) license",
    "ofl": r"sil open font license( version)? (?P<id>1 [01])",
    "python": r"python software foundation license version 2",
    "postgresql": r"without fee and without a written agreement is hereby granted",
    "cc": r"licensed under (a |the )?(cc|creative commons) "
          r"(?P<id>(by|attribution)( nc| non ?commercial)?"
          r"( sa| nd| share ?alike| no ?deriv(ative)?s)? [1-4] [05])",
    "cc0": r"(dedicated to the public domain|(?<!identifier )cc0 1 0|waived all copyright)",
    "unlicense": r"free and unencumbered software released into the public domain",
    "reserved": r"all rights reserved",
    # First and last sentences of whole licence texts.
    "apache-2-title": r"apache license version 2 0 january 2004",
    "apache-2-last": r"specific language governing permissions and limitations under the license",
    "agpl-title": r"gnu affero general public license version (?P<id>3) 19 november 2007",
    "lgpl-title": r"gnu (lesser|library) general public license version (?P<id>[23]( 1)?) "
                  r"([0-9]+ )?(june|february) [0-9]{4}",
    "gpl-title": r"gnu general public license version (?P<id>[123]) ([0-9]+ )?(june|february) [0-9]{4}",
    "gnu-last": r"use the gnu (lesser|library) general public license instead of this license"
                r"|for more information on this and how to apply and follow the gnu agpl"
                r"|signature of ty coon [0-9]+ april [0-9]{4}"
                r"|permanent authorization for you to choose that version for the library",
    "terms-end": r"end of (the )?terms and conditions",
    "mpl-title": r"^mozilla public license version (?P<id>[12] [01])( 1 definitions)?$",
    "mpl-last": r"incompatible with secondary licenses as defined by the mozilla public license( v 2 0)?"
                r"|rather than the text found in the original code source code",
    "cc-title": r"creative commons (?P<id>attribution( noncommercial)?( sharealike| noderivatives)? 4 0) "
                r"international public license",
    "cc-last": r"creative commons may be contacted at",
}

# Whole licence texts: first sentence, possible last sentences (the furthest counts) and the
# licence.  Licences that such a text names on its way are part of it.  "{}" takes the number
# or name found in the sentence.
TEXTS = {
    "apache-2-title": (("apache-2-last", "terms-end"), "Apache-2.0"),
    "agpl-title": (("gnu-last", "terms-end"), "AGPL-{}"),
    "lgpl-title": (("gnu-last", "terms-end"), "LGPL-{}"),
    "gpl-title": (("gnu-last", "terms-end"), "GPL-{}"),
    "mpl-title": (("mpl-last",), "MPL-{}"),
    "cc-title": (("cc-last",), "CC-{}"),
}

# Ordered rules: sentence names that must follow each other, and the licence they give.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-2", "apache-2-terms", "apache-2-last"), "Apache-2.0"),
    (("apache-2", "apache-2-terms"), "Apache-2.0"),
    (("apache-2", "apache-2-last"), "Apache-2.0"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-grant", "as-is"), "MIT-0"),
    (("isc-grant", "isc-notice"), "ISC"),
    (("hpnd-grant", "hpnd-notice"), "HPND"),
    (("isc-grant", "as-is"), "0BSD"),
    (("zlib-grant", "zlib-marked"), "Zlib"),
    (("agpl", "or-later"), "AGPL-{}-or-later"),
    (("lgpl", "or-later"), "LGPL-{}-or-later"),
    (("gpl", "or-later"), "GPL-{}-or-later"),
    (("gfdl", "or-later"), "GFDL-{}-or-later"),
    (("spdx",), "{}"),
    (("apache-2",), "Apache-2.0"),
    (("apache-2-title",), "Apache-2.0"),
    (("mit",), "MIT"),
    (("bsd",), "BSD-{}"),
    (("agpl",), "AGPL-{}"),
    (("lgpl",), "LGPL-{}"),
    (("gpl",), "GPL-{}"),
    (("gfdl",), "GFDL-{}"),
    (("mpl",), "MPL-{}"),
    (("mpl-title",), "MPL-{}"),
    (("epl",), "EPL-{}"),
    (("cddl",), "CDDL-{}"),
    (("eupl",), "EUPL-{}"),
    (("boost",), "BSL-1.0"),
    (("artistic",), "Artistic-{}"),
    (("ofl",), "OFL-{}"),
    (("python",), "PSF-2.0"),
    (("postgresql",), "PostgreSQL"),
    (("cc",), "CC-{}"),
    (("cc-title",), "CC-{}"),
    (("cc0",), "CC0-1.0"),
    (("unlicense",), "Unlicense"),
    (("reserved",), "All-Rights-Reserved"),
]

KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
LONG_NAMES = ((r"attribution", "by"), (r"non ?commercial", "nc"), (r"share ?alike", "sa"),
              (r"no ?deriv(ative)?s", "nd"))
# Every known sentence holds one of these; only such sentences are matched with the patterns.
TELLING_WORDS = (
    "license", "licence", "copyright", "redistribut", "permission", "warrant", "liable", "domain",
    "reserved", "spdx", "cc0", "endorse", "provided", "altered", "conditions", "commons",
    "authorization", "advertising", "exhibit", "coon", "waived", "later version")
TELLING = re.compile("|".join(TELLING_WORDS), re.IGNORECASE)
# Sentences run over wrapped lines and comment marks; they end at a line without words or at
# a full stop, unless that ends an abbreviation.
BORDER = re.compile(r"(?<=[.!?])(?<!\b[Vv]\.)(?<!\b[Vv]er\.)(?<!\bInc\.)(?<!\bNo\.)\s+"
                    r"|\n[^\w\n]*(?=\n)")
# Spans take in whole lines that start like a sentence.
LINE = re.compile(r"(?<=[.!?])\s+|\n\s*\n|\n(?=\s*[A-Z*#/])")
WORD = re.compile(r"[A-Za-z0-9]+")
SPDX = re.compile(r"[\w.+-]+(\)? (OR|AND|WITH) \(?[\w.+-]+)*")
MOST_OTHER = 3  # sentences that may stand between two of a rule

FOUND = ArrayType(StructType([StructField("licence", StringType()),
                              StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))


def _tag(found: re.Match) -> str:
    """The number or name inside a sentence, spelled as licence names spell it."""
    value = next((v for v in found.groupdict().values() if v), "").strip()
    for long, short in LONG_NAMES:
        value = re.sub(long, short, value)
    value = re.sub(r"(?<=[0-9]) (?=[0-9])", ".", value).replace(" ", "-").upper()
    if value == "ARTISTIC":
        return "1.0"
    return value + ".0" if value.isdigit() else value.replace("CLAUSE", "Clause")


def _sentences(text: str) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of the sentences that hold a telling word."""
    number, start, hit = 0, 0, TELLING.search(text)
    while hit:
        for border in BORDER.finditer(text, start):
            if border.start() > hit.start():
                end, following = border.span()
                break
            number, start = number + 1, border.end()
        else:
            end = following = len(text)
        yield number, start, end
        number, start, hit = number + 1, following, TELLING.search(text, following)


def _known_sentences(text: str) -> list[tuple[str, int, int, int, str]]:
    """Name, sentence number, start, end and tag of each known sentence, in order."""
    known, lower = [], text.lower()
    if not any(word in lower for word in TELLING_WORDS):
        return known
    for number, start, end in _sentences(text):
        words = list(WORD.finditer(text, start, end))
        plain = " ".join(w[0].lower() for w in words)
        matches = sorted(((m.start(), m.end(), name, _tag(m)) for name, pattern in KNOWN
                          for m in pattern.finditer(plain)), key=lambda m: (m[0], -m[1]))
        if not matches:
            continue
        places = list(accumulate((len(w[0]) + 1 for w in words), initial=0))
        borders = [b.span() for b in LINE.finditer(text, start, end)]
        starts, ends = [start, *(b for _, b in borders)], [*(a for a, _ in borders), end]
        for first, last, name, tag in matches:
            first, last = bisect(places, first) - 1, bisect(places, last - 1) - 1
            if name == "spdx":
                tag = SPDX.match(text, words[last + 1].start())[0]
            known.append((name, number, starts[bisect(starts, words[first].start()) - 1],
                          ends[bisect_left(ends, words[last].end())], tag))
    return known


def _whole_texts(known: list[tuple[str, int, int, int, str]]) -> dict[int, int]:
    """Positions of the first and last known sentence of whole licence texts."""
    texts, first = {}, None
    for at, (name, *_) in enumerate(known):
        if name in TEXTS:
            if first is None or first in texts or known[first][::4] != known[at][::4]:
                first = at
        elif first is not None and name in TEXTS[known[first][0]][0]:
            texts[first] = at
            if name == TEXTS[known[first][0]][0][0]:
                first = None
    return texts


def find_licences(text: str | None) -> list[tuple[str, int, int]]:
    """Licences named in a text with the span (code points, end exclusive) that names them.

    Texts of any length are read whole, in time that grows in line with them.
    """
    known = _known_sentences(text or "")
    texts = _whole_texts(known)
    found, at = [], 0
    while at < len(known):
        if at in texts:
            name, _, start, _, tag = known[at]
            found.append((TEXTS[name][1].format(tag), start, known[texts[at]][3]))
            at = texts[at] + 1
            continue
        for names, licence in RULES:
            part = known[at:at + len(names)]
            if tuple(k[0] for k in part) == names and all(
                    b[1] - a[1] <= MOST_OTHER + 1 for a, b in zip(part, part[1:])):
                found.append((licence.format(part[0][4]), part[0][2], part[-1][3]))
                at += len(names)
                break
        else:
            at += 1
    return found


def licences(text: Column) -> Column:
    """Column of the licences named in a text column; empty for NULL and empty texts."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("licence", "start", "end")
        for texts in batches:
            yield pd.Series([[dict(zip(names, f)) for f in find_licences(t)] for t in texts],
                            dtype=object)

    return scan(text)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licences``: name and span of every licence a text declares.

    Every row gives one row, repeated ones and those with a NULL id too; texts without a
    known licence sentence get an empty list.  An existing ``licences`` column is replaced.
    """
    return docs.withColumn("licences", licences(F.col("text")))


def declared_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each text of ``documents`` declares, with their places."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    names = F.array_sort(F.array_distinct(F.transform("licences", lambda x: x["licence"])))
    return scan_licences(docs).select(
        "doc_id", F.size("licences").alias("n_licences"), F.array_join(names, ",").alias("licence"),
        F.array_join(F.transform("licences", lambda x: F.concat_ws(
            ":", x["licence"], x["start"], x["end"])), ",").alias("spans"))
