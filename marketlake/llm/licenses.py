"""Licence recognition by sentences and ordered rules.

A text is normalised, with marks between its sentences.  Known licence sentences turn into short
identifiers, also within longer sentences, in comments and across wrapped lines.  A licence is
reported where the sequence of identifiers matches one of its rules, in order.  All of it is
built-in Spark expressions on single rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNDER = r"(released|licensed|distributed) under (a |the )?"


def _named(licence: str) -> str:
    """A licence's name after words that grant it, or as a whole sentence."""
    return rf"({_UNDER}{licence}|(?<![^|])(this (work|file|text|document) is )?{licence}(?![^|]))"


#: GNU licences by the word that tells them apart.
_GNU = {"GPL": "gnu", "LGPL": "gnu (lesser|library)", "AGPL": "gnu affero"}


def _gnu_sentences() -> dict[str, str]:
    """References and grants of the GNU licences; the version is an identifier of its own where it is a clause."""
    out = {}
    for name, words in _GNU.items():
        licence = rf"{words} general public license"
        for version in ("2 1", "2", "3"):
            out[f"{name}Ref{version.replace(' ', '.')}"] = _named(
                rf"{licence},? (version|v) ?{version}( 0)?(?! [0-9])(,? or( at your option)?( any)? later( version)?)?")
        out[f"{name}Grant"] = (rf"(this (program|library|file|software)|[a-z0-9 -]{{1,40}}?) is free software,? you can redistribute it "
                               rf"and or modify it under the terms of the {licence} as published by the free software foundation")
    return out


#: Short names of licences, as tags in source files give them.
TAGS = ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
        "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
        "AGPL-3.0-only", "AGPL-3.0-or-later", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "Unlicense")

#: Normalised licence sentences as patterns: lower-case words.  A space also stands for the end of a sentence or line.
SENTENCES = {
    **{f"Tag{tag}": f"spdx-license-identifier {tag.lower().replace('.', ' ')}(?!-)" for tag in TAGS},
    "ApacheTwo": r"((this (work|file|software|project) is )?licensed under|(the )?[a-z ]{1,40}? licenses this file to you "
                 r"under) the apache license,? version 2( 0)?( the license)?",
    "ApacheComply": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "AsIsBasis": r"unless required by applicable law or agreed to in writing,? software distributed under the license "
                 r"is distributed on an as is basis",
    "LimitsClause": r"see the license for the specific language governing permissions and limitations under the license",
    "MITRef": _named("mit license"),
    "MITGrant": r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software",
    "MITNotice": r"the above copyright notice and this permission notice shall be included in all copies",
    "MITWarranty": r"the software is provided as is,? without warranty of any kind",
    **_gnu_sentences(),
    "Version2.1": r"(either )?version 2 1 of the license",
    "Version2": r"(either )?version 2 of the license",
    "Version3": r"(either )?version 3 of the license",
    "GNUHope": r"this (program|library|file|software) is distributed in the hope that it will be useful,? but without any "
               r"warranty",
    "GNUCopy": r"you should have received a copy of the gnu( lesser| library| affero)? general public license along with this "
               r"(program|library|file|software)",
    "ISCGrant": r"permission to use,? copy,? modify,? and( or)? distribute this software for any purpose with or without fee "
                r"is hereby granted",
    "CCRef": _named(r"(cc|creative commons)[ -](by|attribution|zero|0)"
                    r"([ -](nc|sa|nd|noncommercial|sharealike|noderivatives))*( [0-9]+ [0-9]+)?( license)?"),
    "BSDRedistribute": r"redistribution and use in source and binary forms,? with or without modification,? "
                       r"are permitted provided that the following conditions are met",
    "BSDSource": r"(1 )?redistributions of source code must retain the above copyright notice",
    "BSDBinary": r"(2 )?redistributions in binary form must reproduce the above copyright notice",
    "BSDEndorse": r"(3 )?neither the name of .{1,300}? may be used to endorse or promote products",
    "MPLRef": r"this source code form is subject to the terms of the mozilla public license,? v(ersion)? ?2 0",
    "PublicDomain": r"this (work|file|software) (is|has been) (released into|dedicated to|placed in|in) "
                    r"the public domain",
    "AllRights": r"all rights reserved",
}

#: A licence and the ordered sentence identifiers that give it; other licence sentences may follow, not intervene.
RULES = (
    *((tag, f"Tag{re.escape(tag)}") for tag in TAGS),
    ("Apache-2.0", "ApacheTwo(,ApacheComply)?(,ApacheCopy)?(,AsIsBasis)?(,LimitsClause)?"),
    ("MIT", "MITRef(,MITGrant)?(,MITNotice)?(,MITWarranty)?|MITGrant,MITNotice(,MITWarranty)?"),
    *((f"{name}-{version if '.' in version else version + '.0'}",
       f"{name}Ref{re.escape(version)}|{name}Grant,Version{re.escape(version)}(,GNUHope)?(,GNUCopy)?")
      for name in _GNU for version in ("2", "2.1", "3")),
    *((name, f"{name}Grant(?!,Version)(,GNUHope)?(,GNUCopy)?") for name in _GNU),
    ("CC", "CCRef"),
    ("ISC", "ISCGrant"),
    ("BSD-3-Clause", "BSDRedistribute,BSDSource,BSDBinary,BSDEndorse"),
    ("BSD-2-Clause", "BSDRedistribute,BSDSource,BSDBinary(?!,BSDEndorse)"),
    ("MPL-2.0", "MPLRef"),
    ("PublicDomain", "PublicDomain"),
)
#: Reported only where no other licence is found: licensed texts reserve all other rights too.
RESERVED = ("Proprietary", "AllRights")

#: A text without any of these has no licence sentence, so the patterns need not be tried.
MARKERS = (r"(?i)licen|permission|copyright|warranty|redistribut|free\s+software|public\s+domain|rights\s+reserved"
           r"|creative\s+commons|\bcc\b|neither\s+the\s+name")


def normalised(text: Column) -> Column:
    """Lower-case words with commas and hyphens, one space between words and one bar between sentences.

    A sentence ends at a full stop, exclamation or question mark before white space, at a colon or semicolon
    at a line's end, and at a line's end that is followed by an empty line or a capital letter.
    """
    marked = F.regexp_replace(F.regexp_replace(text, r"\|", " "),
                              r"[.!?]+(?=\s|$)|[:;]?[ \t]*\r?\n(?=\s*(\r?\n|\p{Lu}|$))", "|")
    plain = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N},|-]+|(?<![\p{L}\p{N}])-+|-+(?![\p{L}\p{N}])", " ")
    return F.regexp_replace(F.regexp_replace(plain, r" *\|[| ]*", "|"), " +", " ")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    patterns = {name: re.sub(r"(?<!\[) ", "[ |]", pattern) for name, pattern in SENTENCES.items()}
    known = rf"(?<![\p{{L}}\p{{N}}])({'|'.join(patterns.values())})(?![\p{{L}}\p{{N}}])"

    def identify(sentence: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, pattern in reversed(patterns.items()):
            found = F.when(sentence.rlike(f"^({pattern})$"), F.lit(name)).otherwise(found)
        return found

    sentences = F.when(text.rlike(MARKERS), F.regexp_extract_all(normalised(text), F.lit(known), F.lit(0)))
    return F.coalesce(F.transform(sentences, identify), F.array().cast("array<string>"))


def licenses(ids: Column) -> Column:
    """Names of the licences whose rules match somewhere in the sequence of sentence identifiers."""
    sequence = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
    found = F.array_distinct(F.array_compact(F.array(
        *[F.when(sequence.rlike(f",({rule}),"), F.lit(name)) for name, rule in RULES])))
    name, rule = RESERVED
    return F.when((F.size(found) == 0) & sequence.rlike(f",{rule},"), F.array(F.lit(name))).otherwise(found)


def scan_licenses(docs: DataFrame, text: str = "text", ids: str = "sentence_ids",
                  names: str = "licenses") -> DataFrame:
    """Add the licence sentences of each text and the licences they make up.

    Texts without licence sentences, empty and null texts get empty arrays.  All rows and
    other columns stay; existing columns of the two names are replaced.
    """
    found = docs.withColumn(ids, sentence_ids(F.coalesce(F.col(text), F.lit(""))))
    return found.withColumn(names, licenses(F.col(ids)))
