"""Recognise licences by their sentences.

Texts are normalised to words with one space between them, so it doesn't matter how
they are wrapped, indented or commented out. Known licence sentences are found in
them and mapped to identifiers. A licence is a rule: identifiers in a certain order.
Rules are tried from the most specific to the most general, and identifiers that one
rule has used up are not open to the next.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.columns import others, unused

# Identifier and wording of known licence sentences, or of as much of them as is the same for all authors.
SENTENCES = {
    "apache-2": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "mit": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                 '(the "Software"), to deal in the Software without restriction',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES '
             "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                   "documentation covered by this license",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                     "provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
                  "and/or other materials provided with the distribution",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "used to endorse or promote products derived from this software without specific prior written permission",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-title": "Mozilla Public License Version 2.0 1. Definitions",
    "mpl-1.1": "subject to the Mozilla Public License Version 1.1",
    "mpl-1.1-title": "Mozilla Public License Version 1.1 1. Definitions",
    "epl-2-title": 'Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE',
    "epl-1-title": 'Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE',
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gfdl-1.3-title": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "gfdl-1.2-title": "GNU Free Documentation License Version 1.2, November 2002",
    "artistic-title": 'The "Artistic License" Preamble',
    "artistic-2-title": "The Artistic License 2.0 Copyright",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "rights": "All rights reserved.",
}
# Licence and the sentences that make it up, in order; specific rules come first.
RULES = (
    ("Apache-2.0", ("apache-2-header", "apache-use", "apache-copy")),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-condition", "as-is")),
    ("MIT", ("mit-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0", ("gpl-3",)),
    ("MPL-2.0", ("mpl-2",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-1.1", ("mpl-1.1",)),
    ("MPL-1.1", ("mpl-1.1-title",)),
    ("EPL-2.0", ("epl-2-title",)),
    ("EPL-1.0", ("epl-1-title",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-long",)),
    ("GFDL-1.3", ("gfdl-1.3-title",)),
    ("GFDL-1.2", ("gfdl-1.2-title",)),
    ("Artistic-1.0", ("artistic-title",)),
    ("Artistic-2.0", ("artistic-2-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense",)),
)
# Ways to say which licence something is under.
NAMED = {
    "MIT": ("under the MIT License",), "ISC": ("under the ISC License",), "0BSD": ("under 0BSD",), "Zlib": ("under the zlib License",),
    "Apache-2.0": ("under the Apache License 2.0", "under the Apache 2.0 License", "under Apache 2.0", "under the Apache Software License 2.0"),
    "BSD-2-Clause": ("under the BSD 2-Clause", "under the 2-Clause BSD", "under the Simplified BSD"), "BSD": ("under the BSD License",),
    "BSD-3-Clause": ("under the BSD 3-Clause", "under the 3-Clause BSD", "under the New BSD", "under the Modified BSD"), "BSD-4-Clause": (),
    "BSL-1.0": ("under the Boost Software License 1.0",), "MPL-2.0": ("under the Mozilla Public License 2.0", "under the MPL 2.0"),
    "MPL-1.1": ("under the Mozilla Public License 1.1", "under the MPL 1.1"), "EPL-2.0": ("under the Eclipse Public License 2.0", "under the EPL 2.0"),
    "EPL-1.0": ("under the Eclipse Public License 1.0", "under the EPL 1.0"), "CC0-1.0": ("under CC0", "under the Creative Commons Zero"),
    "Unlicense": ("under the Unlicense",),
}
for short, full in (("BY", "Attribution"), ("BY-SA", "Attribution ShareAlike"), ("BY-ND", "Attribution NoDerivatives"), ("BY-NC", "Attribution NonCommercial"),
                    ("BY-NC-SA", "Attribution NonCommercial ShareAlike"), ("BY-NC-ND", "Attribution NonCommercial NoDerivatives")):
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        NAMED[f"CC-{short}-{version}"] = (f"under CC {short} {version}", f"Creative Commons {full} {version}", f"creativecommons.org/licenses/{short}/{version}")
for short, full, version, date in (
        ("GPL", "General", "1.0", "February 1989"), ("GPL", "General", "2.0", "June 1991"), ("GPL", "General", "3.0", "29 June 2007"),
        ("LGPL", "Library General", "2.0", "June 1991"), ("LGPL", "Lesser General", "2.1", "February 1999"), ("LGPL", "Lesser General", "3.0", "29 June 2007"),
        ("AGPL", "Affero General", "3.0", "19 November 2007")):
    name, gnu, number, by = f"{short}-{version}", f"GNU {full} Public License", version.removesuffix(".0"), "as published by the Free Software Foundation"
    SENTENCES |= {f"{name}-title": f"{gnu} Version {number}, {date}",
                  f"{name}-later": f"{gnu} {by}, either version {number} of the License, or (at your option) any later version"}
    # A licence text ends with a notice to copy, which is no notice about the text itself.
    RULES = ((name, (f"{name}-title", f"{name}-later")), *RULES, (name, (f"{name}-title",)), (f"{name}-or-later", (f"{name}-later",)))
    NAMED[f"{name}-or-later"] = ()
    NAMED[name] = (f"{gnu} {by}, version {number} of the License", f"{gnu} version {number} {by}", f"SPDX-License-Identifier: {name}-only", *(
        f"under the {x}" for n in dict.fromkeys((number, version)) for x in (f"{gnu} {n}", f"GNU {short} {n}", f"{short} {n}", f"GNU {short}v{n}", f"{short}v{n}")))
for licence, wordings in NAMED.items():
    for k, wording in enumerate((f"SPDX-License-Identifier: {licence}", *wordings)):
        SENTENCES[f"{licence}:{k}"] = wording
        RULES = (*RULES, (licence, (f"{licence}:{k}",)))
RULES = (*RULES, ("all rights reserved", ("rights",)))
# Every known sentence has one of these; other texts need no search.
MARKER = r"(?i)licen[cs]|copyright|permission|permitted|warranty|reserved|endorse|advertising|unencumbered|commons|waived|\b(?:cc\b|cc0|gnu|[al]?gpl|[em]pl|0?bsd|apache)"
# What is the same in all spellings: the word before a version number, and articles after "under".
_SPELLINGS = ((r"[^a-z0-9]+", " "), (r" v(?:er(?:sion)?)? ?(?=[0-9])", " "), (r" under (?:the terms of )?(?:the |an? )", " under "),
              (r" licence", " license"), (r" https ", " http "))


def _key(sentence: str) -> str:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), f" {sentence} ")
    for pattern, same in _SPELLINGS:
        words = re.sub(pattern, same, words)
    return words.strip()


def _search(keys: list[str]) -> str:
    """A pattern for the longest of ``keys`` at a word, unless it is denied; keys with the same first word share a branch."""
    after: dict[str, list[str]] = {}
    for key in sorted(keys, key=len, reverse=True):
        first, _, rest = key.partition(" ")
        after.setdefault(first, []).append(f" {rest}" if rest else "")
    return rf" (?<! not (?:(?:licensed|released|distributed|available) )?)((?:{'|'.join(f'{w}(?:{"|".join(rest)})' for w, rest in after.items())}))(?= )"


def licenses_of(text: Column, sentences: dict[str, str] = SENTENCES, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> Column:
    """``sentences`` (identifiers in text order) and ``licenses`` (each once, by rule order) of a whole text.

    Null and empty texts, and texts without known sentences, have empty arrays.
    """
    names = {_key(wording): name for name, wording in reversed(sentences.items())}
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    words = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    for pattern, same in _SPELLINGS:
        words = F.regexp_replace(words, pattern, F.lit(same))
    named = F.transform(F.regexp_extract_all(words, F.lit(_search(list(names))), 1), lambda s: F.element_at(known, s))
    found = F.when(text.rlike(MARKER), named).otherwise(F.array().cast("array<string>"))
    ordered = F.array(*(F.struct(F.lit(lic).alias("license"), F.lit("".join(f"<{n}>" for n in names)).alias("sequence")) for lic, names in rules))

    def match(found: Column) -> Column:
        left = F.concat(F.lit("<"), F.array_join(found, "><"), F.lit(">"))
        start = F.struct(left.alias("left"), F.array().cast("array<string>").alias("licenses"))
        return F.aggregate(ordered, start, lambda state, rule: F.struct(
            F.replace(state["left"], rule["sequence"], F.lit("|")).alias("left"),
            F.when(F.contains(state["left"], rule["sequence"]), F.array_union(state["licenses"], F.array(rule["license"])))
            .otherwise(state["licenses"]).alias("licenses")), lambda state: state["licenses"])

    # A one-element array carries the found identifiers into both fields, so they are worked out once.
    return F.transform(F.array(F.coalesce(found, F.array().cast("array<string>"))), lambda f: F.struct(
        f.alias("sentences"), F.when(F.size(f) > 0, match(f)).otherwise(F.array().cast("array<string>")).alias("licenses")))[0]


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to every row, in place of columns so called; others are passed on."""
    scan = unused(docs, "license_scan")
    found = docs.withColumn(scan, licenses_of(F.col(text_col)))
    return found.select(*others(docs, "license_sentences", "licenses"),
                        F.col(scan)["sentences"].alias("license_sentences"), F.col(scan)["licenses"].alias("licenses"))
