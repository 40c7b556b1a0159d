"""Licences named or quoted in documents, recognised sentence by sentence.

A text is reduced to its lower-case words and the ends of its sentences and
lines, so indentation, list and comment marks and line breaks do not matter.
Known licence sentences become identifiers; everything else is left out.
Ordered rules then look for sequences of identifiers, the longer and more
specific first, and take the sentences they match, so that a full licence text
is not also reported as the shorter ones it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.text import free_name, read_corpus_table

# Sentences of public licence texts and notices, in lower case without punctuation. They count wherever they occur.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-condition",
    "under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license": "apache-terms",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd-advertising",
    # Follows the name of the holder.
    "be used to endorse or promote products derived from this software without specific prior written "
    "permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted the software is provided as is": "0bsd",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "made available under the terms of the eclipse public license 2 0": "epl",
    "made available under the terms of the eclipse public license v 2 0": "epl",
    "made available under the terms of the eclipse public license v2 0": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights to": "cc0",
    "dedicated all copyright and related and neighboring rights to this software to the public domain "
    "worldwide": "cc0",
    "creative commons legal code cc0 1 0 universal": "cc0",
    # This text, unlike those of the other GNU licences, does not end with the notice to put into programs.
    "gnu lesser general public license version 3 29 june 2007": "LGPL-3.0-only",
}

# Name and version of the GNU licences.
GNU = {
    "GPL-3.0": ("gnu general public license", "3"),
    "GPL-2.0": ("gnu general public license", "2"),
    "LGPL-3.0": ("gnu lesser general public license", "3"),
    "LGPL-2.1": ("gnu lesser general public license", "2 1"),
    "LGPL-2.0": ("gnu library general public license", "2"),
    "AGPL-3.0": ("gnu affero general public license", "3"),
}
for _licence, (_name, _version) in GNU.items():
    _by = "as published by the free software foundation"
    for _start in (f"{_name} {_by} either version {_version}", f"{_name} {_by} version {_version}"):
        for _of in (" of the license", ""):
            SENTENCES[f"{_start}{_of} or at your option any later version"] = f"{_licence}-or-later"
            SENTENCES[f"{_start}{_of} or any later version"] = f"{_licence}-or-later"
    SENTENCES[f"{_name} {_by} version {_version} of the license"] = f"{_licence}-only"
    SENTENCES[f"{_name} version {_version} {_by}"] = f"{_licence}-only"
    SENTENCES[f"version {_version} of the {_name} {_by}"] = f"{_licence}-only"

# Names of licences. They count after "licensed under" or the like, in a field "License:" and as SPDX identifiers.
NAMES = {
    "apache license version 2 0": "Apache-2.0",
    "apache license 2 0": "Apache-2.0",
    "apache license v2 0": "Apache-2.0",
    "apache software license version 2 0": "Apache-2.0",
    "mit license": "MIT",
    "mit": "MIT",
    "creative commons attribution 4 0 international license": "CC-BY-4.0",
    "creative commons attribution sharealike 4 0 international license": "CC-BY-SA-4.0",
    "creative commons attribution noderivatives 4 0 international license": "CC-BY-ND-4.0",
    "creative commons attribution noncommercial 4 0 international license": "CC-BY-NC-4.0",
    "creative commons attribution noncommercial sharealike 4 0 international license": "CC-BY-NC-SA-4.0",
    "creative commons attribution noncommercial noderivatives 4 0 international license": "CC-BY-NC-ND-4.0",
    "bsd 2 clause license": "BSD-2-Clause",
    "bsd 3 clause license": "BSD-3-Clause",
    "isc license": "ISC",
    "mozilla public license version 2 0": "MPL-2.0",
    "mozilla public license 2 0": "MPL-2.0",
    "mozilla public license v 2 0": "MPL-2.0",
    "eclipse public license 2 0": "EPL-2.0",
    "boost software license version 1 0": "BSL-1.0",
    "boost software license 1 0": "BSL-1.0",
    "zlib license": "Zlib",
}
for _licence, (_name, _version) in GNU.items():
    _short = _licence.split("-")[0].lower()
    for _said in (f"{_name} version {_version}", f"{_name} v{_version}", f"{_short}v{_version}", f"{_short} v{_version}",
                  f"gnu {_short} v{_version}", f"gnu {_short}v{_version}", f"gnu {_short} version {_version}",
                  _licence.lower().replace("-", " ").replace(".", " ")):
        NAMES[_said] = f"{_licence}-only"
        for _later in ("or later", "or any later version", "or at your option any later version"):
            NAMES[f"{_said} {_later}"] = f"{_licence}-or-later"
_ALONE = {"mit", "isc", "zlib", "unlicense", "0bsd"}
_RESERVED = "all rights reserved"

# SPDX name of the licence, and the sentences of its text, in order. Earlier rules take their sentences first.
TEXTS = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc"]),
    ("0BSD", ["0bsd"]),
    ("Zlib", ["zlib"]),
    ("BSL-1.0", ["boost"]),
    ("MPL-2.0", ["mpl"]),
    ("EPL-2.0", ["epl"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
]
# "All rights reserved" right before a licence text belongs to its copyright line.
RULES = [(licence, [*before, *text]) for licence, text in TEXTS for before in (["reserved"], [])]
RULES += [("Apache-2.0", ["apache-terms"])]
RULES += [(f"{licence}-{which}", [f"{licence}-{which}"]) for licence in GNU for which in ("or-later", "only")]
# Their SPDX names are names as well.
for _licence in dict.fromkeys([licence for licence, _ in RULES] + list(NAMES.values())):
    NAMES[_licence.lower().replace("-", " ").replace(".", " ")] = _licence
RULES += [(licence, [f"named-{licence}"]) for licence in dict.fromkeys(NAMES.values())]
RULES += [("LicenseRef-all-rights-reserved", ["reserved"])]


def _any_of(phrases: list[str]) -> str:
    """Pattern of any of the phrases, the longest first."""
    return "(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + ")"


def _name() -> str:
    """Pattern of a licence name. Names that are words of their own too must end the sentence or lead on to more names."""
    plain = _any_of([n for n in NAMES if n not in _ALONE])
    return rf"(?:{plain}\b|{_any_of(list(_ALONE))}(?= (?:or|and|see|licen[sc]e)\b|\n|$))"


def _notice() -> str:
    """Pattern of a phrase that puts something under one or several licences."""
    names = rf"(?:the |an? )?{_name()}(?:(?: licen[sc]e)? (?:or|and|and or) (?:the |an? )?{_name()}){{0,9}}"
    verb = r"(?:released|licensed|distributed|published|available|offered|provided)"
    denied = r"(?<!\b(?:not|never|nor|t) (?:\w{1,12} )?)"
    under = rf"{denied}{verb} under (?:(?:either|both|any) (?:of )?)?(?:the terms (?:and conditions )?of )?(?:(?:either|both) (?:of )?)?{names}"
    field = rf"(?<![^\n])licen[sc]e {names}(?: licen[sc]e)?(?![^\n])"
    return rf"(?:{under}|spdx license identifier {names}|{field})"


def known_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences and named licences of a text, in order.

    "All rights reserved" must fill a sentence, or whole lines of it. Sentences
    end at a line end, or at a full stop, colon, semicolon, question or
    exclamation mark before a blank. A licence that something is said not to
    be under does not count.
    """
    ends = F.regexp_replace(F.lower(text), r"[.:;!?][\"')\]]*\s|\r", "\n")
    words = F.trim(F.regexp_replace(ends, r"[^a-z0-9\n]+", " "))
    # Words that mark comments in some languages go as well.
    words = F.regexp_replace(words, r"(?:^| ?\n)[ \n]*(?:(?:dnl|rem)[ \n]+){0,9}", "\n")
    reserved = rf"(?<![^\n]){_RESERVED}(?![^\n])"
    verbs = {"released", "licensed", "distributed", "published", "available", "offered", "provided", "spdx", "license", "licence"}
    first = _any_of(sorted({s.split()[0] for s in [*SENTENCES, _RESERVED]} | verbs))
    pattern = rf"\b(?={first}\b)(?:{_notice()}|{reserved}|{_any_of(list(SENTENCES))}\b)".replace(" ", r"\s")
    found = F.regexp_extract_all(words, F.lit(pattern), F.lit(0))
    fixed, named = (F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
                    for known in (SENTENCES | {_RESERVED: "reserved"}, {n: f"named-{licence}" for n, licence in NAMES.items()}))

    def identified(phrase: Column) -> Column:
        phrase = F.translate(phrase, "\n", " ")
        names = F.regexp_extract_all(phrase, F.lit(rf"\b{_name()}"), F.lit(0))
        known = F.element_at(fixed, phrase)
        return F.when(known.isNotNull(), F.array(known)).otherwise(F.transform(names, lambda n: F.element_at(named, n)))

    return F.flatten(F.transform(found, identified))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array ``licenses`` of distinct SPDX names added (underscores appended if taken).

    Names are in the order of the rules. Null texts and texts without a known
    licence have an empty array.
    """
    name = free_name(docs, "licenses")
    ids = F.array_join(F.transform(known_sentences(F.col(text)), lambda s: F.concat(F.lit(","), s, F.lit(","))), "")
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f",{s}," for s in sequence)).alias("ids"))
                      for licence, sequence in RULES])
    none = F.array().cast("array<string>")

    def take(state: Column, rule: Column) -> Column:
        taken = F.struct(F.replace(state["ids"], rule["ids"], F.lit("")).alias("ids"),
                         F.array_union(state["found"], F.array(rule["licence"])).alias("found"))
        return F.when(F.contains(state["ids"], rule["ids"]), taken).otherwise(state)

    start = F.struct(F.coalesce(ids, F.lit("")).alias("ids"), none.alias("found"))
    return docs.withColumn(name, F.aggregate(rules, start, take, lambda state: state["found"]))


def document_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: doc_id, licenses."""
    return find_licenses(read_corpus_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
