"""Licences in whole texts by their sentences.

A text is split into sentences, each is normalised and looked up among
known licence sentences and short statements, and the identifiers found, in order, are matched
against rules: a rule names the sentences of one licence in their order.
Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences: identifier, then the sentence in lower case with
# single spaces between its words and no other characters. Each is what lies
# between two ends of a sentence, which a colon and a semicolon are too.
SENTENCES = {
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache-2-licensed": "licensed under the apache license version 2 0",
    "apache-2-header": "licensed under the apache license version 2 0 the license",
    "apache-2-use": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at",
    "gnu-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "mpl-2-subject": "this source code form is subject to the terms of the mozilla public license v",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "all-rights-reserved": "all rights reserved",
}

# The GNU licences: identifier, name, short name and version. Their notices have the same sentences.
GNU = [
    ("GPL-2.0", "gnu general public", "gpl", "2"),
    ("GPL-3.0", "gnu general public", "gpl", "3"),
    ("LGPL-2.1", "gnu lesser general public", "lgpl", "2 1"),
    ("LGPL-3.0", "gnu lesser general public", "lgpl", "3"),
    ("AGPL-3.0", "gnu affero general public", "agpl", "3"),
]


def _gnu_sentences(licence: str, name: str, short: str, version: str) -> dict[str, str]:
    can = f"you can redistribute it and or modify it under the terms of the {name} license"
    published = "as published by the free software foundation"
    either = f"either version {version} of the license or at your option any later version"
    return {
        f"{short}-terms": f"{can} {published}",
        f"gnu-either-{licence[-3:]}": either,
        f"{licence.lower()}-terms": f"{can} {published} {either}",
        f"{licence.lower()}-only-terms": f"{can} {published} version {version} of the license",
        f"{licence.lower()}-version-terms": f"{can} version {version} {published}",
    }


SENTENCES |= {name: words for one in GNU for name, words in _gnu_sentences(*one).items()}

# Licences as short statements name them ("This project is licensed under the
# MIT License"), without the words licence and version.
NAMES = {
    "MIT": ["mit", "expat"],
    "Apache-2.0": ["apache 2 0", "apache 2", "apache software 2 0"],
    **{licence: [f"{known_as} {number}{later}" for known_as in (name, f"gnu {short}", short)
                 for number in dict.fromkeys((version, licence.split("-")[1].replace(".", " "))) for later in ("", " or later", " or any later", " only")]
       for licence, name, short, version in GNU},
    "MPL-2.0": ["mpl 2 0", "mozilla public 2 0"],
    "ISC": ["isc"],
    "0BSD": ["0bsd"],
    "Unlicense": ["unlicense"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international", "creative commons attribution noncommercial 4 0"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international", "creative commons attribution 4 0"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international", "creative commons attribution sharealike 4 0"],
}

# What stands before a name in a normalised statement or SPDX line, and what may follow it.
_STATEMENT = (r"^(?:spdx license identifier |(?:(?:this|the|these|our|all) (?:\S+ ){1,4}?(?:is|are) )?(?:free software )?(?:licensed|released|distributed|published|provided|(?:made )?available)"
              r" under (?:(?:the|a|an) )?(?:terms (?:and conditions )?of (?:the )?)?)(.+?)(?: (?:see|with) .*)?$")

# Ordered rules: licence and the identifiers that make it, in this order;
# other licence sentences may stand between them.
RULES = [
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-licensed"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-use"]),
    *((licence, [f"{licence.lower()}-{terms}", "gnu-hope"]) for licence, *_ in GNU for terms in ("terms", "only-terms", "version-terms")),
    *((licence, [f"{short}-terms", f"gnu-either-{licence[-3:]}", "gnu-hope"]) for licence, _, short, _ in GNU),
    ("MPL-2.0", ["mpl-2-subject"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-old-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-domain"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("Proprietary", ["all-rights-reserved"]),
    *((licence, [f"states-{licence.lower()}"]) for licence in NAMES),
]

# Every known sentence and statement has one of these, so other text need not be normalised.
ANCHOR = r"(?i)licen[cs]e|permission|warrant|copyright|redistribut|rights reserved|public\s+domain|(?:released|distributed|published|provided|available)\s+under"

# A sentence ends at a line without letters or digits, or at a stop, colon or
# semicolon before white space, but not within an SPDX line.
_STOP = r"(?<=[.:;!?])(?<!SPDX-License-Identifier:)\s+|\n[^\p{L}\p{N}]*\n"


def normalised(sentence: Column) -> Column:
    """Lower case, every run of characters that are not letters or digits one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _named(sentence: Column) -> Column:
    """The licence name in a normalised short statement; empty for other sentences."""
    name = F.regexp_extract(sentence, _STATEMENT, 1)
    return F.trim(F.regexp_replace(F.regexp_replace(name, r" ?\blicen[cs]e\b", ""), r" ?(?:version|v) ?(?=\d)", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences in a text, in order.

    Sentences may be wrapped over lines. A line within a sentence is also
    looked up by itself, as the line before it may lack its stop.
    """
    known = F.create_map(*(F.lit(x) for name, words in SENTENCES.items() for x in (words, name)))
    names = F.create_map(*(F.lit(x) for licence, known_as in NAMES.items() for name in known_as for x in (name, f"states-{licence.lower()}")))

    def unnamed(s: Column) -> Column:
        """The sentence without the holder or program that notices name."""
        s = F.regexp_replace(s, r"^neither the name of .+ nor the names of its contributors", "neither the name of the copyright holder nor the names of its contributors")
        return F.regexp_replace(s, r"^.+ is distributed in the hope", "this program is distributed in the hope")

    sentences = F.filter(F.split(text, _STOP), lambda s: s.rlike(ANCHOR))
    wrapped = F.transform(sentences, lambda s: F.when(s.contains("\n"), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s)))
    plain = F.transform(F.flatten(wrapped), lambda s: unnamed(normalised(s)))
    found = F.transform(plain, lambda s: F.coalesce(F.element_at(known, s), F.element_at(names, _named(s))))
    return F.when(text.rlike(ANCHOR), F.filter(found, lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))


def _has(sequence: Column, ids: list[str]) -> Column:
    return sequence.rlike(" " + " (?:\\S+ )*".join(ids) + " ")


def licences(ids: Column) -> Column:
    """Licences whose rule the identifier sequence meets, by name.

    A rule that only begins a longer one gives way where that is met. Open
    licences reserve all rights in their notices too, so ``Proprietary``
    stands only where no other licence is found.
    """
    sequence = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    found = []
    for name, rule in RULES:
        met = _has(sequence, rule)
        for _, longer in RULES:
            if len(longer) > len(rule) and longer[: len(rule)] == rule:
                met = met & ~_has(sequence, longer)
        found.append(F.when(met, F.lit(name)))
    named = F.array_sort(F.array_distinct(F.filter(F.array(*found), lambda x: x.isNotNull())))
    return F.when(F.size(named) > 1, F.array_remove(named, "Proprietary")).otherwise(named)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, sentence_ids, licenses) of every row.

    Both lists are empty for texts without a known sentence and for null or
    empty texts; licence sentences that meet no rule are listed without a
    licence. Texts are read whole, however long; an empty table gives no rows,
    repeated rows are scanned each for itself and further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), sentence_ids(text).alias("sentence_ids"))
    return found.select("doc_id", "sentence_ids", licences(F.col("sentence_ids")).alias("licenses"))
