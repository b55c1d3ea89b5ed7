"""Licence detection by recognised sentences.

A table holds sentences known from licences and licence notices.  Texts are
reduced to lower-case words with a mark wherever a sentence may begin or end:
at line breaks and after full stops, colons and the like.  A known sentence is
recognised between two marks, whatever marks lie within it, so wrapped lines,
comment signs and inner punctuation do not matter.

What remains of a document is the sequence of sentence identifiers, against
which ordered rules are matched: a rule names a licence and the identifiers
that stand for it one after the other, and what a rule has matched is not
offered to the rules after it.  Only recognised sentences leave the scan; text
is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of sentences of public licences and notices, by identifier; ``*`` stands for any words that it begins with.
SENTENCES = [
    ("mit_notice", "released under the mit license"),
    ("mit_notice", "licensed under the mit license"),
    ("mit_notice", "this project is licensed under the mit license"),
    ("mit_notice", "spdx license identifier mit"),
    ("mit_grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"),
    ("mit_condition", "the above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the software"),
    ("as_is", "the software is provided as is without warranty of any kind express or implied including but not "
              "limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("apache2_notice", "licensed under the apache license version 2 0"),
    ("apache2_notice", "spdx license identifier apache 2 0"),
    ("apache2_grant", "licensed under the apache license version 2 0 the license"),
    ("apache2_comply", "you may not use this file except in compliance with the license"),
    ("gpl3_notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl3_notice", "licensed under the gnu general public license version 3"),
    ("gpl3_notice", "spdx license identifier gpl 3 0"),
    ("gpl3_notice", "spdx license identifier gpl 3 0 only"),
    ("gpl3_later_notice", "spdx license identifier gpl 3 0 or later"),
    ("gpl_grant_v3", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                     "general public license as published by the free software foundation either version 3 of the "
                     "license or at your option any later version"),
    ("gpl_grant_v2", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                     "general public license as published by the free software foundation either version 2 of the "
                     "license or at your option any later version"),
    ("gpl_warranty", "this program is distributed in the hope that it will be useful but without any warranty without "
                     "even the implied warranty of merchantability or fitness for a particular purpose"),
    ("bsd_grant", "redistribution and use in source and binary forms with or without modification are permitted provided "
                  "that the following conditions are met"),
    ("bsd_source", "redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"),
    ("bsd_binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                   "the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd_advertising", "all advertising materials mentioning features or use of this software must display the following "
                        "acknowledgement"),
    ("bsd_endorsement", "* may be used to endorse or promote products derived from this software "
                        "without specific prior written permission"),
    ("bsd_endorsement", "* may not be used to endorse or promote products derived from this software without "
                        "specific prior written permission"),
    ("cc_by_nc4_notice", "licensed under cc by nc 4 0"),
    ("cc_by4_notice", "licensed under cc by 4 0"),
    ("cc_by_sa4_notice", "licensed under cc by sa 4 0"),
    ("gpl3_title", "gnu general public license version 3 29 june 2007"),
    ("gpl2_title", "gnu general public license version 2 june 1991"),
    ("agpl3_title", "gnu affero general public license version 3 19 november 2007"),
    ("lgpl3_title", "gnu lesser general public license version 3 29 june 2007"),
    ("lgpl21_title", "gnu lesser general public license version 2 1 february 1999"),
    ("mpl2_title", "mozilla public license version 2 0"),
    ("apache2_title", "apache license version 2 0 january 2004"),
    ("agpl_grant_v3", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                      "affero general public license as published by the free software foundation either version 3 of "
                      "the license or at your option any later version"),
    ("lgpl_grant_v3", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                      "lesser general public license as published by the free software foundation either version 3 of "
                      "the license or at your option any later version"),
    ("lgpl_grant_v21", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                       "lesser general public license as published by the free software foundation either version 2 1 of "
                       "the license or at your option any later version"),
    ("mpl2_notice", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc_grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: Licence and the sentence identifiers that stand for it, most specific first.
RULES = [
    # The full texts end with the notice that they propose, which may say "or later".
    ("GPL-3.0", ["gpl3_title", "gpl_grant_v3", "gpl_warranty"]),
    ("GPL-3.0", ["gpl3_title"]),
    ("GPL-2.0", ["gpl2_title", "gpl_grant_v2", "gpl_warranty"]),
    ("GPL-2.0", ["gpl2_title"]),
    ("AGPL-3.0", ["agpl3_title", "agpl_grant_v3"]),
    ("AGPL-3.0", ["agpl3_title"]),
    ("AGPL-3.0-or-later", ["agpl_grant_v3"]),
    ("LGPL-3.0", ["lgpl3_title"]),
    ("LGPL-2.1", ["lgpl21_title", "lgpl_grant_v21"]),
    ("LGPL-2.1", ["lgpl21_title"]),
    ("LGPL-3.0-or-later", ["lgpl_grant_v3"]),
    ("LGPL-2.1-or-later", ["lgpl_grant_v21"]),
    ("MPL-2.0", ["mpl2_title", "mpl2_notice"]),
    ("MPL-2.0", ["mpl2_title"]),
    ("MPL-2.0", ["mpl2_notice"]),
    ("Apache-2.0", ["apache2_title"]),
    ("ISC", ["isc_grant"]),
    ("Unlicense", ["unlicense"]),
    ("MIT", ["mit_grant", "mit_condition", "as_is"]),
    ("MIT", ["mit_grant", "mit_condition"]),
    ("MIT", ["mit_notice"]),
    ("Apache-2.0", ["apache2_grant", "apache2_comply"]),
    ("Apache-2.0", ["apache2_grant"]),
    ("Apache-2.0", ["apache2_notice"]),
    ("GPL-3.0-or-later", ["gpl_grant_v3", "gpl_warranty"]),
    ("GPL-3.0-or-later", ["gpl_grant_v3"]),
    ("GPL-3.0-or-later", ["gpl3_later_notice"]),
    ("GPL-2.0-or-later", ["gpl_grant_v2", "gpl_warranty"]),
    ("GPL-2.0-or-later", ["gpl_grant_v2"]),
    ("GPL-3.0", ["gpl3_notice"]),
    ("BSD-4-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("CC-BY-NC-4.0", ["cc_by_nc4_notice"]),
    ("CC-BY-SA-4.0", ["cc_by_sa4_notice"]),
    ("CC-BY-4.0", ["cc_by4_notice"]),
]


def marked_words(text: Column) -> Column:
    """Lower-case words of a text, parted by line feeds where a sentence may begin or end and by spaces elsewhere."""
    marked = F.regexp_replace(F.lower(text), r"[.!?:;]\s", "\n")
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " ")
    return F.concat(F.lit("\n"), F.regexp_replace(plain, r" ?\n[ \n]*+", "\n"), F.lit("\n"))


def _pattern(sentences: list[str]) -> str:
    """Any of the sentences, with any marks between their words."""
    return "|".join(s.replace(" ", "[ \n]") for s in sentences)


def recognised_sentences(text: Column, sentences: list[tuple[str, str]]) -> Column:
    """Identifiers of the known sentences in a text, in order; of several that begin at one place, the longest."""
    longest_first = sorted(((s.removeprefix("* "), name) for name, s in sentences), key=lambda s: -len(s[0]))
    ends = [s.removeprefix("* ") for _, s in sentences if s.startswith("* ")]
    # A list number such as "1)" or "(a)" may stand before a sentence, and any words before a known end.
    start = r"\n ?(?:[a-z0-9]{1,2} )?" + (rf"|[ \n](?={_pattern(ends)})" if ends else "")
    known = rf"(?:{start})({_pattern([s for s, _ in longest_first])})(?= ?\n)"
    found = F.regexp_extract_all(marked_words(text), F.lit(known), F.lit(1))
    names = F.create_map(*[F.lit(x) for pair in dict(longest_first).items() for x in pair])
    return F.transform(found, lambda hit: F.element_at(names, F.translate(hit, "\n", " ")))


def find_licenses(docs: DataFrame, sentences: list[tuple[str, str]] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Documents that carry a licence: id, ``licenses`` in order of name, and the sentence ids found.

    Documents without a match, null and empty texts have no row.  Every row is
    judged by itself, whether it has an id or shares one.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    found = (docs.select(F.col(id_col).alias("_id"), recognised_sentences(F.col(text_col), sentences).alias("sentences"))
             .where(F.size("sentences") > 0))
    # Identifiers stand between single bars, so a rule's sequence is a plain substring.
    found = found.withColumn("_sequence", F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")))
    ordered = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("|" + "||".join(seq) + "|").alias("sequence"))
                        for name, seq in rules])
    start = F.struct(F.col("_sequence").alias("left"), F.array().cast("array<string>").alias("names"))

    def match(acc: Column, rule: Column) -> Column:
        hit = F.contains(acc["left"], rule["sequence"])
        return F.struct(F.when(hit, F.replace(acc["left"], rule["sequence"], F.lit("#"))).otherwise(acc["left"]).alias("left"),
                        F.when(hit, F.array_append(acc["names"], rule["name"])).otherwise(acc["names"]).alias("names"))

    matched = found.withColumn("names", F.aggregate(ordered, start, match, lambda acc: acc["names"])).where(F.size("names") > 0)
    return matched.select(F.col("_id").alias(id_col), F.array_sort(F.array_distinct("names")).alias("licenses"),
                          F.array_sort(F.array_distinct("sentences")).alias("sentences"))
