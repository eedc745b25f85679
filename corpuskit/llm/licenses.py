"""Recognition of licence statements in documents by their sentences.

The text is normalised and cut at line breaks and punctuation. A licence sentence is a run of such pieces
whose hash is in the table of known sentences, so it may be wrapped over several lines, and the time a
text takes hardly depends on the number of known sentences. The identifiers found, in the order of the
text, are then matched against ordered rules: a rule names a licence by a sequence of sentences, and
what it matches is used up, so a long licence text is not also reported as the shorter statement it
contains.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known sentences by identifier, in normal form: lower case, words of letters and digits only. A * stands
#: for a name of up to 120 characters.
SENTENCES = {
    "apache2-grant": ["licensed under the apache license version 2 0 the license"],
    "apache2-use": ["you may not use this file except in compliance with the license"],
    "apache2-copy": ["you may obtain a copy of the license at http www apache org licenses license 2 0", "you may obtain a copy of the license at https www apache org licenses license 2 0"],
    "apache2-as-is": ["unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    "apache2-title": ["apache license version 2 0 january 2004"],
    "mit-title": ["mit license", "the mit license", "the mit license mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "gpl-any-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl2-any-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"],
    "gpl2-only": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2 of the license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation"],
    "lgpl3-any-later": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version", "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "lgpl21-any-later": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version", "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"],
    "agpl3-any-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl-warranty": ["this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose", "this library is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"],
    "mpl2-notice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "gpl2-title": ["gnu general public license version 2 june 1991"],
    "gpl3-title": ["gnu general public license version 3 29 june 2007"],
    "lgpl21-title": ["gnu lesser general public license version 2 1 february 1999"],
    "lgpl3-title": ["gnu lesser general public license version 3 29 june 2007"],
    "agpl3-title": ["gnu affero general public license version 3 19 november 2007"],
    "mpl2-title": ["mozilla public license version 2 0"],
    "unlicense-grant": ["this is free and unencumbered software released into the public domain"],
    "all-rights": ["all rights reserved"],
}

#: Licences by the sentences that state them, the longest statements first.
RULES = [
    ("Apache-2.0", ["apache2-grant", "apache2-use", "apache2-copy", "apache2-as-is"]),
    ("Apache-2.0", ["apache2-grant", "apache2-use"]),
    ("MIT", ["mit-title", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-any-later", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-any-later"]),
    ("GPL-2.0-or-later", ["gpl2-any-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-any-later"]),
    ("GPL-2.0-only", ["gpl2-only", "gpl-warranty"]),
    ("GPL-2.0-only", ["gpl2-only"]),
    ("LGPL-3.0-or-later", ["lgpl3-any-later", "gpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl3-any-later"]),
    ("LGPL-2.1-or-later", ["lgpl21-any-later", "gpl-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl21-any-later"]),
    ("AGPL-3.0-or-later", ["agpl3-any-later", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["agpl3-any-later"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache2-title"]),
    ("MIT", ["mit-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("Unlicense", ["unlicense-grant"]),
]

#: What licences are called in statements such as "released under the MIT license", in normal form. "BSD" is
#: for statements that leave open which of the BSD licences is meant.
CALLED = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0"],
    "MIT": ["mit license", "mit"],
    "BSD": ["bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0", "mpl 2 0"],
    "GPL-2.0-only": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gpl version 2", "gnu gpl v2", "gpl version 2", "gpl v2", "gplv2"],
    "GPL-3.0-only": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gpl version 3", "gnu gpl v3", "gpl version 3", "gpl v3", "gplv3"],
    "LGPL-2.1-only": ["gnu lesser general public license version 2 1", "gnu lgpl v2 1", "lgpl v2 1"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3", "gnu lgpl v3", "lgpl v3"],
    "AGPL-3.0-only": ["gnu affero general public license version 3", "gnu agpl v3", "agpl v3"],
    "CC-BY-4.0": ["cc by 4 0", "cc by 4 0 license", "creative commons attribution 4 0 license", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "cc by sa 4 0 license", "creative commons attribution sharealike 4 0 license", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "cc by nc 4 0 license", "creative commons attribution noncommercial 4 0 license", "creative commons attribution noncommercial 4 0 international license"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 license"],
}
#: What such statements begin with. All are read as "licensed under".
SUBJECTS = ["work", "project", "software", "program", "library", "file", "code", "package", "document"]
VERBS = ["licensed", "released", "distributed", "available", "published"]
OPENING = f"^(this ({'|'.join(SUBJECTS)}) is )?({'|'.join(VERBS)}) under ((the terms of )?the |a )?"

#: Most pieces that a sentence may be cut into.
PIECES = 48


def short_statements() -> tuple[dict[str, list[str]], list[tuple[str, list[str]]]]:
    """Sentences and rules for licences that a text only names, and for SPDX tags in source files."""
    names = sorted({name for name, _ in RULES} | set(CALLED))
    sentences = {f"short-{name}": [f"licensed under {called}" for called in CALLED.get(name, [])] for name in names}
    for name in names:
        if name != "BSD":  # no SPDX identifier
            sentences[f"short-{name}"].append("spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()))
    return sentences, [(name, [f"short-{name}"]) for name in names]


def _pieces(text: Column) -> Column:
    """The text in normal form, cut at line breaks, brackets and punctuation that white space follows."""
    marked = F.regexp_replace(F.lower(text), r"[.,!?;:]\s|[()\n]", "\u0001")
    plain = F.regexp_replace(marked, "[^\\p{L}\\p{N}\u0001]+", " ")
    return F.filter(F.split(F.trim(plain), " ?\u0001[ \u0001]*"), lambda piece: piece != "")


def _joined(pieces: Column, at: Column, n: Column | int) -> Column:
    return F.trim(F.array_join(F.slice(pieces, at + 1, n), " "))


def _normal(text: Column, names: list[list[str]]) -> Column:
    """A sentence with the usual opening of short statements, and with * for the names it may hold."""
    text = F.regexp_replace(text, OPENING, "licensed under ")
    for before, after in names:
        text = F.regexp_replace(text, f"^({before}) .{{1,120}}? ({after})", "$1 * $2")
    return text


def _matches(pieces: Column, hashes: dict[int, str], starts: list[int], names: list[list[str]]) -> Column:
    """(at, n, hash) of the longest known sentence from each piece where one begins."""
    def longest(at: Column) -> Column:
        def run(n: Column) -> Column:
            return F.struct(at.alias("at"), n.alias("n"), F.xxhash64(_normal(_joined(pieces, at, n), names)).alias("hash"))

        runs = F.transform(F.sequence(F.lit(1), F.least(F.lit(PIECES), F.size(pieces) - at)), run)
        return F.slice(F.reverse(F.filter(runs, lambda r: r.hash.isin(list(hashes)))), 1, 1)

    def begins(piece: Column, at: Column) -> Column:
        two_words = F.substring_index(F.when(F.contains(piece, F.lit(" ")), piece).otherwise(_joined(pieces, at, 2)), " ", 2)
        return F.when(F.xxhash64(two_words).isin(starts), at)

    return F.flatten(F.transform(F.array_compact(F.transform(pieces, begins)), longest))


def _hashes(spark: SparkSession, texts: list[str], names: list[list[str]]) -> list[int]:
    """The hash of each text in normal form."""
    lines = F.split(F.lit("\n".join(texts)), "\n")
    return spark.range(1).select(F.transform(lines, lambda t: F.xxhash64(_normal(t, names))).alias("hashes")).first().hashes


def find_licenses(docs: DataFrame, sentences: dict[str, list[str]] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """The licences stated in each row of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per row of ``docs`` with a known licence sentence: doc_id, licenses (the distinct names,
    sorted), sentence_ids (in the order of the text) and unmatched (how many of these no rule used). Rows
    without such a sentence, null and empty texts among them, are left out. Rows that share a doc_id, or
    have none, are read separately. Of overlapping sentences the one that begins first counts, and the
    longest from there. A sentence has two words or more; a * in it stands for a name of up to 120 characters.
    """
    short = short_statements()
    sentences, rules = sentences or SENTENCES | short[0], rules or RULES + short[1]
    known = {text: name for name, texts in sentences.items() for text in texts}
    names = [text.split(" * ") for text in known if " * " in text]
    hashes = dict(zip(_hashes(docs.sparkSession, list(known), names), known.values()))
    openings = {f"this {subject}" for subject in SUBJECTS} | {f"{verb} under" for verb in VERBS}
    starts = _hashes(docs.sparkSession, sorted(openings | {" ".join(text.split()[:2]) for text in known}), [])

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.array(_pieces(F.col("text")))).alias("pieces"))
    found = pieces.select("doc_id", F.explode(F.array(_matches(F.col("pieces"), hashes, starts, names))).alias("found")).where(F.size("found") > 0)

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<bigint>").alias("hashes"))
    apart = F.aggregate("found", nothing, lambda kept, m: F.when(m.at < kept.end, kept).otherwise(
        F.struct((m.at + m.n).alias("end"), F.array_append(kept.hashes, m.hash).alias("hashes"))))
    ids = F.str_to_map(F.lit(",".join(f"{h}:{name}" for h, name in hashes.items())))
    stated = found.select("doc_id", F.transform(apart.hashes, lambda h: F.element_at(ids, h.cast("string"))).alias("sentence_ids"))

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(F.replace(state.left, rule.statement, F.lit("\u0001")).alias("left"), F.array_append(state.names, rule["name"]).alias("names"))
        return F.when(F.contains(state.left, rule.statement), used).otherwise(state)

    ordered = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(ids) + " ").alias("statement")) for name, ids in rules])
    every = F.struct(F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("names"))
    result = stated.select("doc_id", "sentence_ids", F.aggregate(ordered, every, apply).alias("state"))
    rest = F.size(F.filter(F.split("state.left", "[ \u0001]+"), lambda x: x != ""))
    return result.select("doc_id", F.array_sort(F.array_distinct("state.names")).alias("licenses"), "sentence_ids", rest.alias("unmatched"))
