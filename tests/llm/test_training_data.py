"""The training-data operators against plain Python on small rows that the tests build.

The rows hold null and empty texts, ties, repeated rows and columns whose names clash with results.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpuskit.llm import decontamination, katz
from corpuskit.llm.components import connected_components
from corpuskit.llm.decontamination import find_benchmark_passages
from corpuskit.llm.exact_dedup import DigestIndex
from corpuskit.llm.jobs import tokenizer_file
from corpuskit.llm.language_id import LanguageModel, fit_language_model, identify_languages
from corpuskit.llm.licenses import find_licenses
from corpuskit.llm.line_dedup import drop_repeated_lines
from corpuskit.llm.packing import balance, pack_documents
from corpuskit.llm.quality import fit_quality_model, score_quality
from corpuskit.llm.simhash_dedup import near_duplicates, near_links
from corpuskit.llm.token_counts import count_tokens
from corpuskit.session import work_path

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quiet ridge shore trail".split()
#: Columns that clash with those the operators add or use.
EXTRA = "doc_id long, text string, score string, key string, kept string, count long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed", str(draw.randrange(40))]) for _ in range(n))


def frame(spark, texts, ids=None):
    rows = [(i, t, "x", "y", "z", 1) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, EXTRA).repartition(3)


ODD = [None, "", " \n\t ", "one", prose(1, 300), prose(1, 300), "Été à la  plage\n\n x\t\ty   z", "'s 12ab ~~ <|endoftext|> tail\r\n", "a" * 5000, "é" * 700 + " 三四 ²½"]


def test_exact_dedup_keeps_the_largest_id_and_continues_its_index(spark):
    texts = [None, "", "a", "b", "a", "a ", "b", "a"]
    path = work_path(spark, "test_index")
    got = {r.doc_id: r for r in DigestIndex(spark, path, 4).add(frame(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    for i, t in enumerate(texts):
        members = groups[t or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(members), len(members), i == max(members))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    again = {r.doc_id: r.kept for r in DigestIndex(spark, path, 4).add(frame(spark, texts)).collect()}
    assert again == {i: r.kept for i, r in got.items()}  # a repeated run gives the same answer
    later = {r.doc_id: r.keep_id for r in DigestIndex(spark, path, 4).add(frame(spark, ["a", "new"], [50, 51])).collect()}
    assert later == {50: 7, 51: 51}
    assert DigestIndex(spark, path, 4).add(frame(spark, [])).count() == 0


def test_line_dedup_matches_plain_rules(spark):
    shared = [f"Shared line number {i} " for i in range(6)]
    draw = random.Random(3)
    texts = [None, "", "\n\n"] + ["\n".join(draw.choice([*shared, shared[0].upper(), "short", f"own {i} {k} ......", "ünïcödé 1"]) for k in range(8)) for i in range(30)]

    def key(line):
        k = line.encode().strip(b" \t\n\v\f\r").lower()
        return k if len(k.decode()) >= 10 else None

    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for options in ({}, {"max_filter_bits": 1 << 10, "bits_per_line": 1}):
        out = drop_repeated_lines(frame(spark, texts), **options)
        assert out.columns == ["doc_id", "text", "score", "key", "kept", "count", "n_lines", "n_dropped"]
        got = {r.doc_id: r for r in out.collect()}
        for i, t in enumerate(texts):
            lines = (t or "").split("\n")
            kept = [x for x in lines if key(x) is None or len(holders[key(x)]) < 2 or i == min(holders[key(x)])]
            assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(frame(spark, [])).count() == 0


def test_token_counts_match_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    library = Tokenizer.from_file(path)
    texts = ODD + ["a \n b\n \nc  \nd   e", " x", "x ", "　 wide  space", "don't we'll I'M", "\x1c\x1d mid \x85 ​"]
    got = {r.doc_id: r for r in count_tokens(frame(spark, texts), path).collect()}
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 512), t
    assert count_tokens(frame(spark, []), path).count() == 0


def test_packing_returns_every_id_once_in_gapless_sequences(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file())
    texts = ODD + [prose(i, 40 * i) for i in range(25)]
    pieces = pack_documents(frame(spark, texts).coalesce(1), tokenizer_file(), size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, t in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(by_doc[i], key=lambda p: p.start)])
        assert ids.tolist() == [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in by_doc[i]} == {len(ids)}
    total = 0
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
        total += at
    assert len(by_sequence) == math.ceil(total / 256)
    assert pack_documents(frame(spark, []), tokenizer_file()).count() == 0


def test_balanced_sequences_cost_about_the_same():
    draw = random.Random(5)
    lengths = [int(draw.lognormvariate(5, 1)) + 1 for _ in range(3000)]
    cost = Counter()
    for _, _, n, sequence, _ in balance(lengths, 2048):
        if n < 2048:
            cost[sequence] += n + n * n / 2048
    spread = np.array(sorted(cost.values())[1:])
    assert spread.std() / spread.mean() < 0.2


def test_language_phrases_match_a_naive_parse():
    samples = {"a": ["the cat sat on the mat and the dog"], "b": ["le chat est sur la table et le chien"]}
    model = LanguageModel(samples, block=10_000)
    text = "the chat and zebra la"
    from corpuskit.llm.language_id import count_phrases, to_symbols

    symbols, sizes = to_symbols([text, ""], model.codes)
    got = count_phrases(symbols.astype(np.int32), sizes, model.tables, 10_000)
    for n, lang in enumerate(model.languages):
        known, at, phrases = " " + samples[lang][0], 0, 0
        while at < len(" " + text):
            end = at + 1
            while end < len(" " + text) and (" " + text)[at:end + 1] in known:
                end += 1
            at, phrases = end, phrases + 1
        assert got[0, n] == phrases
    assert got[1].tolist() == [1, 1]  # a text begins with a break


def test_languages_with_many_letters():
    draw = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(600)]  # two made-up languages that share half of them

    def text(low, n):
        return "".join(draw.choice(letters[low:low + 400]) for _ in range(n))

    samples = {"a": [text(0, 3000)], "b": [text(200, 3000)]}
    model = LanguageModel(samples, block=10_000)
    from corpuskit.llm.language_id import count_phrases, to_symbols

    for low, lang in ((0, "a"), (200, "b")):
        texts = [samples[lang][0][500:540] + text(low, 60) + "\u3042" for _ in range(20)]
        symbols, sizes = to_symbols(texts, model.codes)
        got = count_phrases(symbols.astype(np.int32), sizes, model.tables, 10_000)
        for t, found in zip(texts, got):
            for n, name in enumerate(model.languages):
                known, rest, phrases = " " + samples[name][0], " " + t, 0
                while rest:
                    end = 1
                    while end < len(rest) and rest[:end + 1] in known:
                        end += 1
                    rest, phrases = rest[end:], phrases + 1
                assert found[n] == phrases
        assert model.predict(texts)[0] == [lang] * 20


def test_language_of_held_out_documents(spark, data_dir):
    from corpuskit.llm.jobs import language_of_documents

    root = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = language_of_documents(spark, root).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_language_of_odd_rows(spark):
    labelled = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    model = fit_language_model(labelled)
    got = {r.doc_id: r for r in identify_languages(frame(spark, [None, "", "12 \n 3", "the dog\nand\n\nthe cat", "le chien"] + ODD), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 5 + len(ODD)
    assert identify_languages(frame(spark, []), model).count() == 0


def test_quality_of_held_out_documents(spark, data_dir):
    from corpuskit.llm.jobs import quality_of_documents

    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = quality_of_documents(spark, root).where("held_out").join(labels, "doc_id").collect()
    for quality in (0, 1):
        right = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(right) >= 0.93 * len(right), (quality, sum(right), len(right))


def test_quality_of_odd_rows_and_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = frame(spark, ODD)
    scored = score_quality(docs, fit_quality_model(docs, labels))
    assert scored.columns == [c for c in docs.columns]
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == len(ODD)
    assert score_quality(frame(spark, []), fit_quality_model(docs, labels)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for i in range(12):
        base = prose(100 + i, 400).split()
        for k in range(5):
            base[(37 * k) % 400] = f"edit{k}"
            texts.append(" ".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    component[i] = min(component[i], component[j])
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == component
    assert len(set(component)) < len(texts) - 10
    assert near_duplicates(frame(spark, [])).count() == 0


def test_links_join_a_large_crowded_cell(spark):
    draw = random.Random(9)
    centre = draw.getrandbits(63)
    points = sorted({centre ^ (1 << draw.randrange(62)) ^ (1 << draw.randrange(62)) for _ in range(900)} | {draw.getrandbits(63) for _ in range(300)})
    rows = spark.createDataFrame(list(zip(points, range(len(points)))), "fp long, rep long")
    got = {r.id: r.component for r in connected_components(near_links(rows, 4, cell_rows=64)).collect()}
    near = [[j for j, b in enumerate(points) if (a ^ b).bit_count() <= 4] for a in points]
    component = list(range(len(points)))
    for _ in range(4):
        component = [min(component[j] for j in js) for js in near]
    assert [got.get(i, i) for i in range(len(points))] == component


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}, 5: 4}


def test_benchmark_passages_found_whole_and_edited(spark):
    items = [prose(500 + i, 30 + i) for i in range(8)] + ["three small words", None, ""]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[3].split()
    edited[0] = "changed"
    half = " ".join(items[4].split()[:12])
    texts = ODD + [prose(900, 50) + ". " + items[2].upper().replace(" ", ", ") + " " + prose(901, 50), prose(902, 9) + " " + " ".join(edited), half + " " + prose(903, 80), "so: three  small words!", prose(904, 4000)]
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(frame(spark, texts), table).collect()}
    first = len(ODD)
    assert set(got) == {(first, 2), (first + 1, 3), (first + 3, 8)}
    assert (got[first, 2].start_word, got[first, 2].n_words, got[first, 2].similarity) == (50, 32, 1.0)
    assert got[first + 1, 3].similarity == pytest.approx(28 / 30)
    assert find_benchmark_passages(frame(spark, []), table).count() == 0
    assert find_benchmark_passages(frame(spark, texts), table.where("false")).count() == 0


def test_benchmark_passages_equal_a_search_of_all_windows(spark):
    draw = random.Random(31)
    items = [" ".join(draw.choices("abcdefghij", k=n)) for n in (1, 2, 3, 4, 4, 5, 8, 12, 25, 40, 40)] + ["", None]
    texts, ids = list(ODD), [None] * 3 + [7] * 2
    for _ in range(120):
        words = draw.choices("klmnopqrstuvw", k=draw.randrange(40))
        passage = draw.choice(items[1:-2]).split()
        if len(passage) > 20 and draw.random() < 0.5:
            passage[draw.choice([0, 1, -2, -1])] = "changed"
        at = draw.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + passage + words[at:]))
    ids += range(100, 100 + len(texts) - len(ids))

    def shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))

    want = {}
    for doc_id, text in zip(ids, texts):
        words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
        for item_id, item in enumerate(items):
            item = (item or "").split()
            for at in range(len(words) - len(item) + 1) if item else []:
                a, b = shingles(item), shingles(words[at:at + len(item)])
                similarity = (a & b).total() / (a | b).total()
                if similarity >= 0.8:
                    want.setdefault((doc_id, item_id), {})[at] = similarity
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(frame(spark, texts, ids), table).collect()}
    assert len(want) > 120 and set(got) == set(want)
    for pair, passages in want.items():
        assert got[pair].similarity == passages[got[pair].start_word] == max(passages.values())


def test_borderline_passages_are_found(spark):
    items = [prose(2000 + i, 49) for i in range(400)]  # 45 shingles; changing the last five words leaves 40 of 50
    texts = [" ".join([*item.split()[:-5], *prose(9000 + i, 5).split()]) for i, item in enumerate(items)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_passages(frame(spark, texts), table).where("doc_id = item_id").count()
    assert found >= 0.98 * len(items)


def test_fingerprint_blocks_meet_within_the_radius(spark):
    draw = random.Random(11)
    rows = []
    for i in range(400):
        fp = draw.getrandbits(64)
        other = fp
        for bit in draw.sample(range(64), decontamination.MAX_DISTANCE):
            other ^= 1 << bit
        rows.append((i, *(x - (1 << 64) if x >> 63 else x for x in (fp, other))))
    pairs = spark.createDataFrame(rows, "i long, fp long, other long")
    probes = pairs.select("i", decontamination._block_keys(F.col("fp"), flips=True).alias("key"))
    met = pairs.select("i", decontamination._block_keys(F.col("other"), flips=False).alias("key")).join(probes, ["i", "key"])
    assert met.select("i").distinct().count() == len(rows)


def test_licenses_by_ordered_sentences(spark):
    texts = ODD + [
        "Intro text.\nLicensed under the Apache License, Version 2.0.\nMore.", "Released under the MIT License. Then: Licensed under CC BY-NC 4.0.",
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "All rights reserved.", "We like the MIT License here.",
    ]
    got = {r.doc_id - len(ODD): (r.licenses, r.unmatched) for r in find_licenses(frame(spark, texts)).collect()}
    assert got == {0: (["Apache-2.0"], 0), 1: (["CC-BY-NC-4.0", "MIT"], 0), 2: (["MIT"], 0), 3: ([], 1)}
    assert find_licenses(frame(spark, [])).count() == 0


#: Notices as they stand in source files, wrapped; the names of their holders are made up for the test.
NOTICES = {
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.""",
    "GPL-2.0-or-later": """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */""",
    "BSD-3-Clause": """Copyright (c) 2011, Example Harbour

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of Example Harbour nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "MIT": """Copyright (c) 2015 Example Harbour

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.""",
}


def test_licenses_of_wrapped_notices(spark):
    texts = [t for notice in NOTICES.values() for t in (notice, notice.replace("\n", "\r\n"), "Some words before.\n" + notice + "\nAnd after.")]
    got = {r.doc_id: (r.licenses, r.unmatched) for r in find_licenses(frame(spark, texts)).collect()}
    assert got == {i: ([name], 0) for i, name in enumerate(name for name in NOTICES for _ in range(3))}


def test_short_licence_statements(spark):
    texts = {
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"], "Released under the BSD license.": ["BSD"], "By us, licensed under the MIT license (see LICENSE).": ["MIT"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "This project is\nlicensed under the terms of the GNU GPL v2, see below": ["GPL-2.0-only"], "This software is fast. Licensed under no licence at all.": None,
    }
    got = find_licenses(frame(spark, list(texts))).collect()
    assert {r.doc_id: r.licenses for r in got} == {i: names for i, names in enumerate(texts.values()) if names}


def test_rows_that_share_an_id_are_read_separately(spark):
    mit = NOTICES["MIT"]
    got = find_licenses(frame(spark, [mit, "Licensed under CC0 1.0\n" * 9, mit, "nothing"], [7, 7, None, 7])).collect()
    assert sorted((r.doc_id or 0, r.licenses, r.unmatched) for r in got) == [(0, ["MIT"], 0), (7, ["CC0-1.0"], 0), (7, ["MIT"], 0)]


def test_licences_equal_a_plain_search(spark):
    draw = random.Random(21)
    words = "a b c d".split()
    sentences = {f"s{i}": [" ".join(draw.choices(words, k=draw.randrange(2, 6)))] for i in range(40)}
    rules = [(f"L{i}", draw.choices(sorted(sentences), k=draw.randrange(1, 3))) for i in range(30)]
    rules.sort(key=lambda r: -len(r[1]))
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "\n", ". "]) for _ in range(draw.randrange(60))) for _ in range(150)]
    known = {texts[0]: name for name, texts in sentences.items()}

    def plain(text: str) -> tuple | None:
        pieces, at, ids, names = [p.strip() for p in re.split(r"\n|\. ", text) if p.strip()], 0, [], set()
        while at < len(pieces):
            n = max((n for n in range(1, len(pieces) - at + 1) if " ".join(pieces[at:at + n]) in known), default=0)
            ids += [known[" ".join(pieces[at:at + n])]] if n else []
            at += n or 1
        left = list(ids)
        for name, rule in rules:
            at = 0
            while at < len(left):
                if left[at:at + len(rule)] == rule:
                    left[at:at + len(rule)] = [None]
                    names.add(name)
                at += 1
        return (sorted(names), ids, sum(i is not None for i in left)) if ids else None

    got = {r.doc_id: (r.licenses, r.sentence_ids, r.unmatched) for r in find_licenses(frame(spark, texts), sentences, rules).collect()}
    assert len(got) > 50 and got == {i: found for i, t in enumerate(texts) if (found := plain(t))}


def test_language_model_matches_a_plain_katz_model(spark):
    training = [prose(i, 60) for i in range(60)] + [None, "", "Amber BASIN amber", " amber  basin\tamber\r\n", "été ÉTÉ \u00a0 x"]
    model = katz.KatzModel(frame(spark, training), part_bytes=1000, max_frequent=60)
    assert 0 < len(model.frequent[0]) <= 61
    texts = [training[0], None, "", "amber basins neverseen\nocean", prose(999, 50), "rareword", *training[-3:]]
    got = {r.doc_id: r for r in katz.score_documents(frame(spark, texts), model).collect()}

    def words(t):
        return ["^", *(t or "").encode().lower().split(), None]

    grams = {n: Counter(tuple(w[i:i + n]) for w in map(words, training) for i in range(len(w) - n + 1)) for n in (1, 2, 3)}
    del grams[1][("^",)]
    total, kinds = grams[1].total(), len(grams[1])
    keep = {n: katz.discounts([0] + [sum(c == r for c in grams[n].values()) for r in range(1, 7)]) for n in (2, 3)}
    after = defaultdict(dict)
    for n in (2, 3):
        for gram, c in grams[n].items():
            after[gram[:-1]][gram[-1]] = c

    def probability(history, w):
        if not history:
            return (grams[1][(w,)] + 0.5) / (total + 0.5 * (kinds + 1))
        seen = after.get(history)
        if not seen:
            return probability(history[1:], w)
        kept = {x: c * (keep[len(history) + 1][c] if c <= 5 else 1) for x, c in seen.items()}
        spend = sum(seen.values()) + (sum(kept.values()) == sum(seen.values()))
        if w in seen:
            return kept[w] / spend
        return (1 - sum(kept.values()) / spend) / (1 - sum(probability(history[1:], x) for x in seen)) * probability(history[1:], w)

    every = [w for w, in grams[1]] + ["unseen"]
    for history in [(), ("^",), *list(after)[::150]]:
        assert sum(probability(history, w) for w in every) == pytest.approx(1)
    for i, t in enumerate(texts):
        w = words(t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w) - 1, sum(grams[1][(x,)] > 0 for x in w[1:]), total)
        assert got[i].base_score == pytest.approx(sum(math.log10(probability((), x)) for x in w[1:]))
        assert got[i].score == pytest.approx(sum(math.log10(probability(tuple(w[max(0, k - 2):k]), w[k])) for k in range(1, len(w))))


def test_language_model_learns_what_follows_every_word(spark):
    names = [f"name{i}" for i in range(70_000)]
    training = [" ".join(f"{a} {b}" for a, b in zip(names[k::700], names[k + 1::700])) for k in range(0, 699, 2)]
    model = katz.KatzModel(frame(spark, training))
    pairs = training[5].split()[10:12], training[340].split()[60:62]
    got = {r.doc_id: r.score for r in katz.score_documents(frame(spark, [" ".join(x) for p in pairs for x in (p, p[::-1])]), model).collect()}
    assert got[0] > got[1] + 3 and got[2] > got[3] + 3


def test_language_model_without_training_rows(spark):
    model = katz.KatzModel(frame(spark, []))
    rows = katz.score_documents(frame(spark, ODD), model).collect()
    assert len(rows) == len(ODD) and all(math.isfinite(r.score) and r.n_known == 0 and r.train_tokens == 0 for r in rows)
    assert katz.score_documents(frame(spark, []), model).count() == 0


def test_all_rows_survive_repeated_ids(spark):
    docs = frame(spark, ["same text here again", "same text here again", "other words"], [4, 4, 5])
    assert near_duplicates(docs).count() == drop_repeated_lines(docs).count() == 3
    assert katz.score_documents(docs, katz.KatzModel(docs)).count() == 3
    assert sum(zlib.crc32(p.ids) > 0 for p in pack_documents(docs, tokenizer_file()).collect()) >= 3
