"""Training-data operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tally.llm import byte_bpe, class_model, exact_search, language_id, licenses, line_dedup, mixing, neighbor_graph, simhash, toxicity
from tally.llm.queries import vocabulary_path

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], DOCS)


def odd_rows():
    """Null, empty and very long texts, repeated rows, null ids, sources and languages."""
    long = " ".join(WORDS[i * 7 % 400] for i in range(20_000))
    return [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, long, "en", "a"), (4, long, "en", "a"),
            (5, "one", "fr", "b"), (None, "no id here", None, "b"), (6, "x" * 70_000, "en", "a"), (7, "日本語。" * 12_000, None, "b"), (8, "a \x1c b<|endoftext|> it's\n\n\n ok", "en", None)]


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(i))


def test_near_links_connect_exactly_the_fingerprints_in_reach(spark):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 60)}
    for p in list(prints)[:30]:
        for flips in ([0], [5, 63], [9, 10, 11]):
            prints.add(int(np.int64(p) ^ np.bitwise_xor.reduce(np.array([1 << f for f in flips], np.uint64)).view(np.int64)))
    links = [tuple(r) for r in simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()]

    def near(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count() <= 2

    assert all(near(a, b) for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(links) == groups([(a, b) for a in prints for b in prints if a < b and near(a, b)])


def test_fingerprints_follow_their_definition(spark):
    rows = [*odd_rows(), (9, "A b C d", "en", "a")]
    got = sorted(map(tuple, simhash.fingerprints(documents(spark, rows)).collect()), key=str)

    def expected(text):
        w = (text or "").encode().lower().split()
        runs = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        return bits - (1 << 64) if bits >> 63 else bits

    assert got == sorted(((i, expected(t)) for i, t, _, _ in rows), key=str)


def test_one_document_of_each_group_stays(spark):
    kept = simhash.keep_one_of_each(documents(spark, odd_rows()))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, 5, 6, 7, 8, None]
    assert simhash.keep_one_of_each(documents(spark, [])).count() == 0


def test_a_repeated_id_loses_only_copies(spark):
    rows = [(3, "one text of some words", None, None), (7, "one text of some words", None, None), (7, "quite another one that nobody else has", None, None), (None, "one text of some words", None, None)]
    assert sorted((r.doc_id, r.text) for r in simhash.keep_one_of_each(documents(spark, rows)).collect()) == [rows[0][:2], rows[2][:2]]


@pytest.mark.parametrize("chunk", [64, 1000, byte_bpe.CHUNK_CHARS])
def test_chunked_ids_equal_those_of_the_whole_text(spark, chunk):
    rows = [*odd_rows(), (10, "don't  stop\n\n now…  12ab,c'est l'été!?  " * 300, "fr", "a"),
            (11, "0f3Ab9=x7,'s3//٣é" * 400, None, "a")]  # made-up encoded data
    codec = byte_bpe.Codec(spark, vocabulary_path())
    encoding = codec.encoding()
    got = byte_bpe.decode(byte_bpe.encode(documents(spark, rows), codec, chunk_chars=chunk), codec).collect()

    def key(i, ids, text):
        return str(i), hashlib.sha256(str(list(ids)).encode()).hexdigest(), bytes(text)

    assert sorted(key(*r) for r in got) == sorted(key(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t, _, _ in rows)


@pytest.mark.parametrize("text", ["a" * 100_000, "7" * 100_000 + " end", "0f3A" * 25_000, "x" * 70_000 + " " + "word " * 9_000])
def test_chunks_hold_at_most_twice_the_text(text):
    chunks = list(byte_bpe.overlapping_chunks(text, 1000))
    assert sum(map(len, chunks)) <= 2 * len(text)
    assert "".join(byte_bpe.own_piece(c, i == 0) for i, c in enumerate(chunks)) == text


def test_unknown_ids_decode_to_null(spark):
    codec = byte_bpe.Codec(spark, vocabulary_path())
    rows = spark.createDataFrame([([10**6],), (None,), ([None],), ([],)], "token_ids array<int>")
    assert [r.decoded for r in byte_bpe.decode(rows.coalesce(1), codec).collect()] == [None, None, None, b""]


def vectors(spark, n=700, d=12, seed=1):
    v = np.random.default_rng(seed).normal(size=(n, d)).astype(np.float32)
    v[100:300] = v[100]  # a common vector
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(1000, None), (1020, []), (1040, [None] * d), (1060, [float("nan")] * d), (None, rows[0][1])]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), v.astype(float)


def nearest(v, k, step):
    scores = v[::step] @ v.T
    return {q * step: sorted(((-s, i) for i, s in enumerate(row) if i != q * step))[:k] for q, row in enumerate(scores)}


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 200)
    table, v = vectors(spark)
    got = exact_search.exact_top_k(table, lambda i: i % 100 == 0, k=10).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(q, i, -int(s)) for q, best in nearest(np.floor(v * 1024), 10, 100).items() for s, i in best]
    assert exact_search.exact_top_k(table.limit(0), lambda i: i % 100 == 0).count() == 0


@pytest.mark.parametrize("size", [1e5, 1e9, 1e300])
def test_exact_search_of_large_components(spark, size):
    rng = np.random.default_rng(7)
    v = [[float(x) for x in row] for row in rng.normal(size=(300, 64)) * 1e5]
    v[17] = [size * x for x in v[17]]
    v[40] = [-x for x in v[17]]
    top = (1 << 63) - 1
    whole = [[max(-top, min(top, int(np.floor(x * 1024)) if abs(x) < 1e18 else int(np.sign(x)) * top)) for x in row] for row in v]
    table = spark.createDataFrame(list(enumerate(v)), "vec_id bigint, embedding array<double>")
    got = exact_search.exact_top_k(table, lambda i: i % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    scores = {q: sorted((-max(-top, min(top, sum(a * b for a, b in zip(whole[q], row)))), i) for i, row in enumerate(whole) if i != q)[:5] for q in range(0, 300, 20)}
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    if size == 1e5:
        assert found == scores
    else:  # components near 2^63 are rounded to doubles
        assert {q: [i for _, i in best] for q, best in found.items()} == {q: [i for _, i in best] for q, best in scores.items()}


def test_graph_search_finds_nine_in_ten(spark):
    table, v = vectors(spark)
    found = {}
    for r in neighbor_graph.nearest_neighbors(table, lambda i: i % 20 == 0, k=20).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    true = nearest(v, 20, 20)
    assert {q: len(x) for q, x in found.items()} == {q: 20 for q in true}
    hits = [i in found[q] for q, best in true.items() for _, i in best]
    assert sum(hits) >= 0.9 * len(hits)
    assert all(abs(found[q][i] + s) < 1e-9 for q, best in true.items() for s, i in best if i in found[q])
    assert neighbor_graph.nearest_neighbors(table.limit(0), lambda i: i % 20 == 0).count() == 0


def test_graph_search_of_varied_lengths_over_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbor_graph, "SHARD_ROWS", 1000)
    rng = np.random.default_rng(8)
    v = rng.normal(size=(3000, 48)) * rng.lognormal(0, 1, (3000, 1))
    v[7], v[8] = v[7] * 1e-200, v[8] * 1e-9
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbor_graph.nearest_neighbors(table, lambda i: i % 20 == 0, k=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = v[::20] @ v.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(found[20 * q] & set(best.tolist())) for q, best in enumerate(true)) >= 0.9 * true.size


def test_mix_meets_capped_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(n)), "en", s) for i, (n, s) in enumerate(zip(rng.integers(0, 60, 3000), rng.choice(["a", "a", "a", "b", "c", None], 3000)))]
    got = mixing.mix(documents(spark, rows)).collect()
    sources = {r.source: (r.source_size, r.target) for r in got}
    taken = {s: sum(r.taken for r in got if r.source == s) for s in sources}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(n for n, _ in sources.values()))
    assert all(t <= 2 * n + 1e-6 and abs(taken[s] - t) <= 60 for s, (n, t) in sources.items())
    level = {s: t / w for (s, (n, t)), w in zip(sorted(sources.items(), key=lambda x: (x[0] is None, x[0] or "")), (5, 2, 1, 5)) if t < 2 * n - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert len(got) == 3000 and all(r.taken <= 2 * r.size for r in got)


def test_repeated_documents_match_the_mix(spark):
    docs = documents(spark, odd_rows())
    copies = mixing.mix(docs).agg(F.sum("copies")).first()[0]
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == copies
    assert mixing.mix(documents(spark, [])).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    def own(i):
        return f"page {i} has a first line of its own\nand a second {i} one that nobody else has"

    rows = [(i, f"Site menu\n{own(i)}" if i % 4 == 0 else own(i), "en", "a") for i in range(200)]
    rows += [(500 + i, "a copied page\nwith two lines", "en", "a") for i in range(40)] + [(900, None, None, None)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows), ratio=0.1).collect()}
    assert got == {i: t.removeprefix("Site menu\n") if t else t for i, t, _, _ in rows}


def test_boilerplate_goes_from_short_pages_too(spark):
    header = "A long header that every page of the site has above its text, however short that is"
    rows = [(i, f"{header}\nown {i}", "en", "a") for i in range(20)] + [(50, header, "en", "a")]
    got = {r.doc_id: (r.text, r.dropped) for r in line_dedup.drop_boilerplate(documents(spark, rows), dropped_col="dropped").collect()}
    assert got == {i: (f"own {i}", 1) for i in range(20)} | {50: ("", 1)}


@pytest.mark.parametrize("pages", [1, 2, 3, 7, 20, 50])
def test_boilerplate_equals_counting_pages(spark, pages):
    rng = np.random.default_rng(pages)
    often = [(f"shared {k}", k / 12) for k in range(12)]
    texts = ["\n".join([f"own {i}", *(f"\t{line} " if i % 2 else f"{line}\r" for line, p in often if rng.random() < p), ""]) for i in range(pages)]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)] + [(100 + i, t, "en", "b") for i, t in enumerate(texts[:1])] + [(200, texts[0], "en", "a")]
    held = [{line.strip() for line in t.split("\n")} - {""} for t in texts]

    def kept(line):
        others = sum(line.strip() in h for h in held) - 1
        return not line.strip() or others <= 0.3 * (pages - 1)

    want = {i: t if i in range(100, 200) else "\n".join(filter(kept, t.split("\n"))) for i, t, _, _ in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(spark, rows), ratio=0.3).collect()} == want


def test_languages_of_held_out_texts(spark):
    say = {"en": "the house and this weather with those things", "de": "das Haus und dieses Wetter mit jenen Dingen", "fr": "la maison et ce temps avec ces choses là"}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(say[lang].split(), 12)), lang, "a") for i, lang in enumerate(rng.choice(list(say), 300))]
    model = language_id.train(documents(spark, rows[:200]))
    got = {r.doc_id: r for r in language_id.predict(documents(spark, [*rows[200:], (-1, "12 !?", "en", "a"), (-2, None, "en", "a")]), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[200:])
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (-1, -2))
    nothing = language_id.train(documents(spark, []))
    assert language_id.predict(documents(spark, rows[:3]), nothing).first().lang_pred == "und"


def test_clauses_weigh_context(spark):
    model = toxicity.ToxicityModel({"idiot": 0.5})

    def score(text):
        return model.score(text, model.cues())

    assert score("You are an idiot.") > score("An idiot went by.") > score("This is not an idiot.") > score("A fine day.") == 0
    assert score("She said that an idiot went by.") < score("An idiot went by.")
    for threat in ("I will kill you.", "I will murder you.", "Ich werde dich umbringen.", "Je vais te tuer."):
        assert score(threat) >= 0.3
    plain = toxicity.train(documents(spark, []), spark.createDataFrame([], "doc_id bigint, toxic int"))
    for harmless in ("They kill time.", "They want to destroy the old bridge.", "Take the trash out.", "The clown juggled for the children."):
        assert plain.score(harmless, plain.cues()) < 0.3
    assert plain.score("You clown!", plain.cues()) >= 0.3
    assert score("") == 0


@pytest.mark.parametrize("toxic_in_ten", [1, 2, 5, 9])
def test_insults_are_learned_from_labels(spark, toxic_in_ten):
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(1800):
        toxic = int(i % 10 < toxic_in_ten)  # blorgen is an insult made up for this test
        words = list(rng.choice(WORDS, 30)) + ["Blorgenish", "blorgenly"] * toxic + ["clown"] * (not toxic)
        rows.append((i, " ".join(words), "en", "a"))
        labels.append((i, toxic))
    model = toxicity.train(documents(spark, rows[:1400]), spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id bigint, toxic int"))
    assert model.stems["clown"] < 0.1 < model.stems["idiot"]
    got = {r.doc_id: r.score for r in toxicity.score(documents(spark, rows), model).collect()}
    assert all((got[i] >= 0.3) == bool(toxic) for i, toxic in labels)
    kept = toxicity.drop_toxic(documents(spark, [*rows, (-1, None, None, None)]), model)
    assert kept.count() == 1 + 180 * (10 - toxic_in_ten) and len(kept.columns) == 5


def test_licenses_by_ordered_sentences(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:"
    notice = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    rows = [(1, f"{mit}\n\n{notice}", None, None), (2, f"{notice}\n\n{mit}", None, None), (3, "text without stop\nReleased under the MIT License.\nmore", None, None), (4, None, None, None), (5, "Our licence is unclear.", None, None)]
    got = {r.doc_id: r.licenses for r in licenses.scan(documents(spark, rows)).collect()}
    assert got == {1: ["MIT"], 2: [], 3: ["MIT"], 4: [], 5: []}
    import re
    assert all(re.search(licenses.ANCHOR, s) for s in licenses.SENTENCES.values())


GPL = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of Example Works nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""

GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
Lesser General Public License for more details."""
AGPL = GPL.replace("GNU General", "GNU Affero General")
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
UNLICENSE = "This is free and unencumbered software released into the public domain."


def test_official_notices_and_usual_statements(spark):
    notices = {GPL_2: "GPL-2.0", LGPL: "LGPL-2.1", AGPL: "AGPL-3.0", MPL: "MPL-2.0", ISC: "ISC", UNLICENSE: "Unlicense", GPL: "GPL-3.0", APACHE: "Apache-2.0", MIT: "MIT", BSD_2: "BSD-2-Clause", BSD_3: "BSD-3-Clause"}
    expected = [(text, [name]) for text, name in notices.items()]
    for mark in ("#", " *"):  # a holder made up for the test, in a comment block
        expected += [("\n".join(f"{mark} {x}".rstrip() for x in f"Copyright (c) 2020 Example Works\nAll rights reserved.\n\n{text}".split("\n")), [name]) for text, name in notices.items()]
    expected += [(text, [name] if name else []) for text, name in {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT",
        "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under GPLv3.": "GPL-3.0",
        "The code is available under the terms of the Apache License 2.0.": "Apache-2.0",
        "Distributed under the 3-Clause BSD License.": "BSD-3-Clause",
        "Distributed under the BSD 2-Clause License.": "BSD-2-Clause",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "All rights reserved.": "Proprietary",
        "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main() { return 0; }": "GPL-2.0",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "Licensed under the GNU Affero General Public License v3.0.": "AGPL-3.0",
        "Released under the Mozilla Public License 2.0.": "MPL-2.0",
        "This project is not licensed under the MIT License.": None,
    }.items()]
    got = {r.doc_id: r.licenses for r in licenses.scan(documents(spark, [(i, t, None, None) for i, (t, _) in enumerate(expected)])).collect()}
    assert [(t, got[i]) for i, (t, _) in enumerate(expected)] == expected


def test_likelihoods(spark):
    rng = np.random.default_rng(6)
    noun, verb = [f"n{i}" for i in range(30)], [f"v{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choice(noun if j % 2 else verb) for j in range(40)), None, None) for i in range(200)] + [(900, None, None, None), (901, "unseen words", None, None)]
    got = {r.doc_id: r for r in class_model.class_scores(documents(spark, rows), F.col("doc_id") >= 150).collect()}
    words = [w for i, t, _, _ in rows if i < 150 for w in [*t.split(), ""]]
    count = {w: words.count(w) for w in set(words)}
    for i, t, _, _ in rows:
        tokens = [*(t or "").split(), ""]
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (i >= 150, len(tokens), sum(w in count for w in tokens), len(words))
        assert got[i].base_score == pytest.approx(sum(np.log10((count.get(w, 0) + 1) / (len(words) + len(count) + 1)) for w in tokens))
    held = [got[i] for i in range(150, 200)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # nouns and verbs take turns
    assert class_model.class_scores(documents(spark, rows[:2]), F.lit(True)).where("score IS NULL OR isnan(score)").count() == 0
    assert class_model.class_scores(documents(spark, []), F.lit(False)).count() == 0


def test_rare_words_find_their_classes(spark):
    rng = np.random.default_rng(8)
    # Made-up words: many more than start from a class of their own, and nouns end like verbs.
    rows = [(i, " ".join(f"{'nv'[j % 2]}{rng.integers(3000)}" for j in range(100)), None, None) for i in range(600)]
    held = [r for r in class_model.class_scores(documents(spark, rows), F.col("doc_id") >= 500).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 0.8 * np.log10(2)  # which of the two kinds comes next is known


def test_pipeline_keeps_columns(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns


CLASHES = ["score", "predicted", "held_out", "token_ids", "decoded", "fingerprint", "component_id", "size", "source_size", "target",
           "copies", "taken", "lang_pred", "licenses", "lines_dropped", "line", "word", "n", "pos", "id", "weight", "toxic", "hash"]


@pytest.mark.parametrize("name", ["toxicity", "drop_toxic", "line_dedup", "near_copies", "keep_one", "mix", "repeat", "encode", "language", "licenses", "likelihood"])
def test_extra_columns_change_nothing(spark, name):
    plain = documents(spark, odd_rows())
    insults = toxicity.ToxicityModel({"idiot": 0.5})
    codec = byte_bpe.Codec(spark, vocabulary_path())
    run = {
        "toxicity": lambda d: toxicity.score(d, insults).select("doc_id", "score"),
        "drop_toxic": lambda d: toxicity.drop_toxic(d, insults).select("doc_id", "text"),
        "line_dedup": lambda d: line_dedup.drop_boilerplate(d, dropped_col="lines_dropped").select("doc_id", "text", "lines_dropped"),
        "near_copies": lambda d: simhash.near_duplicates(d).select("doc_id", "fingerprint", "component_id"),
        "keep_one": lambda d: simhash.keep_one_of_each(d).select("doc_id"),
        "mix": lambda d: mixing.mix(d).select("doc_id", "size", "source_size", "target", "taken"),
        "repeat": lambda d: mixing.repeat_by_mix(d).select("doc_id"),
        "encode": lambda d: byte_bpe.decode(byte_bpe.encode(d, codec), codec).select("doc_id", "token_ids", "decoded"),
        "language": lambda d: language_id.predict(d, language_id.train(d)).select("doc_id", "lang_pred", "score"),
        "licenses": lambda d: licenses.scan(d).select("doc_id", "licenses"),
        "likelihood": lambda d: class_model.class_scores(d, F.lit(False)).select("doc_id", "n_tokens", "base_score"),
    }[name]
    extra = plain.withColumns({c: F.lit("x") for c in CLASHES})
    assert sorted(map(str, run(extra).collect())) == sorted(map(str, run(plain).collect()))
