"""The corpus operators against brute-force versions, round trips and odd rows."""
import os
import time
import zlib

import numpy as np
import pytest

from geoflux.llm import (components, exact_dedup, fingerprints, html_text, language_id, license_scan, mixing, near_dedup,
                         packing, token_files, tokens)

VOCABULARY = tokens.tokenizer_file("word_bpe_49k.json")


def random_words(seed, count, vocabulary=5000):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, count)]


# ------------------------------------------------------------------ tokens and packing
def encode(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [None, "", " \n\t", "It's A test of   WORDS\r\nand\x1csigns...", "Ünïcödé ﬁ ǅ é 日本 ½ 12"])
def test_word_by_word_encoding_equals_whole_text(text):
    got = np.frombuffer(tokens.WordEncoder(VOCABULARY).encode([text])[0], dtype="<u4").tolist()
    assert got == encode(text)


def test_plan_places_every_piece_and_reaches_the_bound():
    rng = np.random.default_rng(3)
    for _ in range(20):
        capacity = int(rng.integers(8, 120))
        counts = np.bincount(rng.integers(1, capacity + 1, int(rng.integers(0, 300))), minlength=capacity + 1)
        plan = packing.plan(counts, steps=2000)
        got = np.zeros(capacity + 1, dtype=int)
        for pieces, times in plan:
            assert sum(pieces) <= capacity
            for p in pieces:
                got[p] += times
        assert (got == counts).all()
        assert sum(t for _, t in plan) <= packing.least_sequences(counts) * 1.05 + 1


def test_search_improves_on_its_first_packing():
    # Largest-first takes 6+4 and leaves 5, 3, 3: the best packing needs the other fillings.
    counts = np.bincount([6, 5, 5, 4, 3, 3, 2, 2], minlength=11)
    assert sum(t for _, t in packing.plan(counts)) == 3


def test_packed_pieces_of_odd_documents(odd):
    pieces = packing.token_pieces(odd, VOCABULARY, 128, end_id=0)
    got = packing.pack(pieces, 128).toPandas()
    assert sorted(set(got.doc_id)) == list(range(1, 10))
    by_sequence = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, g in by_sequence:
        assert g.offset.tolist() == [0, *np.cumsum(g.length)[:-1]] and g.length.sum() <= 128
    whole = got[got.doc_id == 3].iloc[0]
    assert np.frombuffer(whole.ids, dtype="<u4").tolist() == encode("one two") + [0]
    assert got[got.doc_id == 1].length.tolist() == [1]


def test_token_files_round_trip(odd, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    files = token_files.write(odd, folder, VOCABULARY, 64, end_id=2)
    got = token_files.read(files, folder).toPandas().sort_values("doc_id")
    start = 0
    for row, source in zip(got.itertuples(), odd.orderBy("doc_id").collect()):
        ids = encode(source.text) + [2]
        assert (row.doc_id, row.start) == (source.doc_id, start)
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        start += len(ids)
    assert all(f.endswith(".arrow") for f in os.listdir(tmp_path / "tokens") if not f.startswith("."))


# ------------------------------------------------------------------ mixing
def test_mix_meets_targets_and_limits(rows):
    rng = np.random.default_rng(1)
    data = [(i, " ".join(["w"] * int(rng.integers(1, 60))), "en", "abcd"[min(3, i % 7)]) for i in range(700)]
    frame = rows(data)
    got = mixing.mix(frame, (3, 1, 2), share=1.5, most=2).toPandas()
    assert got.copies.max() <= 2 and len(got) == 700
    by = got.assign(taken=got.copies * got["size"]).groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (by["size"] == by.source_size).all() and (by.target <= 2 * by["size"] + 1e-6).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (abs(by.taken - by.target) <= 30).all()
    again = mixing.mix(frame.repartition(7), (3, 1, 2), share=1.5, most=2).toPandas()
    assert got.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


def test_mix_with_one_very_long_document(spark):
    sizes = [6000] + [40] * 100
    data = [(1000 * s + i, f"s{s}", size) for s in range(12) for i, size in enumerate(sizes)]
    aims = spark.createDataFrame([(f"s{s}", 10_000, 7500.0) for s in range(12)], "source string, source_size long, target double")
    got = mixing.copies(spark.createDataFrame(data, "doc_id long, source string, size long"), aims).toPandas()
    taken = (got.copies * got["size"]).groupby(got.source).sum()
    assert len(got) == len(data) and (abs(taken - 7500) <= 20).all()


def test_documents_are_drawn_by_their_inclusion_odds(spark):
    # Half of the words of 2,000 short and 2,000 long documents; the probabilities go by the root of the length.
    data = [(i, "s", 160 if i % 2 else 10) for i in range(4000)]
    words = sum(size for _, _, size in data)
    aims = spark.createDataFrame([("s", words, words / 2)], "source string, source_size long, target double")
    got = mixing.copies(spark.createDataFrame(data, "doc_id long, source string, size long"), aims).toPandas()
    pull = np.sqrt(got["size"] + 1)
    want = pull * (words / 2) / (pull * got["size"]).sum()
    for size in (10, 160):
        drawn = got["size"] == size
        assert abs(got.copies[drawn].mean() - want[drawn].mean()) < 0.03
    assert abs((got.copies * got["size"]).sum() - words / 2) <= 10


def test_mix_of_odd_rows(odd):
    got = mixing.mix(odd, (3, 1, 2), share=1.5, most=2).toPandas().set_index("doc_id")
    assert len(got) == 9 and got["size"][1] == 0 and got["size"][5] == 30_000


# ------------------------------------------------------------------ language
def test_held_out_language_accuracy(rows):
    # Sentences are made up from common words of each language.
    common = {"en": "the of and to in is that it was for on are with his they", "de": "der die und in den von zu das mit sich des auf für ist im",
              "fr": "le de un être et à il avoir ne je son que se qui dans", "es": "el de que y a en un ser se no haber por con su para"}
    rng = np.random.default_rng(2)
    data = [(i, " ".join(rng.choice(common[lang].split(), 12)), lang, "s") for i in range(200)
            for lang in [list(common)[i % 4]]]
    model = language_id.train(rows(data[:120]), tokens.tokenizer_file("piece_bpe_32k.model"))
    names, sure = model.predict([t for _, t, _, _ in data[120:]])
    assert np.mean([a == b[2] for a, b in zip(names, data[120:])]) > 0.95
    assert all(0 <= s <= 1 for s in sure)
    assert model.predict([None, "", "12 ...", "x" * 100_000])[0][:3] == ["und"] * 3
    assert model.predict(["½ ² ①", "Ⅳ_"])[0] == ["und", "und"]  # numbers of one character are no letters


def test_forward_sums_all_segmentations():
    pieces = language_id.pieces_of(tokens.tokenizer_file("piece_bpe_32k.model"))
    chance = np.random.default_rng(0).random((pieces.count, 2)) / 100
    place = {n: i for i, n in enumerate(pieces.names)}

    def total(word):
        if not word:
            return np.ones(2)
        out = np.zeros(2)
        for k in range(1, len(word) + 1):
            at = place.get(word[-k:], pieces.count - 1 if k == 1 else None)
            if at is not None:
                out = out + chance[at] * total(word[:-k])
        return out

    words = ["the", "katze", "ж", "日"]
    expected = np.log([total("▁" + w) for w in words])
    assert np.allclose(language_id.log_chances(words, pieces, chance), expected)


def test_no_labels_means_no_language(rows):
    model = language_id.train(rows([(1, "text", None, "a")]), tokens.tokenizer_file("piece_bpe_32k.model"))
    assert model.predict(["text"]) == (["und"], [0.0])


# ------------------------------------------------------------------ duplicates
def test_exact_duplicates_of_odd_rows(odd):
    got = exact_dedup.exact_duplicates(odd).toPandas().set_index("doc_id")
    assert got.keep_id.to_dict() == {1: 2, 2: 2, 3: 4, 4: 4, 5: 6, 6: 6, 7: 7, 8: 8, 9: 9}
    assert got.group_size[5] == 2 and got.kept.sum() == 6


def test_chunks_with_one_hash_are_told_apart(odd, monkeypatch):
    want = exact_dedup.exact_duplicates(odd).toPandas().sort_values("doc_id").keep_id.tolist()
    monkeypatch.setattr(exact_dedup, "_recipes", lambda rows: rows.selectExpr("id", "array(1L) as recipe"))
    monkeypatch.setattr(exact_dedup, "_chunks", lambda rows: rows.selectExpr(
        "id", "0 as place", "1L as hash", "coalesce(text, cast('' as binary)) as chunk"))
    assert exact_dedup.exact_duplicates(odd).toPandas().sort_values("doc_id").keep_id.tolist() == want


def test_chunks_follow_the_content():
    data = np.random.default_rng(0).integers(0, 256, 200_000, dtype=np.uint8).tobytes()
    ends, moved = exact_dedup.chunk_ends(data), exact_dedup.chunk_ends(b"begin" + data)
    assert ends[-1] == len(data) and len({e + 5 for e in ends} & set(moved)) > 0.9 * len(ends)


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_bit_sliced_links_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(0, 300, 3):  # near values
        values[i] = values[(i + 150) % 300] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
    sizes = np.array([1, 200, 2, 97])
    root = near_dedup.link_groups(values, sizes, radius)

    def top(i):
        return i if root[i] == i else top(root[i])

    label, start = np.arange(300), 0
    for size in sizes:
        for i in range(start, start + size):
            for j in range(i + 1, start + size):
                if int(values[i] ^ values[j]).bit_count() <= radius:
                    label[label == label[j]] = label[i]
        start += size
    assert all((top(i) == top(j)) == (label[i] == label[j]) for i in range(300) for j in range(0, 300, 7))


def test_split_groups_lose_no_link(spark):
    rng = np.random.default_rng(4)
    centre = int(rng.integers(0, 1 << 62))
    values = sorted({centre ^ sum(1 << int(b) for b in rng.choice(60, rng.integers(0, 6), replace=False)) for _ in range(400)})
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    links = near_dedup.link_fingerprints(nodes, 2, group_rows=20)
    got = dict(components.connected_components(links).collect())
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2 and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    assert [got.get(i, i) for i in range(len(values))] == label


def test_near_duplicates_of_odd_rows(odd):
    got = near_dedup.near_duplicates(odd, words=3, radius=2).toPandas().set_index("doc_id").component_id.to_dict()
    assert got == {1: 1, 2: 1, 9: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8}


def test_fingerprint_search_finds_all_pairs(spark):
    rng = np.random.default_rng(6)
    values = [int(v) for v in rng.integers(0, 1 << 62, 60)]
    values += [v ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 5), replace=False)) for v in values]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in fingerprints.within(frame, 3).collect()}
    assert got == {(a, b, (a ^ b).bit_count()) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}
    assert fingerprints.simhash(None) == fingerprints.simhash(b"") == 0


# ------------------------------------------------------------------ licences and pages
def test_license_notices(rows):
    # Plain lines are made up; the notices are usual ones.
    data = [(i, "\n".join(" ".join(random_words(100 * i + j, 12)) for j in range(8)), "en", "a") for i in range(60)]
    data += [(100, "some text\nReleased under the MIT License.", "en", "a"), (101, None, None, None), (102, "", "en", "a"),
             (103, "This work is licensed under the GNU General Public License, version 3.\nmore", "en", "a")]
    got = {(r.doc_id, r.line, r.family) for r in license_scan.notices(rows(data)).collect()}
    assert got == {(100, 1, "mit"), (103, 0, "gpl")}


def test_a_notice_of_every_family(rows):
    # Plain lines, names and years are made up; the notices are usual ones.
    stated = {"apache": "Copyright 2011 Jo Doe. Licensed under the Apache License, Version 2.0.",
              "bsd": "Use of this source code is governed by a BSD-style license.", "cc-by": "Licensed under CC BY 4.0.",
              "cc-by-nc": "Licensed under CC BY-NC 4.0.", "cc-by-sa": "Licensed under CC BY-SA 4.0.",
              "gpl": "This work is licensed under the GNU General Public License, version 3.",
              "mit": "Copyright 1998 Jo Doe. Released under the MIT License.",
              "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
              "public-domain": "This is free and unencumbered software released into the public domain.",
              "reserved": "Copyright 2019 Acme Inc. All rights reserved."}
    data = [(i, "\n".join(" ".join(random_words(100 * i + j, 12)) for j in range(8)), "en", "a") for i in range(60)]
    data += [(100 + i, f"some text\n\n{stated[family]}", "en", "a") for i, family in enumerate(sorted(stated))]
    data += [(200, "All rights reserved.", "en", "a"), (201, "Some rights reserved for all.", "en", "a"), (202, "all rights", "en", "a")]
    got = {(r.doc_id, r.line, r.family) for r in license_scan.notices(rows(data)).collect()}
    assert got == {(100 + i, 2, family) for i, family in enumerate(sorted(stated))} | {(200, 0, "reserved")}


def test_licences_with_the_same_wording(rows):
    # Plain lines are made up; the notices are usual ones. The last three name licences that are not among the families.
    stated = [("bsd", "Released under the BSD License."), ("isc", "Released under the ISC License."), ("mit", "Released under the MIT License."),
              ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
              ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
              ("gpl", "This work is licensed under the GNU General Public License, version 2."),
              ("cc-by-nd", "Licensed under CC BY-ND 4.0."), ("cc-by-nc", "Licensed under CC BY-NC 3.0."),
              ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
              (None, "Released under the Zlib License."), (None, "Licensed under CC BY-NC-ND 4.0."),
              (None, "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.")]
    data = [(i, "\n".join(" ".join(random_words(100 * i + j, 12)) for j in range(8)), "en", "a") for i in range(60)]
    data += [(100 + i, f"some text\n\n{text}", "en", "a") for i, (_, text) in enumerate(stated)]
    got = {r.doc_id: r.family for r in license_scan.notices(rows(data)).collect()}
    assert got == {100 + i: family for i, (family, _) in enumerate(stated) if family}


def test_wrapped_notices(rows):
    # Plain lines are made up; the notices are usual ones, wrapped as in source files.
    data = [(i, "\n".join(" ".join(random_words(100 * i + j, 12)) for j in range(8)), "en", "a") for i in range(60)]
    mit = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    amid = " ".join([*random_words(1, 200), "Released under the MIT License.", *random_words(2, 200)])
    data += [(100, f"# a tool\n#\n{mit}", "en", "a"), (101, f"/*\n * Copyright 2001 Jo Doe\n{bsd}\n */\nint x;", "en", "a"),
             (102, f"first\n{amid}", "en", "a"), (103, "Released under\n\nthe MIT License.", "en", "a")]
    got = {(r.doc_id, r.line, r.family, r.notice) for r in license_scan.notices(rows(data)).collect()}
    assert got >= {(100, 2, "mit", mit), (101, 2, "bsd", bsd), (102, 1, "mit", amid)} and len(got) == 3


def test_main_text():
    # A page made up for the test, with the furniture that surrounds an article.
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>
      line.<div class="ad">Buy now</div><p>It&#39;s.</p></article>
      <section id="comments"><p>A comment that is much longer than the article itself, and goes on and on and on.</p></section>
      <form><input name=q>Search</form><footer>&copy; Site</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold line.\nIt's."
    assert [html_text.main_text(p) for p in (None, "", "plain", "<p>cut <b", "<!-- open")] == ["", "", "plain", "cut", ""]


@pytest.mark.parametrize("names", ["content has-sidebar", "no-sidebar", "header-fixed", "sidebar", "nav"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_text_within_elements_named_like_furniture(names, element):
    # A page made up for the test.
    page = f"""<body><div class="site-header">Site</div><form><div class="{names}"><{element}><p>The text of the page.<p>It goes on.
      </{element}><div class="sidebar">Other</div></div></form><div id="comments"><p>Good.</div></body>"""
    assert html_text.main_text(page) == "The text of the page.\nIt goes on."


@pytest.mark.parametrize("between", [
    "<aside>Other</aside>", "<iframe src=x></iframe>", "<video src=x>No video</video>", "<svg><text>x</text></svg>",
    "<button>Buy</button>", "<form><input>Search</form>", "</section><section>", "<nav>Pages</nav>"])
def test_text_goes_on_after_what_stands_between(between):
    # A page made up for the test.
    blocks = [" ".join(random_words(i, 30)) for i in range(4)]
    page = "<body><nav>Home</nav><section>" + between.join(f"<p>{b}</p>" for b in blocks) + "</section><footer>End</footer>"
    assert html_text.main_text(page) == "\n".join(blocks)


def test_sidebar_with_many_items_that_are_never_closed():
    # A page made up for the test.
    page = f"<body><div class=sidebar><ul>{'<li>item' * 5000}</ul></div><article><p>The text.</article></body>"
    assert html_text.main_text(page) == "The text."


def test_text_around_an_inner_article():
    # A page made up for the test; the inner article is longer than what stands around it.
    inner = " ".join(random_words(1, 100))
    page = f"<main><article><p>Before it.<article><p>{inner}</article><p>After it.</article></main>"
    assert html_text.main_text(page) == f"Before it.\n{inner}\nAfter it."


@pytest.mark.parametrize("tag", ["<p data-x=it's>", "<p title='a > b' x=\"'\">", "<p a = \"<p>\" b>", "<p title=5\">"])
def test_quotes_open_values_only(tag):
    assert html_text.main_text(f"{tag}They don't.</p><p>\"Never\" > 1") == "They don't.\n\"Never\" > 1"


def test_the_curve_tells_menus_from_text():
    # A page made up for the test, whose markup names neither its menus nor its text.
    menu = "".join(f"<div><a href=x>{' '.join(random_words(i, 12))}</a></div>" for i in range(9))
    blocks = [" ".join(random_words(i, 30)) for i in range(4)]
    text = f"<h1><a href=x>A title</a></h1><p>{blocks[0]}<p>{blocks[1]}<p><a href=x>One line of links</a><p>{blocks[2]}<p>{blocks[3]}"
    assert html_text.main_text(f"<body>{menu}{text}{menu}</body>") == "\n".join(["A title", *blocks[:2], "One line of links", *blocks[2:]])


@pytest.mark.parametrize("part", ['<a "', '<a ="', "<a ='\"", "<", "<li>x", "<!--", "&", "<b></i>", "<nav>x", "<button><div></p>", "<script>"])
def test_broken_markup_takes_no_longer_than_other_text(part):
    begin = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 20  # a second or two; reading it anew at each tag would take hours


def test_page_texts_of_odd_rows(spark):
    # Repeated rows, a column that nobody asked for, and pages without text.
    pages = spark.createDataFrame([(1, "<p>One</p>", "x"), (1, "<p>One</p>", "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>Menu</nav>", None)],
                                  "page_id long, html string, text string")
    got = pages.select("page_id", html_text.extracted(pages.html).alias("found")).collect()
    assert sorted(map(tuple, got)) == [(1, "One"), (1, "One"), (2, ""), (3, ""), (4, "")]
    assert pages.where("false").select(html_text.extracted(pages.html)).count() == 0
