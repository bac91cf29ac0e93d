"""Source mixing, quality rules, license notices and page texts on made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from carelens.llm import rules
from carelens.llm.licenses import scan_licenses
from carelens.llm.mixing import mix_sources, mixed_documents
from carelens.llm.pages import main_text, page_blocks
from carelens.llm.rules import apply_rules


def test_sources_meet_their_targets(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice(["b", "a", "é", None, "c"]), " ".join(["w"] * pick.choice([0, 1, 30, 400])), i) for i in range(300)]
    rows += [(900, "tiny", "one two", 1), (901, "none", None, 1), (902, "none", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(4)
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    sizes, taken = collections.Counter(), collections.Counter()
    for i, source, text, _ in rows:
        assert got[i].size == len((text or "").split()) and 0 <= got[i].taken <= 2 * got[i].size
        sizes[source] += got[i].size
        taken[source] += got[i].taken
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, budget = {}, set(order), 1.5 * sum(sizes.values())
    while True:
        level = (budget - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        target |= {s: 2 * sizes[s] for s in over}
        free -= over
    target |= {s: weight[s] * level for s in free}
    for i, source, _, _ in rows:
        assert got[i].target == pytest.approx(target[source]) and got[i].source_size == sizes[source]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()} == {i: r.taken for i, r in got.items()}
    mixed = mixed_documents(docs).collect()
    assert all(len(r.text.split()) == r.words for r in mixed) and sum(r.words for r in mixed) == sum(taken.values())
    assert mix_sources(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_taken_as_due(spark):
    rows = [(None, "a", f"{i} " * 100, 0) for i in range(40)] + [(i, "b", "w " * 9, 0) for i in range(3)] + [(None, "a", "0 " * 100, 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    due = sum(r.taken for r in mix_sources(docs).collect())
    for parts in (3, 7):
        mixed = mixed_documents(docs.repartition(parts)).collect()
        assert sum(r.words for r in mixed) == sum(len(r.text.split()) for r in mixed) == due


def test_rules_match_a_plain_count(spark):
    pick = random.Random(6)
    vocabulary = ["the", "of", "a", "é#", "$x|", "word"]
    rows = [(900, None, None), (901, "", "en"), (902, "\n \n", "en"), (903, "a\na\n a\n\nA", "en"), (904, "a a a a a a", None)]
    for i in range(80):
        rows.append((i, "".join(pick.choice(vocabulary) + pick.choice([" ", "  ", "\n", "\t"]) for _ in range(pick.randint(0, 60))), pick.choice(["en", "de", None])))
    got = {r.doc_id: r for r in apply_rules(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n_words int").repartition(3)).collect()}
    for i, text, _ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        twice = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_phrases_and_notices(spark):
    rows = [
        (1, "All rights reserved. ALL  RIGHTS\nreserved; all rights are reserved"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
        (5, "released under the MIT license"), (6, "licensed, under the new Apache license, version 2.0"), (7, "general public"), (1, "General Public License"),
    ]
    got = {(r.doc_id, r.n_words): tuple(r)[2:7] for r in scan_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, label string")).collect()}
    assert got[1, 10] == (2, 0, 3, "reserved", "reserved") and got[1, 3] == (1, 0, 0, "gpl", "gpl")
    assert got[2, 7] == (1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0")
    assert got[3, 0] == got[4, 0] == got[7, 2] == (0, None, None, "", "")
    assert got[5, 5][4] == "mit" and got[6, 9][4] == "apache-2.0"


def test_main_text_of_pages(spark):
    page = "<html><head><title>t</title></head><body><div class='top'>Our site</div>{}<footer>end</footer></body></html>"
    article = "<article><h1>A &amp; B</h1><p>one <b>t</b>wo\n three<p>four<br>five<aside>x</aside><form>y</form><div class='user-comments'>z</div></article>"
    rows = [(i, "http://a.example.org/x", page.format(f"<div class='text'><p>story {i}</p></div>")) for i in range(8)]
    rows += [(100, "http://b.example.org", page.format(article)), (101, None, None), (102, "x", ""), (103, None, "<p>open &lt;text"), (100, "http://b.example.org", page.format(article))]
    got = [(r.page_id, r.text) for r in main_text(spark.createDataFrame([(*r, "c") for r in rows], "page_id long, url string, html string, host string").repartition(3)).collect()]
    want = [(i, f"story {i}") for i in range(8)] + [(100, "A & B one two three four five")] * 2 + [(101, ""), (102, ""), (103, "open <text")]
    assert sorted(got) == want


def texts_of(spark, pages):
    """Main texts of made-up pages of one host, in the order given."""
    rows = [(i, "http://a.example.org/x", html) for i, html in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    return [r.text for r in sorted(found)]


def test_copies_of_a_page_are_not_layout(spark):
    page = "<body><div class='top'>Our site</div><div class='text'><p>story {}</p></div></body>"
    assert texts_of(spark, [page.format(0)] * 6) == ["Our site story 0"] * 6
    assert texts_of(spark, [page.format(max(0, i - 300)) for i in range(320)]) == [f"story {max(0, i - 300)}" for i in range(320)]


def test_wrappers_of_the_content_are_no_asides():
    def text(html):
        return " ".join(line for _, _, line in page_blocks(html))

    assert text("<html class='menu'><body class='no-sidebar popup'><p>story</p><div class='sidebar'>x</div>") == "story"
    assert text("<div class='content has-sidebar'><p>story</p><div class='left-sidebar'>x</div></div>") == "story"
    assert text("<div class='sidebar-layout'><form><main class='search'><p>story</p><form>x</form></main></form></div><form>y</form>") == "story"
    assert text("<html><head><title>t</title><meta name='a'><body><p>story</p></body></html>") == "story"
    assert text("<head><title>t</title><script>x</script><p>one</p> two") == text("<head><title>t</title>\none <p>two") == "one two"


def test_articles_are_judged_by_the_style_tree(spark):
    page = "<body><div class='top'>Our site</div><div class='text'>story {0}</div><article class='card'><p>teaser {0}</p><p>Read on</p></article></body>"
    assert texts_of(spark, [page.format(i) for i in range(12)]) == [f"story {i} teaser {i}" for i in range(12)]
    # Two contents in turn: layout elsewhere, but not in an article.
    page = "<body><div class='text'>story {0}</div><div class='side'>news {1}</div><main>news {1}</main></body>"
    assert texts_of(spark, [page.format(i, i % 2) for i in range(30)]) == [f"story {i} news {i % 2}" for i in range(30)]
    alone = "<body><div>the whole long story</div><article>teaser</article></body>"
    assert texts_of(spark, [alone]) == ["the whole long story teaser"]


def plain_verdicts(rows):
    """Verdicts by Jensen-Shannon distance in plain Python, for texts that pass the base rules."""
    classes = [str.isupper, str.isdecimal, str.isspace, lambda c: c in ".,;:!?", lambda c: not (c.isalnum() or c.isspace() or c in ".,;:!?")]
    tokens = lambda text: re.findall(r"[^\W_]+", text.lower())
    counts = collections.defaultdict(collections.Counter)
    for _, text, lang in rows:
        counts[lang].update(tokens(text))
    common = {k: [w for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:16]] for k, c in counts.items() if k}

    def shares(text, lang):
        by_class = [sum(map(f, text)) for f in classes]
        found = collections.Counter(tokens(text))
        by_word = [found[w] for w in common.get(lang, ())]
        out = by_class + [len(text) - sum(by_class)], by_word + [sum(found.values()) - sum(by_word)]
        return [[x / max(1, sum(part)) for x in part] for part in out]

    mean = lambda parts: [sum(x) / len(parts) for x in zip(*parts)]
    reference = {k: [mean([shares(t, k)[i] for _, t, lang in rows if lang == k]) for i in (0, 1)] for k in common}
    reference[None] = [mean([shares(t, None)[0] for _, t, _ in rows]), None]
    out = {}
    for i, text, lang in rows:
        n, near = len(text.split()), True
        for mine, other, limit, room in zip(shares(text, lang), reference[lang], (rules.MAX_CHARACTER_DISTANCE, rules.MAX_WORD_DISTANCE), (rules.CHARACTER_ROOM, rules.WORD_ROOM)):
            if other:
                part = lambda p, q: p * math.log2(2 * p / (p + q)) if p else 0
                near &= sum(part(p, q) + part(q, p) for p, q in zip(mine, other)) / 2 <= limit**2 + room / n
        out[i] = near
    return out


def test_each_language_is_judged_by_its_own_words(spark):
    pick = random.Random(3)

    def text(common, letters, n=300, end=" "):
        return "".join((pick.choice(common) if pick.random() < 0.6 else "".join(pick.choices(letters, k=6))) + pick.choice([" ", ", ", "\n", end]) for _ in range(n))

    rows = []
    for k in range(40):  # forty invented languages
        words = [f"{x}{'abcdefghij'[k % 10]}{'klmn'[k // 10]}" for x in "pqrstuvwxyzéö"]
        rows += [(10 * k + i, text(words, "abcdefgh"), f"l{k}") for i in range(6)]
        rows += [(10 * k + 6, text(["zzz"], "abcdefgh"), f"l{k}"), (10 * k + 7, text(words, "abcdefgh", 300, " #%&$#### "), f"l{k}")]
    rows += [(900, text([f"{x}a" for x in "pqrstuvwxyzéö"], "abcdefgh"), None), (901, text(["#", "$"], "#+=~^"), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in apply_rules(table).collect()}
    assert got == plain_verdicts(rows)
    assert all(got[i] == (i % 10 < 6) for i in range(400) if i % 10 < 8) and (got[900], got[901]) == (True, False)
    assert apply_rules(table.limit(0)).count() == 0


def test_readers_comments_are_not_the_story(spark):
    # Made-up blog pages: each comment is an article of its own.
    page = """<body><article class="post comments-open"><h1>Title {0}</h1><p class="search">Story {0}</p><p>End {0}.</p></article>
    <div id="comments"><article class="comment-body"><p>Reader {0} says hi</p></article></div>
    <section class="related-posts"><article><p>Other story {0}</p></article></section></body>"""
    assert texts_of(spark, [page.format(7)]) == ["Title 7 Story 7 End 7."]
    assert texts_of(spark, [page.format(i) for i in range(30)]) == [f"Title {i} Story {i} End {i}." for i in range(30)]


def test_menus_without_telling_names_are_layout(spark):
    menu = "<ul class='x'>{}</ul>"
    links = lambda i: "".join(f"<li><a href='/{i}{k}'>page {i * k}</a></li>" for k in range(1, 6))
    page = "<body>{}<div class='text'>{}</div></body>"
    story = lambda i: "".join(f"<p>line {i} {k}</p>" for k in range(i % 4 + 1)) + f"<p><a href='/'>source {i}</a></p>"
    got = texts_of(spark, [page.format(menu.format(links(i)), story(i)) for i in range(1, 30)])
    assert got == [" ".join([*(f"line {i} {k}" for k in range(i % 4 + 1)), f"source {i}"]) for i in range(1, 30)]


def test_usual_license_texts_have_their_labels(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        gpl.format("", 3): "gpl,gpl-3.0", gpl.format("", 2): "gpl,gpl-2.0", gpl.format("Lesser ", "2.1"): "gpl,lgpl-2.1", gpl.format("Affero ", 3): "agpl-3.0,gpl",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.': "mit",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "mpl-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc-4.0",
        "licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "the terms of the software are provided as is, in the license, of the work, with or without the public": "",
    }
    rows = [(i, f"{'word ' * i * 5000}{text} and more") for i, text in enumerate(texts)]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(texts.values()))
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
