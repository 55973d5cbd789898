"""Page and licence operators. All pages and texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfprice.llm import article, language, licences

FRAMED = """<html><head><title>T</title><style>p{}</style></head><body><div class="site-header"><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies to make this site work for you.</div><div id="content"><h1>Title</h1>
<p>First  paragraph&nbsp;with <b>enough</b> text<br>to matter.</p><div class="advert">Buy now! The best offer of this year.</div>
<p>Second &eacute; &lt;part&gt; that goes on.<p>End.</div><div class="sidebar"><p>Popular posts of the week, all in one place.</p></div>
<section id="comments"><p>Great article, I liked it so very much!</p></section><form>Mail <input></form><div>Copyright</div></body></html>"""


@pytest.mark.parametrize(("html", "text"), [
    (FRAMED, "Title\nFirst paragraph with enough text to matter.\nSecond é <part> that goes on.\nEnd."),
    ("<main><header><h1>T</h1></header><p>a<ul><li>x<li>y</ul><div class='comments'><p>c</div><p>z</main><footer>f", "T\na\nx\ny\nz"),
    ("<body><div><section><p>The first and longer part of the article.</section><div class=ad>Buy!</div><section><p>The second part.</section></div><nav>menu</nav><div>Imprint</div>",
     "The first and longer part of the article.\nThe second part."),
    ("<body><div><p>The first part, which is a long one.</div><div class=ad>Buy!</div><div><p>The second part is as long</div>",
     "The first part, which is a long one.\nThe second part is as long"),
    ("<main><h1>News</h1><article><p>Short teaser.</article><article><p>The story that this page is about.</article></main>", "The story that this page is about."),
    ("<div><p>The story of this page, in a plain element.</div><nav>menu</nav><article><p>A teaser.</article>", "The story of this page, in a plain element."),
    ("<body><div>Home Shop About</div><ul><li><a>News</a></ul><h1>Title</h1><p>The first paragraph of an article on a plain page.<p>Another one, which goes on for some time, as paragraphs of articles do."
     "<div>Kept</div><p>The last words of the article<div>All rights reserved 2020</div>",
     "Title\nThe first paragraph of an article on a plain page.\nAnother one, which goes on for some time, as paragraphs of articles do.\nKept\nThe last words of the article"),
    ("<div>Short</div><div>Every block of this page has a box of its own.</div><div>End</div>", "Short\nEvery block of this page has a box of its own.\nEnd"),
    ("<nav>only a menu</nav>", ""), ("plain &amp; short", "plain & short"), ("", ""),
])
def test_main_text(html, text):
    assert article.main_text(html) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "", ""), (3, "http://a.b.de/x", "<html lang=de><p>und der die das</p>"), (3, None, "<p>the")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in article.extract_articles(pages).collect())
    assert got == [(1, "", 0), (2, "", 0), (3, "the", 3), (3, "und der die das", 15)]
    docs = spark.createDataFrame([(i, "the cat and the dog of the house", "en") for i in range(9)] + [(i, "der Hund und die Katze im Haus", "de") for i in range(9, 18)] + [(20, None, None)], "doc_id long, text string, lang string")
    names, likelihood = language.learn_languages(docs)
    found = {(r.page_id, r.declared): r.language for r in language.identify_languages(pages, names, likelihood).collect()}
    assert names == ["de", "en"] and found[3, "de"] == "de" and found[3, None] == "en" and len(found) == 4
    assert language.identify_languages(pages, [], likelihood[:0]).count() == 4
    assert language.identify_languages(pages.limit(0), names, likelihood).count() == 0


def test_host_prior_decides_without_text(spark):
    pages = [(i, "http://www.site.example/", "<p>der Hund und die Katze im Haus</p>") for i in range(30)] + [(99, "http://www.site.example/empty", "")]
    docs = spark.createDataFrame([(1, "the cat and the dog of the house", "en"), (2, "der Hund und die Katze im Haus", "de")], "doc_id long, text string, lang string")
    rows = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), *language.learn_languages(docs))
    assert rows.where("page_id = 99").first().language == "de"


def test_languages_match_a_plain_computation(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog of the house", "en"), (2, "der Hund und die Katze im Haus", "de")], "doc_id long, text string, lang string")
    names, likelihood = language.learn_languages(docs)
    texts = ["the cat", "der Hund und die Katze", "", "das Haus of the dog"]
    hosts = ["a.one.de", "b.one.de", "a.one.de", "a.two.de", "x.org", "", "a.one.de", "a.one.de"]
    pages = [(i, host, texts[i % 4]) for i, host in enumerate(hosts)]
    pages.append(pages[0])  # a repeated row is a page of its own

    def shares(logs):
        powers = np.exp(logs - logs.max())
        return powers / powers.sum()

    seen = [language.TEXT_WEIGHT * likelihood[:, next(language.gram_counts(pa.array([text], pa.large_string())))].sum(axis=1) for *_, text in pages]
    want = []
    for at, (page_id, host, _) in enumerate(pages):
        rest = [(other, shares(s)) for i, ((_, other, _), s) in enumerate(zip(pages, seen)) if i != at]
        prior = (sum(o for _, o in rest) + 0.5) / (len(rest) + 1)
        for parts in (1, 2, 9):
            near = [o for other, o in rest if other.split(".")[-parts:] == host.split(".")[-parts:]]
            prior = (sum(near) + language.PRIOR_PAGES * prior) / (len(near) + language.PRIOR_PAGES)
        final = shares(seen[at] + np.log(prior))
        want.append((page_id, names[int(final.argmax())], pytest.approx(final.max())))
    table = spark.createDataFrame([(i, f"http://{host}/", text) for i, host, text in pages], "page_id long, url string, html string")
    got = language.identify_languages(table, names, likelihood).collect()
    assert sorted((r.page_id, r.language, r.probability) for r in got) == sorted(want, key=lambda row: row[0])


def test_page_languages_match_declarations(spark, sf001):
    names, likelihood = language.learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = language.identify_languages(spark.read.parquet(f"{sf001}/pages.parquet"), names, likelihood).collect()
    assert sum(r.text_language == r.declared for r in rows) >= 0.95 * len(rows)


def test_licence_notices(spark):
    texts = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text"), (2, "released under the mit  license"),
        (3, "x " * 50 + "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the conditions are met: y"),
        (4, "the license of the driver was permitted"), (5, None), (6, ""), (7, "All rights reserved. " * 2),
    ]
    rows = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.licence, r.first_word) for r in rows] == [
        (1, "Apache-2.0", 2), (2, "MIT", 0), (3, "BSD", 50), (7, "all-rights-reserved", 0), (7, "all-rights-reserved", 3),
    ]
    assert rows[0].notice == "Licensed under the Apache License, Version 2.0" and rows[2].coverage > 0.9


def test_related_licences_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0-or-later": gnu.format("General Public License", "2"), "LGPL-2.1-or-later": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", "3"), "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal", "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC-BY-NC-SA-3.0": "Licensed under CC BY-NC-SA 3.0",
    }
    rows = licences.find_licences(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == list(texts)
