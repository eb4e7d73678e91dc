"""Page, url, archive and vector operators on small rows, odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from slotwise.llm import nearest, page_text, similar_vectors, url_rules, warc
from slotwise.llm.url_rules import Rule

PAGES = "page_id long, url string, html string"


def test_longest_rule_decides(spark):
    rules = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr", "allow")]
    cases = {
        "http://a.EXAMPLE.net/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://x.org/french#top": ("x.org", "/french", "org/fr", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    rows = url_rules.judge_urls(df, rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def test_archive_reads_back_with_copies_as_revisits(spark):
    # The third page holds what looks like the start of a record.
    pages = [(1, "http://a/", "same é"), (2, None, "same é"), (3, "http://b/ c", "x\r\n\r\nWARC/1.1\r\n"), (4, "u", None), (5, "u", ""), (5, "u", "")]
    path = os.path.join(tempfile.mkdtemp(), "archive")
    warc.write_archive(spark.createDataFrame(pages, PAGES), path)
    rows = warc.read_archive(spark, path).collect()
    assert len(rows) == len(pages)
    for row in rows:
        payload = next(h or "" for p, _, h in pages if p == row.page_id).encode()
        assert (bytes(row.payload), row.payload_bytes) == (payload, len(payload))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows if r.refers_to) == [(2, "revisit", 1), (5, "revisit", 4), (5, "revisit", 4)]


def test_article_without_its_surroundings(spark):
    frame = (
        "<html><head><title>t</title><script>a('</p>')</script></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>"
        "<p>Always here</p>{}<footer>end</footer></body></html>"
    )
    article = "<article><h1>A &amp; B {0}</h1><p>one <b>t</b>wo<span class=ad>buy</span><p>la\n st<div id=comments>no</div></article>"
    pages = [(i, "http://host/", frame.format(article.format(i))) for i in range(6)]
    plain = [(10 + i, "http://plain/", frame.format(f"<div>text {i}</div>")) for i in range(6)]
    odd = [(20, None, None), (21, "http://host/", ""), (22, "http://x/", "a < b<br>c <!-- open"), (22, "http://x/", "a < b<br>c <!-- open")]
    rows = page_text.extract_text(spark.createDataFrame([*pages, *plain, *odd], PAGES)).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == 16
    assert all(found[i] == f"A & B {i}\none two\nla st" for i in range(6))
    assert all(found[10 + i] == f"text {i}" for i in range(6))  # the wording that all pages share is template
    assert (found[20], found[21], found[22]) == ("", "", "a < b\nc")


def _texts(spark, pages: list[tuple]) -> dict[int, str]:
    return {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, PAGES)).collect()}


def test_template_alone_finds_the_text(spark):
    # Neither elements nor names tell what is frame here, only the comparison of pages, from the second one on.
    html = "<body><div class=x1>Home Products Contact</div><div class=x2><p>First {0}<p>Second {0}</div><div class=x3>Imprint</div>"
    pages = [(10 * n + i, f"http://host{n}/{i}", html.format(i)) for n in (2, 3, 4, 5, 8) for i in range(n)]
    found = _texts(spark, pages)
    assert found == {page: f"First {page % 10}\nSecond {page % 10}" for page, _, _ in pages}
    # A single page has nothing to be compared with.
    assert _texts(spark, [(1, "http://host/", html.format(1))]) == {1: "Home Products Contact\nFirst 1\nSecond 1\nImprint"}


def test_names_never_drop_the_article(spark):
    pages = [
        "<body class='no-sidebar widget'><article class='post comments-open related'><h2 id=related-work>Related</h2><p>text</article>",
        "<body><div class='sidebar'><div><main><h2 id=comments>Related</h2><p>text</main></div></div><div class=sidebar>links</div>",
        "<body><div class='share-price'><h2>Related</h2><p>text</div><div class='big share'>links</div>",
        "<body><article><h2>Related</h2><p>text<div id=comments><article>me too</article></div></article>",
    ]
    found = _texts(spark, [(i, f"http://host{i}/", html) for i, html in enumerate(pages)])
    assert found == dict.fromkeys(range(4), "Related\ntext")


def test_template_survives_odd_pages_and_spares_copies(spark):
    notice = "<p>Read our house rules</p>"
    pages = [(i, "http://a/", f"<body>{notice}<div>text {i}</div>") for i in range(8)]
    pages += [(8, "http://a/", ""), (9, "http://a/", "<div>other"), (10, "http://a/", "<body><div>no notice</div>")]
    pages += [(20 + i, f"http://b/{i}", f"<link href='/{i}'><body>{notice}<div>one text</div>") for i in range(7)]
    found = _texts(spark, pages)
    assert [found[i] for i in range(11)] == [*(f"text {i}" for i in range(8)), "", "other", "no notice"]
    assert {found[20 + i] for i in range(7)} == {"Read our house rules\none text"}


def test_articles_with_text_of_their_own_are_kept(spark):
    page = "<article class=teaser>{1}</article><article class=post><h1>Head</h1>text {0}</article><article class=promo>Buy our nice book</article>"
    pages = [(i, "http://a/", page.format(i, f"more {i}")) for i in range(6)]
    pages += [(10 + i, "http://b/", page.format(i, "See you next time")) for i in range(6)]
    found = _texts(spark, [*pages, (20, "http://c/", page.format(0, "more"))])
    assert all(found[i] == f"more {i}\nHead\ntext {i}" and found[10 + i] == f"Head\ntext {i}" for i in range(6))
    assert found[20] == "more\nHead\ntext 0\nBuy our nice book"


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    near = [c + rng.standard_normal(16) * 0.25 for c in centres for _ in range(25)]
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    return [*rows, (300, rows[7][1]), (301, rows[7][1]), *[(400 + i, v) for i, v in enumerate(odd)]]


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_NUMBERS", 1_600)
    monkeypatch.setattr(similar_vectors, "STRIP", 64)
    rows = _vectors()
    usable = [(i, np.array(v)) for i, v in rows if v and len(v) == 16 and v[0] and np.isfinite(v[0])]
    ids, x = np.array([i for i, _ in usable]), np.array([v / np.linalg.norm(v) for _, v in usable])
    linked = x @ x.T >= 0.9
    links = dict(zip(ids.tolist(), (linked.sum(1) - 1).tolist())) | {405: 1, 406: 1}
    label = ids.copy()
    for _ in ids:
        label = np.where(linked, label, 10**6).min(1)
    groups = dict(zip(ids.tolist(), label.tolist())) | {405: 405, 406: 405}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = similar_vectors.similar_vectors(df).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_links, row.component_id) == (links.get(row.vec_id, 0), groups.get(row.vec_id, row.vec_id))
        assert row.kept == (row.vec_id == row.component_id)
    assert similar_vectors.similar_vectors(df.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", 1)
    rows = _vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(df, F.col("vec_id") % 20 == 0, 5).collect()
    usable = {i: np.array(v) for i, v in rows if v and v[0] and np.isfinite(v[0])}
    hits = 0
    for query in (asked := [i for i in usable if i % 20 == 0]):
        near = sorted((np.sqrt(((v - usable[query]) ** 2).sum()), i) for i, v in usable.items() if i != query and len(v) == len(usable[query]))
        found = [(r.score, r.vec_id) for r in sorted(got, key=lambda r: r.rank) if r.query_id == query]
        assert len(found) == 5
        hits += len({i for _, i in near[:5]} & {i for _, i in found})
    assert hits >= 0.9 * 5 * len(asked)
    assert nearest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0
