"""Page, address and vector operators on rows made up for the tests."""

import numpy as np
import pytest

from matchguard.llm import host_reputation, html_text, vector_search

PAGE = """<!DOCTYPE html><html><head><title>Site | News</title><style>p{}</style></head><body class="with-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home, start, and more</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies. Please agree, or leave.</p></div>
<div id="content"><article><h1>A  headline</h1><p>First paragraph, with <b>bold</b> text &amp; more.<br>Next line.
<p>Second one: 3 &lt; 4, said &quot;they&quot;.</p><script>var x="</p>";</script><ul><li>Point one<li>Point two</ul><p>Short</p>
<div class="ad"><p>Buy this, now. It is good, really, very good.</p></div></article>
<section class="comments"><p>Reader: I agree, and so on. Really.</p></section></div>
<form><p>Subscribe, please.</p></form><footer>&copy; Site, 2020.</footer></body></html>"""


def test_main_text_is_the_article():
    assert html_text.main_text(PAGE) == "\n\n".join([
        "A headline", "First paragraph, with bold text & more. Next line.", 'Second one: 3 < 4, said "they".',
        "Point one", "Point two", "Short"])


def test_main_text_without_an_article_element():
    page = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert html_text.main_text(page) == html_text.main_text(PAGE)


PROSE = "A long sentence, with marks, about things. " * 14


@pytest.mark.parametrize("opened, closed", [
    ('<div class="layout with-sidebar"><article>', "</article><aside><p>Other, things.</p></aside></div>"),
    ("<form><nav><ul><li>Home</ul></nav><div>", "</div><footer>Site, 2020.</footer></form>"),
    ('<article><div class="text no-ads">', '<div class="ad"><p>Buy, now.</p></div></div></article>'),
    ('<app-root class="has-navbar"><article>', "</article></app-root>")])
def test_wrappers_with_furniture_names_keep_the_article(opened, closed):
    page = f"<body>{opened}<p>{PROSE}</p><p>{PROSE}</p>{closed}</body>"
    assert html_text.main_text(page) == "\n\n".join([PROSE.strip()] * 2)


@pytest.mark.parametrize("page", [
    "<div><h1>Title</h1><p>{0}</p><p>Ends.</p></div>",
    "<div><h1>Title</h1><div>{0}</div><p>Ends.</p></div>",
    "<h1>Title</h1><div><p>{0}</p><p>Ends.</p></div>",
    "<div><div><h1>Title</h1></div><ul><li>Home</ul><div><p>{0}</p><p>Ends.</p></div></div>"])
def test_one_long_paragraph_is_not_the_whole_article(page):
    assert html_text.main_text(page.format(PROSE)) == f"Title\n\n{PROSE.strip()}\n\nEnds."


def test_a_lead_outside_the_body_is_kept():
    page = f"<h1>Title</h1><p>The lead.</p><div><p>{PROSE}</p><p>{PROSE}</p></div>"
    assert html_text.main_text(page) == "\n\n".join(["Title", "The lead.", PROSE.strip(), PROSE.strip()])


@pytest.mark.parametrize("part, text", [
    ('<h2 id="related-work">Related work</h2>', "Related work"),
    ('<section id="social-effects"><h2>Social effects</h2><p>They are few.</p></section>', "Social effects\n\nThey are few."),
    ('<section id="share-buttons-top"><h2>Share</h2><p>Mail</p><p>Print</p></section>', None),
    ('<div id="comments"><p>Reader: I agree, really.</p></div>', None),
    ("<p>So <math><mi>x</mi> = <mn>2</mn></math> holds.</p>", "So x = 2 holds."),
    ('<p>Kept. <span class="ad"><span>Buy</span> this now</span></p>', "Kept."),
    ('<p>See <span id="form-of-life">the form</span>.</p>', "See the form.")])
def test_parts_of_an_article_are_judged_by_more_than_a_word_in_their_id(part, text):
    page = f"<body><article><p>{PROSE}</p>{part}<p>{PROSE}</p></article></body>"
    assert html_text.main_text(page) == "\n\n".join(filter(None, [PROSE.strip(), text, PROSE.strip()]))


def test_long_comments_do_not_replace_a_short_article():
    page = f'<article><p>A short post, really.</p></article><div class="comments"><p>{PROSE}</p></div>'
    assert html_text.main_text(page) == "A short post, really."


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain, text", "plain, text"), ("a < b <", "a < b <"), ("<p>open, tag <a href='x", "open, tag"),
    ("<script>never closed <p>x", ""), ("<!-- open <p>x", ""), ("</p></div>end", "end")])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", PAGE), (2, "u", PAGE), (3, "u", "<p>x</p>" * 30_000)],
                                  "page_id bigint, url string, html string")
    got = sorted((r.page_id, r.n_chars, len(r.text)) for r in html_text.extract_main_text(pages).collect())
    assert got[0] == (1, 0, 0) and got[1] == got[2] and got[3] == (3, 89_998, 89_998)


def test_rules_and_hosts(spark):
    rows = [(1, "http://A.Example.COM/de/x?y", None), (2, "https://example.net/en/", None), (3, "https://b.net/x", None),
            (4, "https://b.net", None), (5, None, None), (6, "no address", None), (7, "http://x.org/fr/#a", None),
            (8, "http://myexample.com/de/", None), (9, "http://example.com?/de/", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, good boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages).collect()}
    assert got == {
        1: ("a.example.com", "/de/x", "example.com/de/", "block"), 2: ("example.net", "/en/", "example.net/en/", "allow"),
        3: ("b.net", "/x", "net/", "block"), 4: ("b.net", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("x.org", "/fr/", "org/fr/", "allow"),
        8: ("myexample.com", "/de/", None, "allow"), 9: ("example.com", "", None, "allow")}
    assert host_reputation.judge_urls(pages.limit(0)).count() == 0


def test_reputation_blocks_bad_hosts_and_shrinks_rare_ones(spark):
    rows = [(f"h{i}.site{i % 9}.com", j % 10 != 0) for i in range(40) for j in range(20)]
    rows += [("spam.bad.com", j == 0) for j in range(30)] + [("new.site1.com", False), ("unseen.bad.com", None)]
    got = {r.host: r for r in host_reputation.host_reputations(
        spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert got["spam.bad.com"].upper < 0.5 < got["new.site1.com"].reputation < got["h1.site1.com"].reputation
    assert got["unseen.bad.com"].reputation < got["new.site1.com"].reputation + 0.2 and got["unseen.bad.com"].outcomes == 0


def test_page_outcomes_follow_quoted_documents(spark):
    docs = spark.createDataFrame([(1, "short\na long line of a good text"), (2, "bad text, bad text, bad"), (3, None)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id bigint, quality int")
    pages = spark.createDataFrame([(7, "x\n\na long  line of a good text"), (8, "bad text, bad text, bad"), (9, "other")],
                                  "page_id bigint, text string")
    got = {r.outcome_id: r.good for r in host_reputation.page_outcomes(pages, docs, labels).collect()}
    assert got == {7: True, 8: False}


def test_nearest_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + 0.4 * rng.normal(size=8)).tolist() for i in range(900)]
    vectors[10] = vectors[20] = vectors[30] = [2 * x for x in vectors[0]]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] + [1.0] * 6, [1.0, 2.0], []]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>").repartition(4)
    got = {}
    for r in vector_search.nearest_neighbours(frame, frame.where("vec_id % 30 = 0 or vec_id > 899")).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q in range(0, 900, 30):
        scores = unit @ unit[q]
        scores[q] = -9
        best = np.lexsort((np.arange(900), -scores.round(12)))[:5].tolist()
        found += len({v for v, _ in got[q].values()} & set(best))
        assert all(abs(s - scores[v]) < 1e-12 for v, s in got[q].values())
    assert set(got) == set(range(0, 900, 30)) and found >= 0.9 * 150
    assert [got[0][rank][0] for rank in (1, 2, 3)] == [10, 20, 30]


def test_isolated_vectors_get_all_neighbours(spark):
    """One query in a tight cluster sets the visits to one leaf; other leaves hold very few vectors."""
    rng = np.random.default_rng(5)
    tight, isolated = np.repeat(np.eye(24)[:12], 40, axis=0), rng.normal(size=(100, 24))
    vectors = np.concatenate([tight, isolated]).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    found = vector_search.nearest_neighbours(frame, frame, calibration=1).groupBy("query_id").count().collect()
    assert len(found) == len(vectors) and {r["count"] for r in found} == {5}


def test_few_or_no_vectors(spark):
    three = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "vec_id bigint, embedding array<double>")
    assert vector_search.nearest_neighbours(three, three).count() == 6
    assert vector_search.nearest_neighbours(three.limit(0), three.limit(0)).count() == 0
