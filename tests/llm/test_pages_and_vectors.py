"""URL filters, main texts and near-duplicate vectors. All pages, URLs and vectors are made up for the tests."""

import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelake.llm import caps, extraction, jobs, urls


def test_url_rules(spark):
    cases = [
        ("https://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("http://badexample.com/de/1", "badexample.com", "/de/1", None, None),
        ("http://x.example.com/de/1#top", "x.example.com", "/de/1", "example.com/de/", "block"),
        ("http://x.org/fr/a", "x.org", "/fr/a", "org/fr/", "allow"),
        ("http://x.net", "x.net", "", None, None),
        ("no scheme/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases * 2)], "page_id long, url string, host string")
    found = sorted(urls.judge_urls(pages, jobs.BLOCKED, jobs.ALLOWED).select("page_id", "host", "path", "rule", "verdict").collect())
    assert len(found) == 2 * len(cases)
    for r in found:
        _, host, path, rule, verdict = cases[r.page_id % len(cases)]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), jobs.BLOCKED, jobs.ALLOWED).count() == 0


def test_models_tell_held_out_urls_apart(spark):
    rng = np.random.default_rng(2)
    word = lambda letters: "".join(rng.choice(list(letters), 8))
    rows = [(word("abcde") + "/" + word("abcde"), True) for _ in range(300)] + [(word("defgh") + "/" + word("fgh"), False) for _ in range(300)]
    made = spark.createDataFrame([(t, a if k % 3 else None, a) for k, (t, a) in enumerate(rows)], "text string, accepted boolean, truth boolean")
    found = urls.model_verdicts(made.select("text", "accepted")).join(made.where("accepted IS NULL"), "text").collect()
    assert np.mean([r.allowed == r.truth for r in found]) > 0.97


def test_models_see_the_query_of_a_url(spark):
    rng = np.random.default_rng(6)
    word = lambda letters: "".join(rng.choice(list(letters), 16))
    good, bad = "abcde", "fghij"
    made = [(f"http://example.net/en/?{word(good)}", None) for _ in range(200)] + [(f"http://example.net/de/?{word(bad)}", None) for _ in range(200)]
    made += [(f"http://x.test/p?{word(letters)}", verdict) for letters, verdict in ((good, "allow"), (bad, "block")) for _ in range(50)]
    found = urls.judge_urls(spark.createDataFrame(made, "url string, want string"), jobs.BLOCKED, jobs.ALLOWED)
    assert np.mean([r.verdict == r.want for r in found.where("want IS NOT NULL").collect()]) > 0.97


PAGE = """<html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">About us</a></ul></nav><div class="ad">Buy now.</div>
<article><h1>A  heading</h1><p><b>First &amp; foremost,<br>a paragraph&nbsp;of text.<p>Yes.</p>
<div class="share social"><a href="#">Share</a></div><p>The last paragraph has a few more words in it.</p></article>
<section id="comments"><p>I disagree with all of this, and here is why in many words.</p></section>
<footer>&copy; 2024</footer></body></html>"""


def test_main_text(spark):
    want = "A heading\n\nFirst & foremost, a paragraph of text.\n\nYes.\n\nThe last paragraph has a few more words in it."
    rows = [(PAGE, want), (PAGE[:PAGE.index("</article>")] + "<di", want), (None, ""), ("", ""), ("<", ""), ("</p></div>", ""),
            (f"<article><p>{'long words here ' * 50_000}</p></article>", ("long words here " * 50_000).strip())]
    made = spark.createDataFrame(rows, "html string, want string")
    for r in made.select("want", extraction.main_text(F.col("html")).alias("text")).collect():
        assert r.text == r.want
    assert made.limit(0).select(extraction.main_text(F.col("html"))).count() == 0


LONG = "A paragraph of some length, as articles have them, with a few more words in it. " * 4
NAV = '<a href="/">Home</a> <a href="/b">About us</a>'


@pytest.mark.parametrize(("html", "want"), [
    (f"<body><p>{LONG}</p></body>", [LONG]),
    (f"<h1>Title</h1><div>{LONG}</div>", ["Title", LONG]),
    (f"<body><nav>{NAV}</nav><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><footer>&copy; 2024</footer></body>", ["Title", LONG, LONG]),
    (f"<article><p>{LONG}</p><p>I <3 you", [LONG, "I <3 you"]),
    (f"<article><p>{LONG}</p><p>a < b and b > c</p></article>", [LONG, "a < b and b > c"]),
    (f"<article><p>{LONG}</p><p>x <b and more", [LONG, "x <b and more"]),
    (f'<article><p>{LONG}</p><p class="share-price">{LONG}</p><p>{LONG}</p></article>', [LONG] * 3),
    (f'<table><tr><td>{NAV}</td><td><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></td></tr></table>', ["Title", LONG, LONG]),
])
def test_main_texts_of_plain_and_broken_pages(html, want):
    assert extraction.main_texts([html], extraction.trained())[0].split("\n\n") == [w.strip() for w in want]


@pytest.mark.parametrize("part", ["<a ", "<div x='", '<div x="">', "</b></i></u></div>", "<!--", "<p", "<", "<script>", "<a x='>", "<td><li>", "&lt", "<div x=''  y"])
def test_broken_markup_takes_linear_time(part):
    for html in (part * (1_000_000 // len(part)), "<div>" * 50_000 + part * (700_000 // len(part)) + ">"):
        began = time.time()
        extraction.Page(html)
        assert time.time() - began < 30


def seen(html):
    return " ".join("".join("".join(parts) for _, parts, _ in extraction.Page(html).runs).split())


def test_text_deep_inside_unseen_elements_stays_out():
    for tag in ("template", "noscript", "svg"):
        assert seen(f"<body><{tag}><div><div><div><div><p>hidden</p></div></div></div></div></{tag}><p>shown</p></body>") == "shown"


def test_a_head_without_an_end_tag_ends_where_the_body_starts():
    head = "<html><head><title>T</title><meta charset=utf-8><style>p{}</style>\n"
    for body in ("<body>shown", "<body><p>shown", "<body><article>shown</article>", "<p>shown", "<b>shown</b>", "shown"):
        assert seen(head + body) == "shown"


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(64)
    vectors = [*rng.standard_normal((200, 64)), *(centre + 0.15 * rng.standard_normal((120, 64))), *([centre] * 7)]
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63]
    rows += [(1000 + k, v, "x") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    unit = np.array(vectors, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    low = np.arange(len(unit))
    for _ in range(20):
        low = np.array([low[n].min() for n in near])
    want = defaultdict(lambda: (0, None), {k: (int(n.sum()) - 1, int(t)) for k, (n, t) in enumerate(zip(near, low))})
    for block in (1024, 16):
        found = caps.near_vectors(table, block=block).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.n_links, r.component_id) == (want[r.vec_id] if r.vec_id < 1000 else (0, r.vec_id))
    assert caps.near_vectors(table.limit(0)).count() == 0


def test_different_vectors_may_share_an_id(spark):
    rows = [(7, [1.0, 0.0, 0.0]), (7, [0.0, 1.0, 0.0]), (3, [1.0, 0.01, 0.0]), (9, [0.0, 1.0, 0.01]), (8, [0.0, 1.0, 0.02]), (None, [0.0, 0.0, 1.0])]
    found = caps.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(7, 1, 3), (3, 1, 3), (7, 2, 7), (9, 2, 7), (8, 2, 7), (None, 0, None)]))


@pytest.mark.parametrize("dims", [64, 384])
@pytest.mark.parametrize("table_size", [50_000, 1_000_000, 100_000_000])
def test_near_vectors_share_filters_in_tables_of_any_size(dims, table_size):
    one, other = pairs_at(0.95, 1000, dims)
    count = int(np.ceil(np.sqrt(table_size * caps.PASSED / caps.MEMBERS)))
    found = [caps.passed_filters(side, count, caps.PASSED) for side in (one, other)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*found)]) > 0.995


@pytest.mark.parametrize("dims", [1, 2, 3, 4, 8])
def test_near_vectors_of_few_dimensions_share_filters(dims):
    one, other = pairs_at(0.95, 1000, dims)
    count = caps.half_count(dims, 866, caps.PASSED, 0.95)
    found = [caps.passed_filters(side, count, caps.PASSED) for side in (one, other)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*found)]) > 0.99


def pairs_at(cosine, pairs, dims):
    """Random unit vectors, and for each another one at ``cosine``; with one dimension, the same one."""
    one, other = np.random.default_rng(9).standard_normal((2, pairs, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    if dims == 1:
        return one, one
    other -= (one * other).sum(axis=1, keepdims=True) * one
    return one, cosine * one + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
