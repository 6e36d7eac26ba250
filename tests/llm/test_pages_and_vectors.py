"""Operators on pages, captures and vectors. All pages, URLs and vectors are made up."""

import datetime as dt
import time

import numpy as np
import pytest

from tillroll.llm.lattice_neighbours import similar_vectors
from tillroll.llm.main_text import extract_main_text, main_text
from tillroll.llm.revisits import resolve_revisits


def test_main_text_leaves_out_page_furniture(spark):
    story = "The harbour town opened its rebuilt market hall on Saturday, and several hundred people came to see it."
    page = f"""<html><head><title>t</title><style>p {{}}</style></head><body><nav><a href=/>Home</a> <a href=/n>News</a></nav>
      <article><p>{story}</p><p>Fish &amp; bread   were sold &#233;arly; <b>most</b> stalls were empty by noon, the mayor said.</p></article>
      <script>var x = "<p>no</p>";</script><footer><p>Copyright <a href=/i>Imprint</a></p></footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<p>&#xZZ;</"), (5, page)], "page_id long, html string")
    got = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert got[1] == got[5] == story + "\nFish & bread were sold éarly; most stalls were empty by noon, the mayor said."
    assert got[2] == got[3] == ""
    assert extract_main_text(rows.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, second=0: dt.datetime(2024, 1, day, 0, 0, second)
    tag = lambda value, *more: [("ETag", value), *more]
    rows = [
        ("a", "http://www.x.org/p/", at(1), "response", 200, tag('"1"', ("Content-Type", "text/html"), ("Date", "1")), "first"),
        ("b", "https://x.org/p#top", at(3), "response", 200, tag('"2"'), "second"),
        ("c", "https://x.org/p?utm_source=n", at(2), "revisit", 304, tag('W/"1"', ("Date", "2"), ("Server", "s")), None),
        ("d", "x.org/p", at(4), "revisit", 304, tag('"1"'), None),
        ("e", "x.org/p", at(3, 1), "revisit", 304, tag('"2"'), None),
        ("f", "x.org/p", at(5), "revisit", 304, None, None),
        ("g", "x.org/other", at(5), "revisit", 304, tag('"1"'), None),
        ("h", None, None, "revisit", 304, tag('"1"'), None),
    ]
    records = spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, kind string, status int, headers array<struct<name:string,value:string>>, body string")
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.original_id, r.outcome, r.body) for k, r in got.items()} == {
        "c": ("a", "resolved", "first"),
        "d": ("b", "changed", None),
        "e": ("b", "resolved", "second"),
        "f": ("b", "unverified", None),
        "g": (None, "no response", None),
        "h": (None, "no response", None),
    }
    # The type comes from the response, the date from the revisit, and the server field may not be updated.
    assert {tuple(h) for h in got["c"].headers} == {("Content-Type", "text/html"), ("ETag", 'W/"1"'), ("Date", "2")}
    assert resolve_revisits(records.limit(0)).count() == 0


def test_vector_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 32))
    vectors = np.vstack([base, base[:40] + rng.normal(size=(40, 32)) * 0.05, base[:5], base[:5] * 3]).astype(np.float32)
    labels = [i % 2 for i in range(60)] + [i % 2 for i in range(40)] + [0] * 5 + [None] * 5
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(200, None, 0), (201, [0.0] * 32, 0), (202, [float("nan")] * 32, 0), (203, [None] * 32, 0), (204, [], 0), (205, [1.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label long")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.array([[a is not None and a == b for b in labels] for a in labels])
    least = np.arange(len(rows))
    for _ in rows:
        least = np.array([min([least[i], *least[linked[i]]]) for i in range(len(rows))])
    links = linked.sum(axis=1) - linked.diagonal()
    assert sum(got[i][0] for i in range(len(rows))) >= 0.97 * links.sum() > 0
    assert all(got[i][0] <= links[i] for i in range(len(rows)))
    assert sum(got[i][1] == least[i] for i in range(len(rows))) >= 0.97 * len(rows)
    assert all(got[i] == (0, i) for i, *_ in odd)


def test_planted_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(2)
    base, other = rng.normal(size=(2, 1500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9801 * base + np.sqrt(1 - 0.9801**2) * other
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.vstack([base, near]))]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert got.filter("n_links = 1 and component_id = vec_id % 1500").count() >= 0.98 * len(rows)


STORY = "The council approved the new budget on Monday after a long debate about roads and schools, and members said that work on the bridge would begin soon. " * 2


@pytest.mark.parametrize(
    "start,title,after,end",
    [
        ("<article>", "Budget approved", "<p><a href=x>Read the full report</a></p>", "</article>"),
        ("<div>", "Budget approved", "</div><ul><li><a href=x>Another story</a><li><a href=y>One more</a></ul>", ""),
        ("<form action=x><div>", "Budget approved", "", "</div></form>"),
        ("<div class='content has-sidebar'>", "Budget approved", "<div class=sidebar><p>Subscribe to our letter today</p></div>", "</div>"),
        ("<div class=share-price-report>", "Budget approved", "", "</div>"),
        ("<article>", "<a href=/b>Budget approved by council</a>", "<section class=comments><p>" + STORY * 5 + "</p></section>", "</article>"),
    ],
)
def test_names_and_links_around_an_article_do_not_hide_it(start, title, after, end):
    page = f"<body><nav><a href=/>Home</a></nav>{start}<h1>{title}</h1><p>{STORY}</p><p>{STORY}</p>{after}{end}<footer>Imprint</footer></body>"
    headline = title.split(">")[1].split("<")[0] if ">" in title else title
    assert main_text(page) == "\n".join([headline, STORY.strip(), STORY.strip()])


@pytest.mark.parametrize("odd", ["if a<b then ", "<!x ", "<div></p>", '<b "x ', "<form>", "<!--"])
def test_long_odd_markup_is_read_in_one_pass(odd):
    start = time.perf_counter()
    main_text(odd * (1_000_000 // len(odd)))
    assert time.perf_counter() - start < 10
