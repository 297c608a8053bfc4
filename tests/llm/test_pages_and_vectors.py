"""Page extraction and neighbour search over small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from loyaltylens.llm.neighbours import nearest_neighbours
from loyaltylens.llm.pages import align, extract_pages, main_text, outline, parse


def page(n: int) -> str:
    return (
        f"<html><head><title>t{n}</title></head><body><nav><a>Home</a></nav><header>Site</header><div class='ad big'>Buy {n}</div>"
        f"<article><header><h1>Title&nbsp;{n} &amp; co</h1></header><p>First <b>bold{n}<br> line<p>Second\n {n}"
        f"<script>var x='</p>{n}';</script><div>Follow us everywhere</div><form>Name</form></article>"
        f"<section id=comments><p>Nice {n}</p></section><aside>Side</aside><footer>End</footer></body></html>"
    )


def test_template_and_marked_parts_go_and_content_stays(spark):
    rows = [(n, f"https://one.example/{n}", page(n)) for n in range(20)]
    rows += [(50, "https://one.example/e", None), (51, None, ""), (52, "x", "plain &lt; text"), (53, "https://two.example/", page(3))]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    content = "Title {0} & co\nFirst bold{0} line\nSecond {0}"
    assert all(got[n].text == content.format(n) for n in range(20))
    assert got[50].text == got[51].text == "" and got[52].text == "plain < text" and got[52].n_chars == 12
    assert got[53].text == content.format(3) + "\nFollow us everywhere"  # one page doesn't show what is template
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("html", [
    "<body class='single-post no-sidebar'>{}</body>",
    "<body><div class='entry-header'><h1>The heading</h1></div><p>{}</p></body>",
    "<body><article>Read also</article><div><h1>The heading</h1>{}</div></body>",
    "<form id=page><h1>The heading</h1><p>{}</p></form>",
    "<nav><a>Home</a><h1>The heading</h1><p>{}</p>",
    "<div>" * 5000 + "{}",
    "<font>" * 5000 + "{}" + "</font>" * 5000,
    "<div>" * 300 + "<script>no text</script><p>{}</p>",
])
def test_unusual_pages_keep_their_text(html):
    text = "What the page is about, in a sentence or two that is longer than all that stands around it."
    found = main_text(parse(html.format(text)), set())
    assert text in found and ("heading" in found) == ("heading" in html) and "no text" not in found


def test_marked_parts_are_no_text():
    parts = ["<div class='site-footer'>x</div>", "<div class='big ad'>x</div>", "<section id=comments><article>x</article></section>", "<header><h1>x</h1></header>"]
    assert main_text(parse("".join(parts) + "<p>" + "text " * 20), set()) == ("text " * 20).strip()


def test_constant_parts_without_marks_are_learned(spark):
    constant = "<div><ul><li>Home</li><li>News</li></ul><p>We use your data.</p><p>Accept all of it.</p></div>"
    rows = [(n, f"https://one.example/{n}", f"{constant}<div><h2>Heading {n}</h2><p>First {n}</p><p>Second {n}</p></div><div>All rights</div>") for n in range(30)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Heading {n}\nFirst {n}\nSecond {n}" for n in range(30)}


def test_alignment_finds_the_largest_common_tree():
    a, b = (outline(parse(h)) for h in ("<div><h1>x</h1><ul><li>1</ul><p>y</p></div>", "<div><ul><li>1</ul><h2>z</h2><p>w</p></div>"))
    size, pairs = align(a, b)
    assert size == 5 and [p[0][0] for p in pairs][:2] == ["", "div"]


def test_neighbours_reach_the_recall_and_keep_ties_in_order(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((3000, 16)).astype(np.float32) * draw.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:160] = vectors[100]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>").repartition(4)
    found: dict[int, list] = {}
    for r in nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wide, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 3000, 20))
    for q, own in found.items():
        scores = wide @ wide[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        hits += len(set(best) & {i for i, _ in own})
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and len(own) == 20
        np.testing.assert_allclose([s for _, s in own], [scores[i] for i, _ in own], rtol=1e-12)
    assert hits >= 0.9 * 20 * len(found)
    few = nearest_neighbours(rows.where("vec_id < 5"), rows.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0
