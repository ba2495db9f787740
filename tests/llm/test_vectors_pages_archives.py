"""Vectors, web pages and archives, on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from docketlens.llm import embedding_dedup, fixity, html_text


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = np.repeat(centres, 5, axis=0) + rng.standard_normal((200, 16)) * 0.2
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, [1.0], 1), (305, [], 1)]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, size int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(200)] == (linked.sum(axis=1) - 1).tolist()
    roots = np.arange(200)
    for _ in range(200):
        roots = np.array([roots[row].min() for row in linked])
    assert [got[i].component_id for i in range(200)] == roots.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 306))


def _linked(spark, vectors, **sizes):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    return np.array([r.n_links for r in embedding_dedup.link_vectors(rows, **sizes).orderBy("vec_id").collect()])


def test_vectors_with_a_shared_direction_keep_their_links(spark):
    rng = np.random.default_rng(8)
    own = rng.standard_normal((8000, 32)) / 32**0.5
    own[4000:] = 0.78 * own[:4000] + 0.6258 * own[4000:]
    vectors = own + 2 * np.eye(32)[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert _linked(spark, vectors).tolist() == linked.tolist()


def test_runs_longer_than_a_window_are_compared_whole(spark):
    rng = np.random.default_rng(9)
    vectors = np.concatenate([rng.standard_normal((3000, 16)), rng.standard_normal(16) + rng.standard_normal((300, 16)) * 0.05])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = _linked(spark, vectors, cell=50, window=40)
    assert (got <= linked).all() and got.sum() >= 0.995 * linked.sum()
    assert _linked(spark, vectors, missed=0, window=100).tolist() == linked.tolist()


def test_a_window_adds_a_row_per_vector_not_per_link(spark):
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal(8) + rng.standard_normal((600, 8)) * 0.01
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, vector array<double>, copies long")
    coded = rows.mapInArrow(embedding_dedup._codes(2, 3), "vec_id long, size int, codes array<int>, vector array<double>, copies long")
    added = embedding_dedup._compared(coded, 3, 0.95, 50).groupBy("node").agg(F.count("*").alias("rows"), F.sum("others").alias("others")).collect()
    assert {r.others for r in added} == {599} and max(r.rows for r in added) < 40


def test_template_goes_and_content_stays(spark):
    page = "<div class=top>Daily {0}</div><div class=text>Welcome</div><div class=body><p>Story {0} &amp;\n more<p>End {0}</div><div class='comments'>Nice {0}</div>"
    rows = [(i, "http://a.example/x", page.format(i), "") for i in range(6)] + [(9, None, None, ""), (10, "http://b.example", "<article><h1>T</h1>x<br>y</article><nav>n</nav>", "")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert got[3] == "Daily 3\nStory 3 & more\nEnd 3" and got[9] == "" and got[10] == "T\nx y"


def test_only_the_constant_text_of_a_slot_goes(spark):
    page = "<div><h2>A rather long title of page {0}</h2><p>{1}</p></div>"
    rows = [(i, "http://a.example/x", page.format(i, "For subscribers only" if i % 2 else f"Story {i}")) for i in range(12)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == "A rather long title of page 4\nStory 4" and got[5] == "A rather long title of page 5"


def test_articles_beside_the_body_do_not_replace_it():
    body = "The body of this page stands in a plain element."
    assert html_text.main_text(f"<div><p>{body}</div><article>Teaser one</article><article>Teaser two</article>").startswith(body)
    assert html_text.main_text(f"<article><p>{body}</article><p>Share it<div class=comments><article>I like it</article></div><article class=comment>So do I</article>") == body
    assert html_text.main_text(f"<form><p>Log in<article class='post comments-open'><p>{body}</article></form>") == body


def test_ordinary_and_damaged_markup_keeps_its_text():
    text = html_text.main_text
    assert text("<p title=Don't>First<p>Second<p>It's here</p><p>last</p>") == "First\nSecond\nIt's here\nlast"
    assert text("<nav>Home</nav><div class='job-search'><p>We look for a clerk.</div><p>Call us.") == "We look for a clerk.\nCall us."
    assert text("<div class=search>Find</div><p>A longer story.") == "A longer story."
    assert text('<a href="x>one</a> two <b title="y">three</b>') in ("three", 'two three', 'one two three') and text("a < b") == "a < b"
    assert text("<p>Long comments follow.</p><div class=comments><p>" + "I disagree. " * 50 + "</div>") == "Long comments follow."


def test_deep_and_long_pages_take_time_in_proportion():
    from time import perf_counter
    deep = "<div>" * 100_000 + "the end" + "</div>" * 100_000
    table = "<table>" + "".join(f"<tr class=c{'abcdefg'[i % 7]}><td>{i}<td><p>x</table>"[:-8] for i in range(20_000)) + "</table>"
    torn = '<p class="a>' + "<p class='b'>word " * 20_000
    for source, piece in ((deep, "the end"), (table, "19999"), (torn, "word"), ("</p>" * 200_000 + "last", "last"), ("<a " * 50_000 + "x", "")):
        start = perf_counter()
        tree = html_text.page_tree(source)
        assert html_text._match(tree, html_text._shape(tree), "", {}) >= 1 and piece in html_text.main_text(source)
        assert perf_counter() - start < 20
    assert html_text.main_text("<div>" * 300 + "<nav>" + "<div>" * 300 + "menu" + "</div>" * 300 + "</nav>text") == "text"


def test_the_most_common_layout_makes_the_wrapper(spark):
    story = "<body class=post-{0}><div class=a>Buy our paper</div><div class=b><p>The long story {0}</div></body>"
    rows = [(0, "http://a.example/", ""), (1, "http://a.example/", "<p>Error</p>")] + [(i, "http://a.example/x", story.format(i)) for i in range(2, 12)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[5] == "The long story 5" and got[1] == "Error" and got[0] == ""


def test_audit_names_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "é" * (i % 900)) for i in range(12_000)] + [(12_000, None, None)], "page_id long, url string, html string")
    original = fixity.warc_records(pages)
    assert fixity.damaged_records(original, original).count() == 0
    replica = original.where("record_id <> 77").withColumn("record", F.when(F.col("record_id") == 6001, F.lit(b"x")).otherwise(F.col("record")))
    assert {(r.record_id, r.state) for r in fixity.damaged_records(original, replica).collect()} == {(77, "missing"), (6001, "changed")}
    shorter = original.withColumn("record", F.when(F.col("record_id") == 40, F.lit(b"cut")).otherwise(F.col("record")))
    assert [(r.record_id, r.state, r.replica_length) for r in fixity.damaged_records(original, shorter).collect()] == [(40, "changed", 3)]
    twice = original.union(original.where("record_id = 5"))
    assert [(r.record_id, r.state) for r in fixity.damaged_records(original, twice).collect()] == [(5, "extra")]
    assert {r.state for r in fixity.damaged_records(original.limit(0), original.limit(3)).collect()} == {"extra"}


def test_long_lists_are_matched_as_short_ones():
    for n in (20, 400):
        body = [f"<div class={'abc'[i % 3]}><p>x</p></div>" for i in range(n)]
        page, other = (html_text.page_tree("".join(parts)) for parts in (["<ul><li>x</ul>", *body], [*body, "<ul><li>x</ul>"]))
        pairs = {}
        assert html_text._match(page, html_text._shape(other), "", pairs) == 1 + 2 * n
        assert [pairs.get(id(kid)) for kid in page.kids] == [None, *(f"/{i}" for i in range(n))]
