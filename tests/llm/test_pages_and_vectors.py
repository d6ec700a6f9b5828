"""Page text, archives, mixing and vector search on small made-up rows."""

from __future__ import annotations

import gzip
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segmentflow.llm import mixing, page_text, top_products, warc
from segmentflow.sources.shared import stored

MARKED = (
    "<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/>Menu</a></nav><article><h1>A &amp; {0}</h1>"
    "<p><b>One {0}<br>\n two<p>Three<form>Name</form><div class='share x'>Share</div></article><section id=comments><p>Nice</section>"
)
PLAIN = (
    "<body><div class=top>Same on every page, at some length, again and again</div><div id='entry-{0}'><h2>Title {0}</h2><p>Text {0} is long enough to "
    "count as what this page is about</p><p>And more {0}</p></div><div class=more><a href=/>Link {0}</a></div></body>"
)


def test_page_text(spark):
    rows = [(i, "http://a.org/x", MARKED.format(i)) for i in range(3)]
    rows += [(i, "http://b.org/x", PLAIN.format(i)) for i in range(10, 17)]
    rows += [(20, "http://a.org/y", None), (21, None, ""), (22, None, "just text"), (0, "http://a.org/x", MARKED.format(0))]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    found = page_text.extract_text(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[1] == "A & 1\nOne 1 two\nThree"
    assert texts[12] == "Title 12\nText 12 is long enough to count as what this page is about\nAnd more 12"
    assert (texts[20], texts[21], texts[22]) == ("", "", "just text")
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_layouts_of_one_host(spark):
    """Pages keep their text beside others that mark an article, or that hold most of the host's text elsewhere."""
    other = "<body><div class=story><p>Story {0} stands in another element</p></div></body>"
    rows = [(i, "http://c.org/x", PLAIN.format(i)) for i in range(30)]
    rows += [(40, "http://c.org/y", MARKED.format(40)), (41, "http://c.org/z", other.format(41)), (42, "http://c.org/z", other.format(42))]
    rows += [(50, None, "<article>Marked</article>"), (51, None, "<p>Not marked")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[12] == "Title 12\nText 12 is long enough to count as what this page is about\nAnd more 12"
    assert texts[40] == "A & 40\nOne 40 two\nThree" and texts[41] == "Story 41 stands in another element"
    assert (texts[50], texts[51]) == ("Marked", "Not marked")


@pytest.mark.parametrize(
    "start", ["<svg-icon></svg-icon>", "<select-box>", "<template-card/>", "<svg class='a>b' />", "<svg/>", "<svg><path/>x</svg>"]
)
def test_elements_without_text_end(start):
    assert [text for _, text, _ in page_text.text_blocks(f"{start}<p>text</p><svg>y</svg>")] == ["text"]


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='site no-sidebar'><article><p>Story</p></article></div>", "Story"),
    ("<div class='has-fixed-header'><article><p>Story</p></article></div>", "Story"),
    ("<body><form id=page><nav>Menu</nav><article><p>Story</p></article></form>", "Story"),
    ("<body><form><p>A page within a form, as some servers write it</p></form><p>End</p>", "A page within a form, as some servers write it\nEnd"),
    ("<body><p>A page with a form to search it</p><form><p>Search</p></form>", "A page with a form to search it"),
    ("<article><div><p>Story</p><div class='ad'><div>Buy now</div></div></div></article>", "Story"),
    ("<article><div>Story</div><nav><div>Menu</div></nav></article>", "Story"),
    ("<article><p>Story</p><section class='comments-list'><article><p>Nice</p></article></section></article>", "Story"),
    ("<article><p title='it's'>Story</p><p>It isn't over</p></article>", "Story\nIt isn't over"),
    ("<article><p title='a > b' data-x=\"c>d\">Story</p></article>", "Story"),
])
def test_article_of_one_page(page, text):
    paths = {"/".join(label for label, _ in path) for path, *_ in page_text.page_blocks(page)}
    assert page_text.article_text(page, paths, paths) == text


def test_articles_without_their_mark(spark, data_root):
    """Wrappers find the same text on pages of the test tables when the article isn't marked."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    marked = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    bare = pages.withColumn("html", F.regexp_replace("html", "</?article>", ""))
    found = {r.page_id: r.text for r in page_text.extract_text(bare).collect()}
    same = sum(found[page] == text for page, text in marked.items())
    assert same >= 0.99 * len(marked)


def test_wrapper_expression():
    wrapper = page_text.Wrapper()
    for page in ("<ul><li>a<li>b</ul><p>x", "<ul><li>c</ul><h2>new</h2><p>x"):
        wrapper.align(list(page_text.text_blocks(page)))
    assert wrapper.expression() == '<ul>((<li>(#))+) <h2>(")? <p>(")'


def test_archives_of_a_content_that_half_the_pages_share(spark, tmp_path):
    """A new archive begins once one is full, and every page is found again with the page that holds its content."""
    chance = random.Random(3)
    texts = ["shared" if i % 2 else chance.randbytes(2000).hex() for i in range(600)]
    pages = spark.createDataFrame([(i, "http://a.b/", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(2), str(tmp_path / "a"), archive_bytes=100_000)
    sizes = [f.stat().st_size for f in (tmp_path / "a").rglob("part-*")]
    assert len(sizes) > 6 and max(sizes) <= 100_000
    found = {(int(r.page), r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert found == {(i, "1" if i % 2 and i > 1 else None, len(t)) for i, t in enumerate(texts)}


def test_archives(spark, tmp_path):
    noise = "".join(map(chr, np.random.default_rng(1).integers(33, 1000, 300)))
    rows = [(3, "u", "same"), (1, "u\n", "same"), (2, None, None), (None, "v", "same"), (4, "w", ""), (5, "x", noise), (5, "x", noise)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int")
    warc.write_archives(pages, str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    kinds = {(r.page, r.record_type, r.refers_to) for r in found}
    assert len(found) == 7 and kinds == {
        ("3", "revisit", "1"), ("1", "response", None), (None, "revisit", "1"), ("2", "response", None),
        ("4", "revisit", "2"), ("5", "response", None),
    }
    assert {bytes(r.payload).decode() for r in found if r.page == "5"} == {noise}


def test_large_and_damaged_records():
    record = warc.page_record(1, "u", "ab" * (9 << 20), None, False)
    assert record[-1] == 0 and [h["warc-type"] for h, _ in warc.records(io.BytesIO(record))] == ["response", "metadata"]
    small = warc.page_record(1, "u", "text", None, False)
    with pytest.raises(ValueError, match="ends within"):
        list(warc.records(io.BytesIO(small[:-9])))
    changed = gzip.compress(gzip.decompress(small).replace(b"text\r\n", b"tent\r\n"))
    with pytest.raises(ValueError, match="changed"):
        list(warc.records(io.BytesIO(changed)))


def test_mixture(spark):
    rows = [(i, "big", "a b c") for i in range(3000)] + [(5000 + i, "small", "a b c") for i in range(300)] + [(9000, None, None)]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, weight string")
    used = mixing.mix_sources(documents, max_repeats=3.0).select("row.*", "pass", "place")
    counts = {r.source: (r.n, r.docs) for r in used.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert counts["big"] == (3000, 3000) and counts["small"][1] == 300 and counts[None][1] == 1
    assert 300 < counts["small"][0] <= 900 and counts[None][0] == 3
    even = mixing.find_exponent(spark.createDataFrame([(0.9,), (0.1,)], "share double"), 1.0, math.log(2) - 1e-9)
    assert even < 0.01
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mixed_corpus_is_in_order(spark):
    rows = [(i, "big" if i % 4 else "small", "a b c") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    places = {r.doc_id: r.place for r in mixing.mix_sources(documents).where("row.source = 'big'").select("row.doc_id", "place").collect()}
    written = stored(corpus_pipeline.source_mixture(spark, documents, ""), "mixed")
    files = sorted(written.inputFiles())
    found = [places[r.doc_id] for f in files for r in spark.read.parquet(f).collect() if r.source == "big"]
    assert len(found) == 300 and found == sorted(found)


def test_tokens_keep_the_order_of_training(spark):
    """The place of token rows restores the order of the mixed corpus, however Spark reads its files."""
    texts = [(i, f"text {i} " * (1 + 400 * (i % 50 == 0))) for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id")
    tokens = corpus_pipeline.token_ids(spark, stored(documents, "mixed"), "").collect()
    assert [r.doc_id for r in sorted(tokens, key=lambda r: r.place)] == list(range(300))


def test_top_products(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(300, 8)) * random.lognormal(size=(300, 1))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(400, None, 0), (420, [1.0, None], 0), (440, [float("nan")] * 8, 0), (None, [1.0] * 8, 0), (460, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = top_products.top_products(table, F.col("vec_id") % 20 == 0, 5)
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v, _ in rows[:300]} | {460: np.zeros(8, int)}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        expected += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert top_products.top_products(table.limit(0), F.lit(True)).count() == 0


def test_queries_are_not_broadcast(spark, capsys):
    """Each group of buckets has a copy of them all, together more than Spark's driver could hold."""
    table = spark.range(300).selectExpr("id vec_id", "array(id, 1L << id % 20, 1) embedding")
    found = top_products.top_products(table, F.col("vec_id") % 20 == 0)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.count() == 150
