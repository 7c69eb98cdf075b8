"""Corpus operators against brute force and exact round trips on small invented rows."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (html_text, language_model, mixing, nearest, neardup, pieces, sharding,
                         tables, topk, toxicity, warc)

DOCS = "doc_id long, text string, source string"


def _texts():
    """Invented texts: random words, exact and near copies, NULL, empty, blank and long."""
    rnd = np.random.default_rng(4)
    made = [" ".join(f"w{i}" for i in rnd.integers(0, 400, int(n))) for n in rnd.integers(1, 90, 60)]
    for text in made[:20]:
        words = text.split()
        words[len(words) // 2] = "Changed"
        made.append(" ".join(words))
    return [*made, made[3], made[3].upper(), None, None, "", " \t\n", "one", "w1 " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "a"][i % 4]) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).cache()


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").lower().split()
        sets[i] = set(zip(*(words[k:] for k in range(3)))) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: r for r in neardup.near_duplicates(docs, width=3).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_different_texts_of_one_id_are_kept(spark):
    """Invented texts: id 2 has a copy of the first text and one of its own, stored twice."""
    first, own = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, first), (2, first), (2, own), (2, own), (None, own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, first), (2, own), (None, own)])


def test_shards_are_even_and_gapless(docs):
    placed = sharding.shard(sharding.with_key(docs), 4, tolerance=0.01).collect()
    assert len(placed) == len(_texts())
    slots = {}
    for row in placed:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_reaches_targets_and_repeats(docs):
    sized = docs.filter("doc_id < 80").withColumn("size", mixing.word_count("text"))
    first, again = (sorted(mixing.mix(sized, (3, 1), block_rows=7).select(
        "doc_id", "source", "size", "source_size", "target", "copies").collect()) for _ in range(2))
    assert first == again and len(first) == 80 and max(r["copies"] for r in first) <= 2
    taken = Counter()
    for r in first:
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 90 for r in first)
    assert sum({r["source"]: r["target"] for r in first}.values()) == pytest.approx(
        1.5 * sum(r["size"] for r in first))


def test_vector_searches_equal_brute_force(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, [int(x) for x in rnd.integers(-9, 9, 8)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = data.filter("vec_id % 50 = 0")
    exact = topk.top_scores(data, asked, 5, block_rows=64, query_rows=3)
    got = {}
    for r in exact.collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    x = dict(rows)
    for q, found in got.items():
        want = sorted(((-int(np.dot(x[q], v)), i) for i, v in x.items() if i != q))[:5]
        assert sorted(found) == [(k + 1, i, -s) for k, (s, i) in enumerate(want)]
    odd = spark.createDataFrame([(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)],
                                "vec_id long, embedding array<double>")
    floats = data.select("vec_id", F.col("vector").cast("array<double>").alias("embedding"))
    near = nearest.nearest(floats.union(odd), floats.filter("vec_id % 50 = 0"), 5).collect()
    assert {(r.query_id, r["rank"], r.score) for r in near} == {
        (q, k, float(s)) for q, found in got.items() for k, _, s in found}


def test_archives_round_trip(spark, tmp_path):
    pages = [("urn:a", "http://x/ y", b"\r\n\r\nWARC/1.1\r\n" * 50, None), ("urn:b", None, b"", None),
             ("urn:c", "http://z", b"\r\n\r\nWARC/1.1\r\n" * 50, "urn:a")]
    rows = spark.createDataFrame([(a, b, bytearray(c), d) for a, b, c, d in pages],
                                 "record_id string, uri string, payload binary, refers_to string")
    warc.write_archives(rows, f"{tmp_path}/out", "2026-01-01T00:00:00Z", segment_bytes=100)
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/out").collect()}
    for name, _, payload, refers_to in pages:
        assert (got[name].payload_bytes, got[name].payload_digest, got[name].refers_to) == (
            len(payload), warc.digest(payload), refers_to)
    assert bytes(got["urn:a"].payload) == pages[0][2]


def test_repeated_pages_are_captures_of_their_own(spark):
    """Pages invented for this test: long and short ones, some stored twice."""
    long, short = "".join(f"<p>{i}</p>" for i in range(30_000)), "<p>short</p>"
    rows = [(1, "a", long), (1, "a", long), (2, "b", short), (2, "b", short), (3, "c", short), (4, None, None)]
    got = warc.archive_and_read(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in got.collect()) == [
        (1, len(long), "response", 0), (1, len(long), "response", 0), (2, 12, "revisit", 3),
        (2, 12, "revisit", 3), (3, 12, "response", 0), (4, 0, "response", 0)]


def test_repeated_queries_ask_once(spark):
    rnd = np.random.default_rng(5)
    data = spark.createDataFrame([(i, rnd.integers(-9, 9, 8).tolist()) for i in range(60)],
                                 "vec_id long, vector array<long>")
    asked = data.filter("vec_id < 3")
    for search, rows, queries in ((topk.top_scores, data, asked),
                                  (lambda d, q, k: nearest.nearest(d, q, k, vector="vector"), data, asked)):
        once = sorted(map(tuple, search(rows, queries, 5).collect()))
        assert sorted(map(tuple, search(rows, queries.union(queries), 5).collect())) == once
        assert len({r[:3:2] for r in once}) == 15


def test_search_keeps_copies_of_the_queries_off_the_driver(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(200)], "vec_id long, vector array<long>")
    found = topk.top_scores(rows, rows.filter("vec_id % 2 = 0"), 3, block_rows=10, query_rows=10)
    assert found.count() == 300
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_pieces_restore_every_text(docs):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"],
                                                     "piece_bpe_32k.model"))
    encoded = pieces.encode(docs, vocabulary, n=3)
    back = encoded.select("doc_id", pieces.decode(F.col("pieces"), vocabulary).alias("text"))
    assert {r.doc_id: r.text for r in back.collect()} == {
        i: t or "" for i, t in enumerate(_texts())}


def test_language_model_is_normalised_and_base_is_exact(docs):
    model, counts = language_model.train(docs.select("text"))
    assert model.next_class.sum((0, 2)) == pytest.approx(1.0)
    seen = Counter(w for t in _texts() for w in language_model.words(t))
    total = sum(seen.values()) + len(seen) + 1
    for row in language_model.score(docs, model, counts).collect():
        words = language_model.words(row.text)
        assert row.n_tokens == row.n_known == len(words)
        assert row.base_score == pytest.approx(sum(np.log10((seen[w] + 1) / total) for w in words))


def test_less_frequent_words_depend_on_their_context(spark):
    """Invented texts: words of one ending and count follow either "left" or "right"."""
    rnd = np.random.default_rng(3)
    filler = [f"f{i}" for i in range(language_model.SINGLE)] * 30
    rows = [(" ".join(rnd.permutation(filler)),)]
    rows += [(f"{side} {side}{i}zz",) for side in ("left", "right") for i in range(9)] * 20
    model, counts = language_model.train(spark.createDataFrame(rows, "text string"))
    asked = spark.createDataFrame([(a, b, f"{a} {b}3zz") for a in ("left", "right")
                                   for b in ("left", "right")], "a string, b string, text string")
    got = {(r.a, r.b): r.score for r in language_model.score(asked, model, counts).collect()}
    assert got["left", "left"] > got["left", "right"] + 0.3
    assert got["right", "right"] > got["right", "left"] + 0.3
    at = np.arange(language_model.SINGLE, len(model.vocabulary.position))
    kinds = model.vocabulary.classes[at]
    for context in range(0, language_model.CLASSES + 1, 60):
        odds = 10 ** model.odds(at, kinds, [np.full(len(at), context)] * 3)
        shares = odds * model.vocabulary.counts[at] * 10 ** model.known[kinds]
        plain = model.next_class[:, context, kinds].sum(0) * model.vocabulary.counts[at]
        assert shares.sum() == pytest.approx((plain * 10 ** model.known[kinds]).sum(), rel=1e-4)


def test_toxicity_learns_marked_words(spark):
    """Invented texts: every third holds a made-up insult."""
    rnd = np.random.default_rng(6)
    rows = [(i, " ".join([f"w{k}" for k in rnd.integers(0, 50, 20)] + ["blargh"] * (i % 3 == 0)))
            for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    labels = data.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = toxicity.score(data, toxicity.train(data, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in found)
    assert toxicity.maximal_segments([(0, 2.0), (1, 3.0), (90, 1.0)], 0.5) == [
        (0, 1, 5.0), (90, 90, 1.0)]


def test_main_text_of_an_invented_page(spark):
    page = ("<nav><a>home</a></nav><article><h1>A &amp; B</h1><p>some  <b>bold</b>\ntext that goes on"
            "</article><footer>legal</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages, html_text.train(pages)).collect()}
    assert got == {1: "A & B\nsome bold text that goes on", 2: "", 3: ""}


def _invented_page(i, inside=True):
    """A page invented for this test; its article may hold a header and reader comments."""
    words = [f"w{(i * 7 + k * k) % 97}" for k in range(40)]
    extra = ("<header><p>filed under things</p></header>", "<section class='comments'><p>reader "
             f"{i} says {words[3]}</p><p>me too {words[5]}</p></section>") if inside else ("", "")
    body = "".join(f"<p>{' '.join(words[k:k + 12])}</p>" for k in (0, 9, 20))
    return (f"<html><body><nav><li>home</li></nav><article>{extra[0]}<h1>title {i}</h1>{body}{extra[1]}"
            "</article><footer>legal</footer></body></html>",
            "\n".join([f"title {i}", *(" ".join(words[k:k + 12]) for k in (0, 9, 20))]))


def test_headers_and_comments_inside_an_article_are_left_out(spark):
    taught = spark.createDataFrame([(_invented_page(i, i % 2 == 0)[0],) for i in range(60)], "html string")
    labeller = html_text.train(taught)
    new = [_invented_page(i) for i in range(100, 140)]
    pages = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(new)], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages, labeller).collect()}
    assert got == {i: text for i, (_, text) in enumerate(new)}


def test_a_page_of_many_blocks_is_read_alone():
    lengths = [50_000, 3, 0, 9_000, 9_000, *[5] * 70]
    groups = list(html_text._groups(lengths, 64))
    assert sorted(i for g in groups for i in g) == [i for i, n in enumerate(lengths) if n]
    assert [0] in groups and [3] in groups
    assert all(len(g) == 1 or max(lengths[i] for i in g) * len(g) <= html_text.MOST_CELLS for g in groups)


def _page_text(page):
    return " ".join(b.text for b in html_text.blocks_of(page))


def test_elements_that_are_not_shown_end_where_they_close():
    """Invented pages with closed, self-closed and unclosed elements."""
    for tag in ("<svg/>", "<math/>", "<object data=x>", "<select>", "<template>", "<svg-icon>",
                '<script src="a.js"/>', "<iframe allowfullscreen />"):
        assert _page_text(f"<p>one{tag} two<p>three<select><option>no</select>") == "one two three"
    assert _page_text("<p>a<script src=/js/>no</script><svg><text>no</text></svg>b<style>no") == "ab"
    assert _page_text("<p>sum <math><mi>x</mi><mo>+</mo><mn>1</mn></math> and "
                      "<object><param name=a>shown</object>") == "sum x+1 and shown"


def test_head_ends_without_its_tags():
    """Invented pages that leave out the closing tag of the head and the body tag."""
    for rest in ("<p>text", "<div>text</div>", "text", "<h1>text</h1>"):
        assert _page_text(f"<html><head><meta charset=a><title>no</title>\n{rest}") == "text"


def test_rare_marked_pages_all_teach(spark):
    """Invented pages: many without an article, many copies of one, and a few others."""
    plain = [f"<p>plain {i}<!-- <article> -->" for i in range(500)]
    marked = [f"<article><p>marked {i}</article>" for i in range(6)]
    pages = spark.createDataFrame([(p,) for p in [*plain, *marked, *marked[:1] * 300, None]],
                                  "html string").repartition(3)
    assert html_text.teaching_pages(pages, 10) == marked
    few = html_text.teaching_pages(pages, 4)
    assert len(few) == 4 and set(few) < set(marked)


def test_batches_of_texts_are_bounded(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    for held, want in (("10000", "1000"), ("0", "1000"), ("-1", "1000"), ("10", "10")):
        spark.conf.set(setting, held)
        tables.bound_batches(spark)
        assert spark.conf.get(setting) == want
    spark.conf.set(setting, before)
