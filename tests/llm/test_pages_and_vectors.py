"""Operators on pages and embeddings: round trips, brute force and accuracy on unseen pages."""

import os
import re
import tracemalloc
from base64 import b32encode
from hashlib import sha1
from html import unescape

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from weeklens.llm import main_text, similar_vectors, url_rules, web_archive
from weeklens.llm.page_blocks import text_blocks
from weeklens.llm.small_world import SmallWorld


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))


def test_blocks_of_careless_markup():
    html = "<head><title>T</title></head><body><script>var t='</p>';</script><ul id=menuTop><li><a href=x>A &amp; B</a><li>C</ul><p>one<br>two <b>three<p>four</div>"
    blocks = text_blocks(html)
    assert [b.text for b in blocks] == ["A & B", "C", "one two three", "four"]
    assert blocks[0].path == ("body", "ul", "menu", "top", "li") and blocks[0].linked == 5
    assert text_blocks(None) == text_blocks("") == text_blocks("<!-- open") == []


def test_head_without_end_and_self_closed_elements():
    head = "<head><title>T</title><meta charset=utf-8><script>var t='<p>no</p>';</script>"
    texts = lambda html: [b.text for b in text_blocks(html)]
    assert texts(f"{head}<body><p>one</p>") == texts(f"{head}<p>one</p>") == texts(f"{head}</head><body><p>one</p>") == ["one"]
    assert texts("<p>one <svg class='a' /> two</p><iframe src='x'/><p>three</p>") == ["one", "two", "three"]
    assert texts("<iframe src=http://a/>no</iframe><svg><path d='M0'/>no</svg><p>one</p>") == ["one"]


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    labeller = main_text.BlockLabeller()
    size = labeller.w[0].shape[0] - main_text._HIDDEN
    x, mask, y = main_text.padded([(rng.standard_normal((n, size)).astype(np.float32), rng.random(n) < 0.5) for n in (3, 5)])
    _, gradients = labeller.gradients(x, mask, y)
    for w, g in zip([*labeller.w, labeller.out], gradients, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value = w[at]
        losses = []
        for step in (0.01, -0.01):
            w[at] = value + step
            losses.append(labeller.gradients(x, mask, y)[0])
        w[at] = value
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(g[at], rel=0.02)


def test_main_text_of_unseen_pages(spark, pages):
    labeller = main_text.learn_blocks(pages.where("page_id % 2 = 0"), sample=100)
    unseen = pages.where("page_id % 2 = 1")
    right = 0
    html = {r["page_id"]: r["html"] for r in unseen.collect()}
    for r in main_text.extract_main_text(unseen, labeller).collect():
        article = re.search(r"<article>(.*?)</article>", html[r["page_id"]] or "", re.S)
        parts = re.split(r"</?(?:p|h1)\b[^>]*>", article[1]) if article else []
        right += r["text"] == "\n".join(t for p in parts if (t := " ".join(unescape(re.sub("<[^>]*>", " ", p)).split())))
    assert right >= 0.98 * len(html)
    odd = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, "")], "page_id long, url string, html string")
    assert [r["text"] for r in main_text.extract_main_text(odd, labeller).collect()] == ["", "", ""]


def test_archives_return_what_was_written(spark, tmp_path):
    mark = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/", mark), (2, None, None), (None, "u\r\nx", ""), (3, "é", "WARC/1.1\r\n"), (4, "é", "WARC/1.1\r\n"), (5, "q", "\r\n\r\n日本")]
    path = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in web_archive.read_archives(spark, path).collect()}
    assert found == {1: ("response", None, len(mark)), 2: ("response", None, 0), None: ("revisit", 2, 0),
                     3: ("response", None, 10), 4: ("revisit", 3, 0), 5: ("response", None, 10)}


def test_address_rules_equal_sql(spark, pages):
    odd = [(1, None), (2, "no scheme"), (3, "http://EXAMPLE.com"), (4, "http://www.example.com/en/x?y"), (5, "http://notexample.com/en/"),
           (6, "http://a.net/fr/#z"), (6, "http://a.net/fr/#z"), (7, "http://net/es/"), (8, "x://a://b/en/"), (9, "http://com./")]
    urls = spark.createDataFrame(odd, "page_id long, url string").unionByName(pages.select("page_id", "url"))
    found = url_rules.judge_urls(urls, spark.createDataFrame(url_rules.CRAWL_RULES, url_rules.RULE_SCHEMA))
    with duckdb.connect() as con:
        con.register("pages", urls.toPandas())
        expected = con.sql(url_rules.PAGE_VERDICTS_SQL).fetchall()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found.collect())


def test_small_world_finds_near_vectors():
    rng = np.random.default_rng(1)
    v = rng.standard_normal((6000, 32))
    v[3000:] = v[:3000] + 0.1 * rng.standard_normal((3000, 32))
    v = (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)[rng.permutation(6000)]
    graph = SmallWorld.from_bytes(SmallWorld.build(v).to_bytes())
    assert len(graph.layers) == 2
    near = graph.search(v[:1000], 16)[1]
    assert (near >= 0.95).sum() >= 0.98 * (v[:1000] @ v.T >= 0.95).sum()


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.standard_normal((3000, 16))
    v[2000:2600] = v[0] + 0.05 * rng.standard_normal((600, 16))
    v[2600:] = v[:400]
    rows = [(int(i), x.tolist()) for i, x in enumerate(v)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_rows=1500).toPandas()
    found = found.sort_values("vec_id")
    unit = similar_vectors.unit_vectors(list(v))
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert (found["n_links"].to_numpy() == linked.sum(axis=1)).all()
    assert (found["component_id"].to_numpy() == similar_vectors.least_reachable(3000, *np.nonzero(np.triu(linked)))).all()


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0, None]),
            (None, [0.0, 1.0]), (8, [1.0, 0.0, 0.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {(r[0], r[1], r[2]) for r in similar_vectors.similar_vectors(df).collect()} == {
        (1, 2, 1), (2, 2, 1), *((i, 0, i) for i in (3, 4, 5, 6, None, 8, 9))}
    assert similar_vectors.similar_vectors(df.limit(0)).count() == 0


def test_tight_bunches_inside_one_group(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(16)
    bunches = centre / np.linalg.norm(centre) + 0.045 * rng.standard_normal((20, 16))
    v = np.concatenate([np.repeat(bunches, 30, axis=0) + 1e-4 * rng.standard_normal((600, 16)), rng.standard_normal((1400, 16))])
    rows = [(int(i), x.tolist()) for i, x in enumerate(v)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    unit = similar_vectors.unit_vectors(list(v))
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked[:600].sum() > 2 * 600 * 29
    assert (found["n_links"].to_numpy() == linked.sum(axis=1)).all()
    assert (found["component_id"].to_numpy() == similar_vectors.least_reachable(len(v), *np.nonzero(np.triu(linked)))).all()


def test_archives_do_not_depend_on_file_splits(spark, tmp_path):
    html = "x" * 900 + web_archive.MARK + "y" * 900
    path = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame([(k, "u", f"{k}{html}") for k in range(3)], "page_id long, url string, html string").coalesce(1), path)
    records = web_archive.read_archives(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = {(r["page_id"], r["payload_bytes"]) for r in records.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(k, len(html) + 1) for k in range(3)}


def test_archived_pages_state_the_digest_and_size_of_the_payload(spark, tmp_path):
    texts = ["a", None, "", f"b {web_archive.MARK}Content-Length: 3\r\n\r\n", "a", "日本", "a", f"b {web_archive.MARK}Content-Length: 3\r\n\r\n"]
    rows = [(9 - k, f"u{k}", t, "x") for k, t in enumerate(texts)]
    kind = "page_id int, url string, html string, record_type string"
    spark.createDataFrame(rows, kind).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {k: (t or "").encode() for k, _, t, _ in rows}
    first = {t: min(k for k, u in payloads.items() if u == t) for t in payloads.values()}
    found = {r["page_id"]: tuple(r)[1:] for r in web_archive.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {k: (len(t), b32encode(sha1(t).digest()).decode(), *(("response", None) if first[t] == k else ("revisit", first[t])))
                     for k, t in payloads.items()}
    spark.createDataFrame([], kind).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert web_archive.archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_articles_of_a_crawl_that_marks_none(spark, pages):
    bare = F.regexp_replace(F.regexp_replace("html", "<article>", "<div class='story'>"), "</?(article|main)", "<div")
    unmarked = pages.select("page_id", "url", bare.alias("html"))
    labeller = main_text.learn_blocks(unmarked.where("page_id % 2 = 0"), sample=100)
    unseen = unmarked.where("page_id % 2 = 1")
    texts = {r["page_id"]: r["text"] for r in main_text.extract_main_text(unseen, labeller).collect()}
    found = total = extra = 0
    for r in pages.where("page_id % 2 = 1").collect():
        article = re.search(r"<article>(.*?)</article>", r["html"] or "", re.S)
        parts = re.split(r"</?(?:p|h1)\b[^>]*>", article[1]) if article else []
        wanted = {t for p in parts if (t := " ".join(unescape(re.sub("<[^>]*>", " ", p)).split()))}
        got = set(texts[r["page_id"]].split("\n")) - {""}
        found, total, extra = found + len(wanted & got), total + len(wanted), extra + len(got - wanted)
    assert found >= 0.9 * total > 0 and extra <= 0.1 * total


def test_one_long_page_does_not_widen_the_others():
    labeller, rng = main_text.BlockLabeller(), np.random.default_rng(0)
    pages = [rng.standard_normal((n, main_text._INPUT)).astype(np.float32) for n in (3, 0, 100_000, 5, 3)]
    tracemalloc.start()
    labels = labeller.label(pages)
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()
    assert [len(x) for x in labels] == [3, 0, 100_000, 5, 3]
    assert all((labeller.label([p])[0] == x).all() for p, x in zip(pages, labels, strict=True) if len(p) < 10)
