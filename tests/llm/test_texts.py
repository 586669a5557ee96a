"""Operators on texts against brute force, over small rows that hold odd cases."""

import os
import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from weeklens.llm import benchmark_leaks, language, packing, personal_data, repeated_spans, similar_texts

DOCS = "doc_id long, text string, lang string, score double"


def made_up(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Near copies, repeated rows, a shared passage, null and empty texts, a null id and a clashing column."""
    base, passage = made_up(1, 300), made_up(2, 80)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    half = " ".join(words[:150]) + " " + made_up(3, 150)
    rows = [(1, base), (2, near), (3, half), (3, half), (4, None), (5, ""), (6, "  \n"), (None, made_up(4, 20)), (7, "one"),
            (8, "ONE!"), (9, f"{made_up(5, 70)} {passage}\n{made_up(6, 9)}"), (10, f"{passage} {made_up(7, 60)}"), (11, passage * 40)]
    return spark.createDataFrame([(*r, "en", 0.5) for r in rows], DOCS).repartition(3).cache()


def test_identifiers_in_plain_sight_and_in_disguise():
    # the addresses and numbers are made up for the test
    spans = lambda t: [(k, t[s:e], d) for k, s, e, d in personal_data.personal_spans(t)]
    assert spans("mail jo.doe@example.com, 10.0.0.255 or 10.0.0.256") == [
        ("email", "jo.doe@example.com", False), ("ip", "10.0.0.255", False)]
    assert spans(f"{'0' * 5000}.1.2.3, {'9' * 5000}.1.2.3") == [("ip", f"{'0' * 5000}.1.2.3", False)]
    assert spans("card 4111 1111-1111 1111 not 4111 1111 1111 1112") == [("card", "4111 1111-1111 1111", False)]
    assert spans("call +49 (30) 123-4567 now") == [("phone", "+49 (30) 123-4567", False)]
    assert spans("write jo [at] mail [dot] example.com soon") == [("email", "jo [at] mail [dot] example.com", True)]
    assert spans("пиши jо@exаmple.com")[-1][2]
    assert spans("İzmir: jo [at] mail [dot] example.com, İ") == [("email", "jo [at] mail [dot] example.com", True)]
    assert spans("") == []


def test_masking_keeps_everything_else(spark):
    docs = spark.createDataFrame([(1, "a jo@example.com b", 18), (2, None, None), (3, "plain", 5)], "doc_id long, text string, n_chars int")
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in personal_data.mask_personal_data(docs).collect()}
    assert rows == {1: ("a [email] b", 11), 2: (None, None), 3: ("plain", 5)}


def test_languages_of_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language.document_languages(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    unseen = found.where("held_out").join(docs, "doc_id")
    assert unseen.where("lang = lang_pred").count() >= 0.97 * unseen.count() > 0


def test_language_of_odd_texts(spark, odd_docs):
    model = language.learn_languages(odd_docs)
    rows = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_language(odd_docs, model).collect()}
    assert rows[4] == rows[5] == rows[6] == ("und", 0.0) and rows[1][0] == "en"
    kept = language.in_known_language(odd_docs, model)
    assert kept.columns == odd_docs.columns and {r["score"] for r in kept.collect()} == {0.5}
    clashing = odd_docs.withColumnRenamed("score", "_Guess")
    assert {r["_Guess"] for r in language.in_known_language(clashing, model).collect()} == {0.5}
    nothing = language.learn_languages(odd_docs.limit(0))
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, nothing).collect()} == {"und"}


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_equal_brute_force(odd_docs):
    rows = [(r["doc_id"], shingle_set(r["text"])) for r in odd_docs.collect()]
    links = {}
    for i, (a, s) in enumerate(rows):
        links.setdefault(a, []).append(sum(bool(s | t) and len(s & t) >= 0.8 * len(s | t) for j, (_, t) in enumerate(rows) if i != j))
    found = similar_texts.similar_texts(odd_docs).collect()
    assert {(r["doc_id"], r["n_links"]) for r in found} == {(a, n) for a, ns in links.items() for n in ns}
    assert {r["doc_id"]: r["class_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, None: None, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    clashing = similar_texts.one_of_each(odd_docs.withColumnRenamed("score", "_key")).collect()
    assert len(clashing) == 10 and {r["_key"] for r in clashing} == {0.5}
    assert sorted(r["doc_id"] or 0 for r in similar_texts.one_of_each(odd_docs).collect()) == [0, 1, 3, 4, 5, 6, 7, 9, 10, 11]


def test_pairs_just_similar_enough_are_linked(spark):
    rows = []
    for k in range(400):
        words = made_up(1000 + k, 200, 50_000).split()
        at = 10 + k % 150
        changed = 17 + k % 2  # 17 words in a row leave 175 of 217 five-word runs in common, 18 leave 174 of 218
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:at], *made_up(2000 + k, changed, 50_000).split(), *words[at + changed:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_texts.similar_texts(docs).collect()}
    assert all(links[2 * k + 1] == (2 * k + 1, 0) for k in range(1, 400, 2))  # 0.798: not similar
    assert sum(links[2 * k + 1] == (2 * k, 1) for k in range(0, 400, 2)) >= 0.95 * 200


def without_repeats(rows, width):
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, w in split:
        for k in range(len(w) - width + 1):
            key = tuple(w[k:k + width])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in split:
        gone = {j for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < i for j in range(k, k + width)}
        out[i] = (len(w), len(gone), sha256(" ".join(x for j, x in enumerate(w) if j not in gone).encode()).hexdigest())
    return out


@pytest.mark.parametrize("width", [5, 50])
def test_repeated_spans_equal_brute_force(odd_docs, width):
    rows = [(2**63 - 1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in odd_docs.collect()]
    found = {2**63 - 1 if r["doc_id"] is None else r["doc_id"]: (r["n_words"], r["n_removed"], sha256(r["text"].encode()).hexdigest())
             for r in repeated_spans.remove_repeated_spans(odd_docs, width).collect()}
    assert found == without_repeats(rows, width)


def test_leaks_copied_reworded_and_absent(spark, odd_docs):
    item = made_up(20, 40, 400).split()
    reworded = [w for k, w in enumerate(item) if k % 4 or k > 34]
    rows = [(21, made_up(21, 200, 400) + " " + " ".join(item).upper() + ", " + made_up(22, 90, 400)), (22, made_up(23, 33, 400) + " " + " ".join(reworded)),
            (23, made_up(24, 900, 400)), (24, None), (25, "")]
    docs = spark.createDataFrame([(*r, "en", 0.5) for r in rows], DOCS).unionByName(odd_docs)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, made_up(25, 30, 400))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(21, 1), (22, 1)} and found[21, 1] == 1
    kept = benchmark_leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_packing_places_every_token_once(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_pieces(packing.token_pieces(odd_docs, path, 256), 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 256
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 256)
    encode = packing.CachedEncoder(path).tokenizer.encode
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    for doc in (1, 4, 5, 9, 11):
        ids = b"".join(rows[rows["doc_id"] == doc].sort_values("piece")["ids"])
        expected = [*encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        assert ids == b"".join(i.to_bytes(4, "little") for i in expected)


def test_swaps_reach_the_least_number_of_bins():
    plan = packing.plan_bins({6: 4, 5: 2, 4: 4, 3: 2, 2: 2}, 10)
    fills = {}
    for r in plan.itertuples():
        for nth in range(r.last - r.first + 1):
            fills[r.bin + nth // r.each] = fills.get(r.bin + nth // r.each, 0) + r.length
    assert sorted(fills.values()) == [10] * 6


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert personal_data.find_personal_data(none).count() == 0
    assert similar_texts.similar_texts(none).count() == 0
    assert repeated_spans.remove_repeated_spans(none).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, path)).count() == 0


def test_cached_token_ids_equal_direct_encoding():
    encoder = packing.CachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a^b ^ ^^ c", None, "", "don't WE'LL ''s 12³ İx", "^", "日本語 ^語^ é ́a", "a^b c new-word!"]
    for ids, text in zip(encoder.encode(texts + texts), texts + texts, strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_copies_are_found_however_many_passages(spark):
    rng = random.Random(30)
    passages = [" ".join(f"w{int(20_000 ** rng.random())}x" for _ in range(30)) for _ in range(4000)]
    docs = spark.createDataFrame([(k, f" {made_up(k, 40)} ".join(passages[k::200])) for k in range(200)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, benchmark).where("share = 1").collect()}
    assert found >= {(k % 200, k) for k in range(4000)}


def test_rewordings_come_near_in_the_semantic_spaces(spark, monkeypatch):
    rng = random.Random(32)
    word = lambda: f"w{int(20_000 ** rng.random())}x"
    passages = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(4000)]
    # a third of the words replaced, but for the answer at the end
    reworded = [[w if i % 3 or i >= len(p) - 5 else word() for i, w in enumerate(p)] for p in passages]
    docs = spark.createDataFrame([(k, f" {made_up(k, 40)} ".join(" ".join(p) for p in reworded[k::200])) for k in range(200)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(p)) for k, p in enumerate(passages)], "item_id long, text string")
    monkeypatch.setattr(benchmark_leaks._Index, "_copies", lambda self, w: iter(()))  # only the semantic search
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert sum((k % 200, k) in found for k in range(4000)) >= 0.95 * 4000


def test_short_passages_must_stand_whole(spark):
    docs = spark.createDataFrame([(1, f"{made_up(31, 50)} Who wrote Emma? {made_up(32, 50)}"), (2, "who then wrote the book emma"), (3, "emma wrote who"), (4, "who wrote")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "who wrote Emma"), (2, "?!")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["share"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()] == [(1, 1, 1.0)]
    assert benchmark_leaks.find_leaks(docs, benchmark.where("item_id = 2")).count() == 0


def test_plans_for_many_lengths_end_soon_and_open_no_sequence():
    sizes = np.clip(np.random.default_rng(1).lognormal(6, 1, 300_000).astype(int) + 1, 1, 4096)
    counts = Counter(sizes.tolist())
    begun = time.monotonic()
    plan = packing.plan_bins(counts)
    assert time.monotonic() - begun < 30
    first_fill = sum(b.times for b in packing._first_fill(counts, packing.CAPACITY))
    used = int((plan["bin"] + (plan["last"] - plan["first"]) // plan["each"]).max()) + 1
    assert -(-int(sizes.sum()) // packing.CAPACITY) <= used <= first_fill
    assert (plan["last"] - plan["first"] + 1).groupby(plan["length"]).sum().to_dict() == counts
