"""Sharding, repetitions and the hash manifest against brute force, over small rows that hold odd cases."""

import random
from hashlib import sha256

import pytest
import xxhash

from weeklens.llm import manifest, periodic_runs, sharding
from weeklens.llm.lyndon import lyndon_lengths
from weeklens.llm.numbered import numbered

DOCS = "doc_id long, source string, lang string, n_chars int, text string, at long, total string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """One source with most rows, a null one, null and empty texts, null and repeated ids, clashing column names."""
    rng = random.Random(7)
    rows = [(i, "hot" if i % 3 else rng.choice(["é", "z", "a", None]), None if i % 7 == 0 else "en", i % 5,
             [None, "", "one\ntwo\n", f"text {i}"][i % 4], 5, "x") for i in range(2500)]
    rows += [(None, None, None, None, None, None, None), (8, "hot", "en", 3, "again", 1, None), (8, "hot", "en", 3, "again", 1, None)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_numbers_follow_the_order_in_each_group(odd_docs):
    rows = numbered(odd_docs.select("source", "doc_id"), "source", ["doc_id"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append(r)
    for own in groups.values():
        own.sort(key=lambda r: r["at"])
        assert [r["at"] for r in own] == list(range(len(own))) and {r["total"] for r in own} == {len(own)}
        ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in own]
        assert ids == sorted(ids)


def wins(key, shards):
    """The winning shard by the same draws, computed with another library."""
    from math import log
    seed = lambda: 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    draw = lambda n: (xxhash.xxh64_intdigest(n.to_bytes(4, "little"), seed()) >> 11) + 0.5
    return max(range(shards), key=lambda n: (-1 / log(draw(n) / 2**53), -n))


def test_shards_grow_without_moving_rows_between_old_ones(odd_docs):
    eight, nine = [1.0] * 8, [1.0] * 9
    placed = sharding.in_shards(odd_docs.withColumn("next", sharding.rendezvous_shard(odd_docs["doc_id"], nine)), "doc_id", eight)
    rows = placed.collect()
    assert len(rows) == 2503
    assert all(r["shard"] == wins(r["doc_id"], 8) and r["next"] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 200 < len(slots) < 430
    assert sharding.in_shards(odd_docs.limit(0), "doc_id", eight).count() == 0


def test_shards_get_rows_by_weight_and_are_written_apart(spark, tmp_path):
    keys = spark.range(8000)
    sharding.write_shards(keys, str(tmp_path / "out"), "id", [1.0, 3.0])
    count = {r["shard"]: r["count"] for r in spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().collect()}
    assert sum(count.values()) == 8000 and 5700 < count[1] < 6300
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(keys["id"], [1.0, 0.0])


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root over ``leaves``, and for each leaf what stands before and after it on the way up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, a in enumerate(at):
            run = a - a % 3
            paths[i].append(("".join(level[run:a]), "".join(level[a + 1:run + 3])))
            at[i] = a // 3
        level = [digest("".join(level[k:k + 3])) for k in range(0, len(level), 3)]
    return level[0], paths


def test_manifest_equals_a_tree_built_by_hand(odd_docs):
    groups = {}
    for r in odd_docs.collect():
        values = ["-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in ("doc_id", "source", "lang", "n_chars", "text")]
        groups.setdefault(r["source"], []).append((-1 if r["doc_id"] is None else r["doc_id"], digest("".join(values))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, up = tree([trees[g][0] for g in names])
    expected = sorted((leaf, trees[g][0], root, digest("".join(b + a for b, a in [*path, *up[k]])))
                      for k, g in enumerate(names) for (_, leaf), path in zip(sorted(groups[g]), trees[g][1], strict=True))
    found = manifest.document_manifest(odd_docs).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected
    assert all(r["verified"] and r["folded_root"] == root for r in found)


def test_changed_rows_do_not_lead_to_the_root(spark):
    # the second text lost its line feed on the way, made up for the test
    docs = spark.createDataFrame([(1, "s", "en", 3, "a\nb", "a\nb"), (2, "s", "en", 3, "c\nd", "cd"), (3, "t", "en", 0, None, None)],
                                 "doc_id int, source string, lang string, n_chars int, text string, arrived string")
    rows = {r["doc_id"]: r["verified"] for r in manifest.document_manifest(docs, {"text": "arrived"}).collect()}
    assert rows == {1: True, 2: False, 3: True}
    assert manifest.document_manifest(docs.limit(0)).count() == 0


def test_lyndon_words_start_everywhere():
    rng = random.Random(3)
    for _ in range(300):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 13))]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        assert lyndon_lengths(s) == [max(j - i for j in range(i + 1, len(s) + 1) if lyndon(s[i:j])) for i in range(len(s))]


def runs_by_hand(s, times, least):
    out = []
    for p in range(1, len(s)):
        i = 0
        while i + p < len(s):
            start = i
            while i + p < len(s) and s[i] == s[i + p]:
                i += 1
            if i + p - start >= max(times * p, least) and not any(
                    all(s[k] == s[k + q] for k in range(start, i + p - q)) for q in range(1, p)):
                out.append((start, i + p - start, p))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("times", "least"), [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_a_search_of_every_period(times, least):
    rng = random.Random(times)
    for _ in range(300):
        texts = []
        for _ in range(4):
            s, letters, size = [], rng.choice([1, 2, 3, 9]), rng.randrange(50)
            while len(s) < size:
                s += [rng.randrange(letters) for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 7)
            texts.append([f"w{x}" for x in s])
        for s, (runs, collapsed) in zip(texts, periodic_runs.runs_of_texts([" \n".join(s) for s in texts], times, least), strict=True):
            expected = runs_by_hand(s, times, least)
            again = {k for start, n, p in expected for k in range(start + p, start + n)}
            assert runs == expected
            assert collapsed == " ".join(w for k, w in enumerate(s) if k not in again)


def test_runs_of_odd_rows(spark):
    long = "stuck in a loop " * 50_000
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " \t", 1), (4, "ha " * 7 + "é", 1), (4, "ha " * 7 + "é", 1), (None, "a b", 1),
                                  (5, long, 1)], "doc_id long, text string, runs int")
    rows = sorted(periodic_runs.run_report(docs).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["n_runs"] for r in rows] == [0, 0, 0, 0, 1, 1, 1]
    assert (rows[4]["start"], rows[4]["length"], rows[4]["period"], rows[4]["exponent_milli"]) == (0, 7, 1, 7000)
    assert rows[4]["collapsed_sha256"] == digest("ha é") and rows[4]["runs_sha256"] == digest("0,7,1\n")
    assert (rows[6]["length"], rows[6]["period"]) == (200_000, 4) and rows[6]["collapsed_sha256"] == digest("stuck in a loop")
    assert rows[1]["runs_sha256"] == digest("") and rows[1]["start"] is None
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
