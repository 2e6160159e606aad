"""Operators that compare or draw rows of a whole table: copies, repeats, vectors and source mixes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import components, mixing, near_duplicates, repeated_passages, vector_links

COLUMNS = "doc_id long, text string, source string, size long, first int, bands string"


def documents(spark, texts, sources=None):
    """A documents table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, sources[i] if sources else None, 1, 1, "x") for i, t in enumerate(texts)], COLUMNS)


def smallest_reachable(count, links):
    root = list(range(count))
    for _ in range(count):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


ODD = [None, "", " \n", "a", "x" * 300_000, "word " * 40_000, "same text here", "same text here", "Same  text here"]


@pytest.mark.parametrize("report", [near_duplicates.copy_report, repeated_passages.repeat_report, mixing.mix_report])
def test_odd_texts_and_empty_tables(spark, report):
    assert sorted(row["doc_id"] for row in report(documents(spark, ODD)).collect()) == list(range(len(ODD)))
    assert report(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = list(range(40))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])) + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r["id"]: r["component"] for r in components.connected(links).collect()}
    assert found == {**{i: 0 for i in range(40)}, 50: 50, 51: 50}


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: str(rng.randrange(5_000))
    texts = []
    for _ in range(12):  # edits of one text, from a few words to too many
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 2, 2, 3, 3, 4, 5, 9):
            copy = list(base)
            for at in rng.sample(range(120), edits):
                copy[at] = word()
            texts.append(" ".join(copy))
    sets = [set(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_copies(documents(spark, texts)).collect()}
    true = smallest_reachable(len(texts), alike)
    assert sum(found[i] != true[i] for i in range(len(texts))) <= 2  # bands may miss a pair right at the bound
    kept = near_duplicates.drop_copies(documents(spark, texts))
    assert kept.columns == documents(spark, []).columns and kept.count() == len(set(found.values()))


def test_rows_of_the_same_id_count_as_one_document(spark):
    frame = documents(spark, [f"text number {i} " * 9 for i in range(40)])
    landed = frame.union(frame.where("doc_id = 3")).union(frame.where("doc_id = 3").withColumn("text", F.lit("zzz")))
    kept = near_duplicates.drop_copies(landed).collect()
    assert sorted(kept) == sorted(near_duplicates.drop_copies(frame).collect())
    assert sorted(mixing.take(landed).collect()) == sorted(mixing.take(frame).collect())


def test_repeated_passages_equal_all_windows(spark):
    rng = random.Random(6)
    words = lambda n: [str(rng.randrange(10_000)) for _ in range(n)]
    shared = words(80)
    texts = [words(70) + shared + words(20), words(10) + shared[:49], shared[5:60] + words(30), shared, shared, ["a"] * 200,
             ["a"] * 60, words(49), []]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        covered = set()
        for at in range(len(text) - 49):
            if seen.setdefault(tuple(text[at:at + 50]), i) != i:
                covered |= set(range(at, at + 50))
        left = " ".join(w for k, w in enumerate(text) if k not in covered)
        expected[i] = (len(text), len(covered), hashlib.sha256(left.encode()).hexdigest())
    rows = repeated_passages.repeat_report(documents(spark, ["  ".join(t) for t in texts])).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == expected


def test_very_frequent_windows_keep_their_first_document(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 3)
    text = " ".join(map(str, range(60)))
    rows = repeated_passages.repeat_report(documents(spark, [text] * 40).repartition(4)).collect()
    assert sorted(r["n_removed"] for r in rows) == [0] + [60] * 39
    assert next(r["doc_id"] for r in rows if not r["n_removed"]) == 0


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(150, 24))
    vectors = np.concatenate([base, base[:60] + 0.35 * rng.normal(size=(60, 24)), base[:5], np.repeat(base[:1], 30, axis=0)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1_000, None, 0), (1_001, [0.0] * 24, 0), (1_002, [float("nan")] * 24, 0), (1_003, [None] * 24, 0), (1_004, [], 0), (1_005, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, copies int")
    found = {r["vec_id"]: r for r in vector_links.link_report(frame).collect()}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1_000, 1_006))
    links, true = sum(found[i]["n_links"] for i in range(len(vectors))), near.sum() - len(vectors)
    assert 0.9 * true <= links <= true
    assert all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(vectors)))
    assert vector_links.link_report(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1_500, 40])
def test_vectors_of_several_lengths(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)  # a small one gives pivots to the more common lengths
    rng = np.random.default_rng(3)
    vectors = [v for size, count in ((8, 150), (16, 60), (3, 4), (5, 1)) for v in rng.normal(size=(count, size))]
    vectors += [v + 0.01 * rng.normal(size=len(v)) for v in vectors[::2]] + [vectors[0]]
    unit = [v / np.linalg.norm(v) for v in vectors]
    near = np.array([[len(a) == len(b) and a @ b >= 0.9 for b in unit] for a in unit])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vector_links.link_report(frame).collect()}
    assert all(0 < found[i] <= near[i].sum() - 1 for i in np.flatnonzero(near.sum(axis=1) > 1))
    assert sum(found.values()) >= 0.9 * (near.sum() - len(vectors))


@pytest.mark.parametrize("count", [2, 200])
def test_vectors_that_all_point_the_same_way(spark, count):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(count, 16)) * (0.07 if count > 2 else 0.01) + np.eye(16)[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vector_links.link_report(frame).collect()}
    assert (unit @ unit.T).min() > 0.8 and found == {i: int(near[i].sum()) - 1 for i in range(count)}


def test_source_mix_meets_its_targets(spark):
    rng = random.Random(8)
    sources = [rng.choice(["a", "b", "b", "b", "b", "c", None]) for _ in range(3_000)]
    frame = documents(spark, ["w " * rng.randint(0, 200) for _ in sources], sources)
    rows = mixing.mix_report(frame).collect()
    assert len(rows) == len(sources) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    total = sum(r["size"] for r in rows)
    assert abs(sum(part[0]["target"] for part in by_source.values()) - 1.5 * total) < 1e-6 * total
    for part in by_source.values():
        assert part[0]["target"] <= 2 * part[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) < 0.01 * part[0]["target"]
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_report(frame.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    assert mixing.take(frame).groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
