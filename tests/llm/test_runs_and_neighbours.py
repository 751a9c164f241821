"""Periodic runs, neighbour graphs and hard negatives against brute-force versions on small invented rows."""

import math
import random

import numpy as np
import pyarrow as pa

from blockscope.llm.hard_negatives import hard_negatives
from blockscope.llm.neighbour_graphs import NeighbourGraph, nearest_by_cosine
from blockscope.llm.periodic_runs import collapse_runs, find_runs, run_report
from blockscope.llm.sharded_search import narrowed
from blockscope.llm.vector_search import nearest
from blockscope.llm.words import hashed_words

VECTORS = "vec_id long, embedding array<double>, label int, score string"


def runs_of(words, least=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end) for (start, end), period in found.items())


def looping_words(rng):
    words = []
    for _ in range(rng.randrange(5)):
        most = rng.choice([1, 2, 50])
        period = [str(rng.randrange(most + 1)) for _ in range(rng.choice([1, 3, 8, 15, 16, 24, 25, 37, 60, 90, 200]))]
        words += (period * 12)[: rng.randrange(1, 5 * len(period) + 30)]
    return words


def test_runs_match_every_period_tried():
    rng, total = random.Random(8), 0
    for _ in range(150):
        texts = [looping_words(rng) for _ in range(rng.randrange(1, 6))]
        ((_, words, bounds, _, _),) = hashed_words(pa.array([" ".join(words) for words in texts]))
        expected = [[s + at, e + at, p] for own, at in zip(texts, bounds.tolist(), strict=False) for s, p, e in runs_of(own)]
        assert find_runs(words, bounds, 24, 3).tolist() == expected
        total += len(expected)
    assert total > 300


def test_all_but_the_first_period_goes(spark):
    loop = "and so on " * 10
    texts = [f"Well, {loop}the end", "no loop here", "", None, "x " * 200000, "a\x0bb\n" * 12]
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate([*texts, "id lost " + loop])], "doc_id long, text string, runs int")
    found = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert found[0] == (33, [(1, 30, 3)], "Well, and so on the end")
    assert found[1] == (3, [], "no loop here")
    assert found[2] == found[3] == (0, [], "")
    assert found[4] == (200000, [(0, 200000, 1)], "x")
    assert found[5] == (24, [(0, 24, 2)], "a b")
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert tuple(report[0])[:6] == (0, 1, 1, 30, 3, 10000) and tuple(report[1])[:6] == (1, 0, None, None, None, None)
    assert collapse_runs(docs.limit(0)).count() == 0


def odd_vectors(seed, count=150):
    """Random unit vectors, near and exact copies of one, other lengths, and rows that take no part."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 8))
    vectors[: count // 3] = vectors[0]
    vectors[count // 3 : count // 2] = vectors[1] + rng.normal(size=(count // 2 - count // 3, 8)) / 50
    rows = [(k, vector.tolist(), int(rng.integers(3)), "x") for k, vector in enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))]
    rows += [(1000, None, 1, "x"), (1050, [0.0] * 8, 1, "x"), (1100, [1.0, None], 1, "x"), (1150, [math.nan] * 8, 0, "x"), (1200, [], 0, "x")]
    return rows + [(1250, [3.0, 4.0], 0, "x"), (1251, [4.0, 3.0], 0, "x"), (1252, [0.5, 1.0], 1, "x"), (None, [1.0] * 8, 1, "x"), (7, rows[7][1], rows[7][2], "x")]


def usable(rows):
    return {key: (vector, label) for key, vector, label, _ in rows if key is not None and vector and all(x is not None and math.isfinite(x) for x in vector)}


def test_nearest_by_cosine_match_all_pairs(spark):
    rows = odd_vectors(1)
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    vectors = {key: np.array(vector) / np.linalg.norm(vector) for key, (vector, _) in usable(rows).items() if any(vector)}
    expected = set()
    for key, vector in vectors.items():
        if key % 50 == 0:
            others = sorted((-round(float(vector @ v), 12), k) for k, v in vectors.items() if k != key and len(v) == len(vector))
            expected |= {(key, n, k, -score) for n, (score, k) in enumerate(others[:5], 1)}
    found = nearest_by_cosine(table, table.where("vec_id % 50 = 0")).collect()
    assert {(r.query_id, r.rank, r.vec_id, round(r.score, 12)) for r in found} == expected and len(found) == len(expected)
    assert nearest_by_cosine(table.limit(0), table).count() == 0


def test_graphs_find_the_nearest_in_clusters_and_noise():
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(2500, 48)), rng.normal(size=(1, 48)) + rng.normal(size=(500, 48)) / 30])
    graph = NeighbourGraph([[k] for k in range(len(vectors))], vectors)
    unit = graph.unit()
    asked = unit[::25]
    near = graph.near(unit, asked)
    truth = np.argsort(-(asked @ unit.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(near.tolist(), truth.tolist(), strict=True)]) > 0.95


def test_hard_negatives_match_all_pairs(spark):
    rows = [*odd_vectors(2), (1300, [0.1] * 8, None, "x")]
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    whole = {key: ([math.floor(256 * x) for x in vector], label) for key, (vector, label) in usable(rows).items() if label is not None}
    expected = set()
    for key, (vector, label) in whole.items():
        if key % 50:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), k, own) for k, (v, own) in whole.items() if k != key and len(v) == len(vector))
        for positive, one, _ in [row for row in others if row[2] == label][:5]:
            fits = [row for row in others if row[2] != label and 50 * -positive <= 100 * -row[0] <= 95 * -positive][:3]
            expected |= {(key, one, n, k, -positive, -score) for n, (score, k, _) in enumerate(fits, 1)}
    found = [tuple(r) for r in hard_negatives(table, table.where("vec_id % 50 = 0")).collect()]
    assert set(found) == expected and len(found) == len(expected) > 10
    assert hard_negatives(table.limit(0), table).count() == 0


def test_no_trees_pass_the_driver(spark):
    vectors = spark.range(300).selectExpr("id AS vec_id", "array(id % 7, -id, 3L) AS vector")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"))
    assert found.count() == 30 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_sent_in_the_smallest_type(spark):
    for most, kind in ((2**15 - 1, "smallint"), (2**15, "int"), (2**31, "bigint"), (2**63 - 1, "bigint")):
        rows = narrowed(spark.createDataFrame([([1, -most],), ([most],)], "vector array<long>"), "vector")
        assert rows.schema["vector"].dataType.elementType.simpleString() == kind
        assert sorted(r.vector for r in rows.collect()) == [[1, -most], [most]]
    assert narrowed(rows.limit(0), "vector").count() == 0
