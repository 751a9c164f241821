"""Exact and near duplicates and repeated passages against brute-force versions on small invented texts."""

import hashlib
import os
import random
import re
import tracemalloc

import duckdb
import pyarrow as pa

from blockscope.llm.exact_dedup import EXACT_DEDUP_SQL, drop_exact_duplicates, exact_duplicates
from blockscope.llm.near_dedup import _confirm, drop_near_duplicates, near_duplicates
from blockscope.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, n_chars string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed, count=60):
    """Random word sequences, copies with few or many changed words, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"W{k}é" if k % 7 == 0 else f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(20, 90))) for _ in range(count)]
    for _ in range(2 * count):
        words = rng.choice(texts).split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 3, 8])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", " ", "\n"]).join(words))
    texts += [None, "", " \t ", "one", "ONE", "one two three", "one  two\x0bthree", "a b", "long " * 30000]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def table(spark, rows):
    return spark.createDataFrame([(key, text, "x") for key, text in rows], SCHEMA).repartition(5)


def shingles(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")]
    if len(words) < size:
        return {tuple(words)} - {()}
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def test_near_duplicates_match_all_pairs(spark):
    rows = invented(1)
    sets = {key: shingles(text, 4) for key, text in rows}
    parent = {key: key for key in sets}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, rows), 4).collect()}
    assert found == {key: (len(sets[key]), root(key), root(key) == key) for key in sets}


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "A b c d e f"), (5, None)]
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(table(spark, rows)).collect())
    assert found == [(0, None, True), (3, 3, True), (3, 3, True), (4, 3, False), (5, 5, True)]
    kept = drop_near_duplicates(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5]


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    words = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    rows = [(1, words[0]), (1, words[0]), (None, words[1]), (None, words[1]), (2, words[2]), (7, words[2]), (7, words[3])]
    expected = sorted([(1, words[0]), (None, words[1]), (2, words[2]), (7, words[3])], key=str)
    for drop in (drop_exact_duplicates, drop_near_duplicates):
        assert sorted(((r.doc_id, r.text) for r in drop(table(spark, rows)).collect()), key=str) == expected
    assert sum(r.kept for r in exact_duplicates(table(spark, rows)).collect()) == 4


def compare_exact(spark, rows):
    documents = table(spark, rows)
    found = sorted(map(tuple, exact_duplicates(documents, 0.05).collect()), key=str)
    con = duckdb.connect()
    arrow = documents.toArrow()
    con.register("documents", arrow)
    assert found == sorted(con.execute(EXACT_DEDUP_SQL).fetchall(), key=str)


def test_exact_duplicates_match_sql(spark):
    rows = invented(2)
    hot = [(key, "the  same" if key % 2 else "the same") for key in range(1000, 1300)]
    compare_exact(spark, rows + hot)
    compare_exact(spark, [])
    compare_exact(spark, [(None, "a b"), (2, "ab"), (2, "ab"), (7, None), (8, " ")])
    assert drop_exact_duplicates(table(spark, hot)).collect()[0].doc_id == 1001


def test_exact_duplicates_of_a_folder_match_sql(spark, sf001):
    path = os.path.join(sf001, "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    found = sorted(map(tuple, exact_duplicates(spark.read.parquet(path)).collect()))
    assert found == sorted(con.execute(EXACT_DEDUP_SQL).fetchall())


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(3)
    rows = invented(3, 30)
    passage = " ".join(f"p{k}" for k in range(40))
    rows += [(key, f"{rng.random()} {passage[: rng.randrange(60, 150)]} {rng.random()} {passage}") for key in range(900, 930)]
    first, expected = {}, {}
    for key, text in sorted(rows):
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), key)
    for key, text in rows:
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < key for j in range(13)}
        expected[key] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(table(spark, rows)).collect()}
    assert {k: (*v[:2], hashlib.sha256((v[2] or "").encode()).hexdigest()) for k, v in found.items()} == {
        k: (*v[:2], hashlib.sha256(v[2].encode()).hexdigest()) for k, v in expected.items()
    }
    assert remove_repeats(table(spark, [])).count() == 0


def test_nothing_is_removed_from_short_or_unrelated_texts(spark):
    long = [" ".join(f"{name}{k}" for k in range(size)) for name, size in (("a", 13), ("b", 20))]
    for texts in (long, ["a b", "a b"], ["", None]):
        kept = remove_repeats(table(spark, list(enumerate(texts)))).collect()
        assert sorted((r.doc_id, r.n_removed, r.text) for r in kept) == [(k, 0, text or "") for k, text in enumerate(texts)]


def test_texts_with_one_doc_id_lose_only_their_own_repeats(spark):
    first, own, other = (" ".join(f"{name}{k}" for k in range(15)) for name in "abc")
    rows = [(1, first), (2, f"{first} x"), (2, f"{own} {other}"), (2, own), (None, first)]
    kept = sorted((r.doc_id or 0, r.n_removed, r.text) for r in remove_repeats(table(spark, rows)).collect())
    assert kept == sorted([(0, 0, first), (1, 0, first), (2, 15, "x"), (2, 0, f"{own} {other}"), (2, 0, own)])


def test_confirming_more_pairs_takes_no_more_memory():
    texts = [" ".join(f"w{n}x{k}" for k in range(200)) for n in range(1000)]

    def peak(times):
        ids, column = pa.array(range(1000 * times)), pa.array(texts * times)
        batch = pa.RecordBatch.from_arrays([ids, ids, column, column], names=["a", "b", "text_a", "text_b"])
        tracemalloc.start()
        linked = sum(len(part) for part in _confirm(5, 80)(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert linked == 1000 * times
        return most

    peak(1)  # fills the tables that are kept
    assert peak(8) < 1.5 * peak(1)
