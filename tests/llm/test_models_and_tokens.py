"""Tokens, packing, search, personal data and trained models against brute force, round trips and held-out rows."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from blockscope.llm.byte_pairs import PATTERN, round_trip
from blockscope.llm.common import file_bytes, scratch_folder, vocabulary_file
from blockscope.llm.language_model import score_texts
from blockscope.llm.packing import _cut, pack_documents
from blockscope.llm.personal_data import mask_personal_data, personal_data
from blockscope.llm.quality import drop_low_quality, score_quality
from blockscope.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files
from blockscope.llm.token_ids import _KEPT
from blockscope.llm.vector_search import nearest, whole_numbers

SCHEMA = "doc_id long, text string, vector string"


def odd_texts():
    """Random strings of letters, marks and white space that tokenizers treat specially, and some plain ones."""
    rng = random.Random(4)
    signs = ["ab '.sS1é\n", "a !\n,\t\r\x0b\x1c\x85\xa0 \0", "aÉİßſ ǅσΣ́ñ.\n"]
    texts = ["".join(rng.choices(s, k=rng.randrange(14))) for s in signs for _ in range(300)]
    return [None, "", " ", "\n\n", "<|endoftext|> it's", "日本語 123", "word " * 20000, "x" * 5000, *texts]


def table(spark, texts):
    return spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], SCHEMA).repartition(3)


def expected_ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_byte_pairs_match_the_library(spark):
    path, texts = vocabulary_file("byte_bpe_50k.tiktoken"), odd_texts()
    lines = (line.split() for line in file_bytes(path).splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    codec = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: tuple(r)[1:] for r in round_trip(table(spark, texts), path).collect()}
    for key, text in enumerate(texts):
        ids = codec.encode_ordinary(text or "")
        sums = [hashlib.sha256(b).hexdigest() for b in (" ".join(map(str, ids)).encode(), (text or "").encode())]
        assert found[key] == (len(ids), *sums), repr(text)[:80]


def test_token_files_give_back_all_ids(spark):
    texts = odd_texts()
    files = write_token_files(table(spark, texts), vocabulary_file("byte_bpe_50k.json"), scratch_folder(spark, "token-test"))
    found, start = {r.doc_id: tuple(r)[1:] for r in read_token_files(files).collect()}, 0
    for key, ids in enumerate(expected_ids("byte_bpe_50k.json", texts)):
        assert found[key] == (start, len(ids) + 1, checksum([*ids, 0])), repr(texts[key])[:80]
        start += len(ids) + 1


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([0, 7, 255, 256, 50000, 70000, 2**32 - 1], 3000).astype(np.uint32)
    file = TokenFile(encode_file(np.array([4, 9]), np.array([0, 1000, 3000]), ids))
    assert [int(file.slice(k, k + 1)[0]) for k in range(3000)] == ids.tolist()
    assert (file.document(1) == ids[1000:]).all()


def test_packing_covers_every_token_once(spark):
    texts = odd_texts() + ["w " * k for k in range(1, 4000, 9)]
    rows = pack_documents(table(spark, texts), vocabulary_file("word_bpe_49k.json")).collect()
    pieces, sequences = {(r.doc_id, r.piece): r for r in rows}, {}
    assert len(pieces) == len(rows)
    for key, ids in enumerate(expected_ids("word_bpe_49k.json", texts)):
        ids = [*ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            row = pieces.pop((key, piece))
            assert (row.start, row.length, row.ids_crc32) == (at, len(ids[at : at + 4096]), checksum(ids[at : at + 4096]))
    assert not pieces
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 4096
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 4096 + 1
    assert pack_documents(table(spark, []), vocabulary_file("word_bpe_49k.json")).count() == 0


def test_packing_tasks_leave_no_remembered_words():
    texts = [" ".join(f"word{n}x{k}" for k in range(50)) for n in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(texts)], names=["doc_id", "text"])
    pieces = list(_cut(file_bytes(vocabulary_file("word_bpe_49k.json")), 4096)(iter([batch])))
    assert [len(piece) for piece in pieces] == [20]
    assert _KEPT and not any(_KEPT.values())


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(2)
    values = np.round(rng.normal(size=(1500, 8)), 1)
    values[::3] = values[0]
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    odd = [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 8), (None, [1.0] * 8), (5150, []), (0, rows[0][1])]
    vectors = whole_numbers(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(256 * values).astype(np.int64)
    expected = {}
    for query in range(0, 1500, 50):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:5]
        expected |= {(query, rank): (k, scores[k]) for rank, k in enumerate(best, 1)}
    assert found == expected


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses and numbers.
    texts = ["é mail a.b@c-d.org, ip 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
             "call +49 (30) 1234-5678 now", None, "", "a@b", "nothing here"]
    rows = {r.doc_id: r for r in personal_data(table(spark, texts)).collect()}
    assert [(rows[k].n_email, rows[k].n_ip, rows[k].n_card, rows[k].n_phone) for k in range(7)] == [
        (1, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), *[(0, 0, 0, 0)] * 4]
    assert rows[0].base_sha256 == hashlib.sha256(b"email:7:18,ip:23:33").hexdigest()
    masked = {r.doc_id: r.text for r in mask_personal_data(table(spark, texts)).collect()}
    assert masked[0].startswith("é mail <email>, ip <ip> or")
    assert masked[2] == "call <phone> now"
    assert [masked[k] for k in range(3, 7)] == texts[3:]
    assert personal_data(table(spark, [])).count() == 0


def test_rows_are_masked_by_their_own_spans(spark):
    # Invented addresses.
    texts = ["write to a.b@c-d.org today", "x@y.org is where to write", "nothing to hide in here", "mail q@r.org"]
    rows = spark.createDataFrame(list(zip([None, 4, 4, 4], texts, "xxxx", strict=True)), SCHEMA)
    assert sorted((r.doc_id or 0, r.text) for r in mask_personal_data(rows).collect()) == [
        (0, "write to <email> today"), (4, "<email> is where to write"), (4, "mail <email>"), (4, "nothing to hide in here")]


def test_language_model_scores(spark):
    rng = random.Random(5)
    texts = [" ".join(f"{a} {a}x" for a in rng.choices("ABCdefg", k=rng.randrange(1, 30))) for _ in range(400)] + [None, "", "new words"]
    held = {key for key in range(len(texts)) if zlib.crc32(str(key).encode()) % 10 == 0}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None] for text in texts]
    counts = Counter(t for key, row in enumerate(tokens) if key not in held for t in row)
    total = sum(counts.values())
    rows = score_texts(table(spark, texts)).collect()
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    assert sum(r.score for r in rows if r.held_out) > 0.8 * sum(r.base_score for r in rows if r.held_out)
    assert score_texts(table(spark, [])).count() == 0


def test_quality_separates_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count()
    pairs = [(r.score, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    good, bad = ([s for s, label in pairs if label == value] for value in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) > 0.9


def test_rows_are_rejected_by_their_own_text(spark):
    good, bad = "A plain sentence, with some words.", "$$$ ### 111 $$$ ### 111"
    rows = [(k, bad if k % 2 else good, "x") for k in range(200)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(200)], "doc_id long, quality int")
    odd = [(None, bad, "odd"), (None, good, "odd"), (900, bad, "odd"), (900, good, "odd")]
    kept = drop_low_quality(spark.createDataFrame(rows + odd, SCHEMA), labels)
    assert kept.columns == ["doc_id", "text", "vector"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("vector = 'odd'").collect()) == [(0, good), (900, good)]
    assert kept.count() == 102


def test_pipeline_packs_what_the_stages_keep(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
