"""Removal of repeated passages and strings against brute-force versions."""

import os
import random
import re

import pytest

from callscope.llm import substrings, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def varied_texts(seed, spaces=(" ", "\n", "  ")):
    """Made-up texts that share passages, with a passage found in most of them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    common = [word() for _ in range(30)]
    pool, texts = [[word() for _ in range(60)] for _ in range(4)], [None, "", " \n", "short", "same " * 40, "same " * 40]
    for _ in range(60):
        words = [word() for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.7:
            words += common
        if rng.random() < 0.5:
            passage, start = rng.choice(pool), rng.randint(0, 30)
            words += passage[start : start + rng.randint(5, 40)]
        texts.append("".join(w + rng.choice(spaces) for w in words + [word()]))
    return texts + [texts[10]] * 5


def words_kept(texts, window):
    first, kept = {}, {}
    words = [WORD.findall(t or "") for t in texts]
    for doc, own in enumerate(words):
        for i in range(len(own) - window + 1):
            first.setdefault(tuple(own[i : i + window]), doc)
    for doc, own in enumerate(words):
        gone = {j for i in range(len(own) - window + 1) if first[tuple(own[i : i + window])] < doc for j in range(i, i + window)}
        kept[doc] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    return kept


def test_repeated_passages(documents):
    texts = varied_texts(1)
    docs = documents(texts).selectExpr("*", "'x' AS source", "7 AS n_words", "NULL AS lang")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == words_kept(texts, 13) and sum(r[1] for r in got.values()) > 500


def test_repeated_passages_on_stored_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substrings.remove_repeated_passages(docs.repartition(5)).collect()}
    assert got == words_kept(texts, 13)


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_nothing_to_compare(documents, texts):
    assert [(r["n_words"], r["text"]) for r in substrings.remove_repeated_passages(documents(texts)).collect()] == [(0, "")] * len(texts)


def bytes_kept(texts, length):
    first, kept = {}, {}
    data = [(t or "").encode() for t in texts]
    for doc, own in enumerate(data):
        for i in range(len(own) - length + 1):
            first.setdefault(own[i : i + length], doc)
    for doc, own in enumerate(data):
        gone = bytearray(len(own) + 1)
        for i in range(len(own) - length + 1):
            if first[own[i : i + length]] < doc:
                gone[i : i + length] = b"\1" * length
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        kept[doc] = (len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g))
    return kept


def removed_strings(docs):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in suffixes.remove_repeated_strings(docs).collect()}


def test_repeated_strings(documents):
    texts = varied_texts(2, spaces=(" ",)) + ["ab" * 400, "b" + "ab" * 300, "é" * 60, "xé" + "é" * 60, "z" * 49, "z" * 49, "z" * 50, "z" * 50]
    want = bytes_kept(texts, 50)
    assert removed_strings(documents(texts).selectExpr("*", "1 AS bucket", "'x' AS kept")) == want
    assert sum(r[1] for r in want.values()) > 5000


def test_repeated_strings_where_a_long_text_is_cut(documents):
    rng, cut = random.Random(3), suffixes.SEARCHED_BYTES
    long = "".join(rng.choices("abcdefgh", k=cut + 5000))
    texts = [long[cut - 200 : cut + 200], long, long[cut - 30 : cut + 20], long[cut : cut + 49], "x" + long[cut + 4000 :]]
    assert removed_strings(documents(texts)) == bytes_kept(texts, 50)


def test_repeated_strings_on_stored_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    assert removed_strings(docs.repartition(5)) == bytes_kept(texts, 50)


def test_refined_buckets_stand_for_whole_strings():
    import numpy as np

    data = np.frombuffer(bytes(random.Random(4).choices(b"ab", k=3000)), dtype=np.uint8)
    for size, length in ((3, 13), (5, 10), (4, 4), (8, 50)):
        buckets = suffixes.refine_buckets(data, length, size).tolist()
        assert len(buckets) == len(data) - length + 1
        strings = [data[i : i + length].tobytes() for i in range(len(buckets))]
        assert len(set(zip(buckets, strings))) == len(set(buckets)) == len(set(strings))
