"""Byte-pair encoding against the tokenizers library, and packing against its rules."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from callscope.llm import bpe, packing

# Made-up texts: odd spaces, control characters, special-token text, no spaces at all.
TEXTS = [None, "", " ", "plain words here", "a  b\n\n c\t", "it's we'LL 'll", "x<|endoftext|>y", "\x1c\x1d a\u0085b　c",
         "é中文字😀" * 900, "word " * 3000, "a" * 9000, "ß‍٣Ⅷ İ ſ", "word " * 3000]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_equal_the_library(library, tokenizer_file, monkeypatch):
    encoder = bpe.load_bpe(bpe.read_tokenizer(tokenizer_file))
    letters = ["a", "re", "'s", " ", "  ", "\n", "é", "中", "1", "!", "<|endoftext|>", "\x1c", " ", "the", "'LL"]
    rng = random.Random(5)
    mixed = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]
    for size in (bpe.FRAGMENT, 2):
        monkeypatch.setattr(bpe, "FRAGMENT", size)
        for text in [t or "" for t in TEXTS] + mixed:
            ids = library.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text).tolist() == ids
            assert encoder.decode(np.array(ids, dtype=np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_columns(documents, library, tokenizer_file):
    spec = bpe.read_tokenizer(tokenizer_file)
    rows = documents(TEXTS).withColumn("ids", bpe.encode_text("text", spec)).withColumn("back", bpe.decode_ids("ids", spec))
    for row in rows.withColumn("d", bpe.token_digests("text", spec)).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["back"], row["d"]["n_tokens"]) == (ids, row["text"] or "", len(ids))
        assert row["d"]["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["d"]["decoded_sha256"] == sha256((row["text"] or "").encode()).hexdigest()


def test_packing_places_every_token_once(documents, library, tokenizer_file):
    docs = documents(TEXTS * 3).selectExpr("*", "'x' AS length", "1 AS rank")
    rows = packing.pack_documents(docs, bpe.read_tokenizer(tokenizer_file), capacity=512).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert len(by_doc) == 3 * len(TEXTS)
    for doc_id, pieces in by_doc.items():
        ids = [*library.encode(TEXTS[doc_id % len(TEXTS)] or "", add_special_tokens=False).ids, 0]
        pieces.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces))) and sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 512 for r in pieces[1:])
        for r in pieces:
            cut = np.array(ids[r["start"] : r["start"] + r["length"]], dtype="<u4")
            assert len(cut) == r["length"] and zlib.crc32(cut.tobytes()) == r["ids_crc32"]
    for pieces in by_sequence.values():
        filled = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == filled
            filled += r["length"]
        assert filled <= 512
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 512) + 1


def test_packing_an_empty_table(documents, tokenizer_file):
    assert packing.pack_documents(documents([]), bpe.read_tokenizer(tokenizer_file)).collect() == []


@pytest.mark.parametrize("counts", [{1: 5}, {683: 999, 342: 1000, 1025: 500}, {2048: 10**9, 7: 3}, {1500: 10**7, 548: 10**7, 300: 9}])
def test_histogram_packing_uses_every_length(counts):
    for groups in (packing.solve_combinations(counts, 2048), packing.best_fit(counts, 2048)):
        used = {}
        for times, filled in groups:
            assert times > 0 and sum(filled) <= 2048
            for length in filled:
                used[length] = used.get(length, 0) + times
        assert used == counts
    tokens = sum(length * n for length, n in counts.items())
    assert sum(times for times, _ in packing.pack_histogram(counts, 2048)) <= 1.2 * tokens / 2048 + 1
