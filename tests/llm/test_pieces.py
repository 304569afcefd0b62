"""SentencePiece encoding by last tokens against the sentencepiece library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from callscope.llm import pieces

# Made-up texts: odd spaces, control characters, special-token text, characters outside the vocabulary.
TEXTS = [None, "", " ", "plain words here", "a  b\n\n c\t", "▁x ▁ y▁", "<s>hi</s><unk><0x41>", "a\0b�", "😀𐍈 ⴰⵣⵓⵍ x", "word " * 3000,
         "a" * 5000, " " * 3000, "中文字" * 900, "Überraschung übermorgen", "12345678901234567890", "word " * 3000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_ids_equal_the_library(library, model_file, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 100)
    bpe, rng = pieces.PrefixTableBPE(pieces.read_pieces(model_file)), random.Random(7)
    parts = [library.id_to_piece(i) for i in rng.sample(range(259, 32000), 300)] + ["a", "e", "t", " ", "  ", "\n", "😀", "\0", "ing", "  the"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + mixed:
        ids = library.encode(text)
        assert bpe.encode(text).tolist() == ids
        assert bpe.decode(np.array(ids, dtype=np.int64)) == library.decode(ids)


def test_any_ids_decode_like_the_library(library, model_file):
    bpe, rng = pieces.load_pieces(pieces.read_pieces(model_file)), random.Random(8)
    for _ in range(3000):
        ids = [rng.choice([rng.randint(0, 2), rng.randint(3, 258), rng.randint(0, 31999)]) for _ in range(rng.randint(0, 12))]
        assert bpe.decode(np.array(ids, dtype=np.int64)) == library.decode(ids)


def test_columns(documents, library, model_file):
    model = pieces.read_pieces(model_file)
    rows = documents(TEXTS).withColumn("ids", pieces.encode_pieces("text", model)).withColumn("back", pieces.decode_pieces("ids", model))
    for row in rows.withColumn("d", pieces.piece_digests("text", model)).collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert (row["ids"], row["back"], row["d"]["n_tokens"]) == (ids, library.decode(ids), len(ids))
        assert row["d"]["ids_sha256"] == sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row["d"]["decoded_sha256"] == sha256(library.decode(ids).encode()).hexdigest()
    assert documents([]).select(pieces.piece_digests("text", model)).collect() == []
