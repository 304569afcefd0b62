"""SentencePiece encoding of whole texts by a table of last tokens, and decoding.

Merging pairs by score gives each prefix of a text one encoding, so the prefix
has one last token. A token can be that last token only if it ends there and is
compatible with the last token of the prefix before it: merging the two side by
side must give back just these two. One pass fills the table: an automaton
finds the tokens that end at each place, and the test picks the right one. The
ids are then read backwards from the end of the text.

No vocabulary entry has a space after another character, so a token boundary
stands before every run of spaces. Texts are cut there, and words seen before
are not encoded again.

The ids equal those of the ``sentencepiece`` library for BPE models with byte
fallback that leave texts as they are but for a leading space.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: The character that stands for a space in the vocabulary.
SPACE = "▁"
#: Fragments of up to this many characters are remembered, and so many of them.
REMEMBERED_LENGTH = 48
REMEMBERED = 1 << 19
#: Results of compatibility tests that are remembered.
TESTS = 1 << 18

# Each byte that belongs to no character becomes a U+FFFD of its own.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PrefixTableBPE(dict):
    """Encoder and decoder for one SentencePiece model; as a dict, the packed ids of fragments seen so far."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        spec = model_pb2.ModelProto.FromString(model)
        kind, rules, types = spec.trainer_spec, spec.normalizer_spec, model_pb2.ModelProto.SentencePiece
        if kind.model_type != kind.BPE or not kind.byte_fallback or kind.treat_whitespace_as_suffix:
            raise ValueError("Only BPE models with byte fallback and leading spaces are supported.")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("Only models that add a leading space and change nothing else are supported.")
        if any(p.type in (types.USER_DEFINED, types.UNUSED) for p in spec.pieces):
            raise ValueError("User-defined and unused pieces are not supported.")
        normal = [(i, p.piece, p.score) for i, p in enumerate(spec.pieces) if p.type == types.NORMAL]
        if any(SPACE in p.lstrip(SPACE) for _, p, _ in normal):
            raise ValueError("Pieces with a space after another character are not supported.")
        self.begin, self.end = kind.bos_id, kind.eos_id
        self._ids = {p: i for i, p, _ in normal}
        self._scores = {p: score for _, p, score in normal}
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == types.BYTE}
        self._texts = {i: p.replace(SPACE, " ").encode() for i, p, _ in normal} | {i: bytes([b]) for b, i in self._bytes.items()}
        self._silent = [i for i, p in enumerate(spec.pieces) if p.type == types.CONTROL]
        self._texts |= {i: b"" for i in self._silent} | {kind.unk_id: kind.unk_surface.encode()}
        self._leading = {i for i, p, _ in normal if p.startswith(SPACE)}
        self._automaton = ahocorasick.Automaton()
        for _, piece, _ in normal:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible: Callable[[str, str], bool] = lru_cache(TESTS)(lambda left, right: self.merge(left + right) == [p for p in (left, right) if p])

    def merge(self, text: str) -> list[str]:
        """Tokens by definition: merge the neighbours of the highest score, the first of equals, until none can."""
        parts = list(text)
        while True:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def last_tokens(self, text: str) -> list[str]:
        """For each length of prefix its last token: a single character where no longer token fits."""
        last = ["", *text]
        for end, piece in self._automaton.iter(text):
            if self._compatible(last[end + 1 - len(piece)], piece):
                last[end + 1] = piece
        return last

    def __missing__(self, fragment: str) -> bytes:
        last, ids, stop = self.last_tokens(fragment), [], len(fragment)
        while stop:
            token = last[stop]
            ids += [self._ids[token]] if token in self._ids else [self._bytes[b] for b in reversed(token.encode())]
            stop -= len(token)
        packed = np.array(ids[::-1], dtype="<u4").tobytes()
        if len(fragment) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[fragment] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers, without begin and end."""
        fragments = re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, fragments)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the added leading space; begin and end stand for nothing."""
        # The bytes of a character belong together only if neither begin nor end stands between them.
        parts = np.split(ids, np.flatnonzero(np.isin(ids, self._silent)))
        text = "".join(b"".join(map(self._texts.__getitem__, part.tolist())).decode("utf-8", "each-byte") for part in parts)
        first = next((i for i in ids.tolist() if self._texts[i]), None)
        return text[first in self._leading :]


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> PrefixTableBPE:
    """One encoder per Python worker and model."""
    return PrefixTableBPE(model)


def read_pieces(path: str) -> bytes:
    """The contents of a SentencePiece model file, which travel to the tasks (under 1 MB whatever the corpus)."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """Token ids of each whole text as array<int>, begin and end included; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load_pieces(model)
        rows = [np.r_[bpe.begin, bpe.encode(t.as_py() or ""), bpe.end].astype(np.int32) for t in texts]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]))

    return encode(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text of each array of token ids; null for null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        bpe = load_pieces(model)
        return pa.array([bpe.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else None for r in rows], pa.string())

    return decode(ids)


def piece_digests(text: Column | str, model: bytes) -> Column:
    """Encode and decode each whole text; return the token count and digests of both results.

    A struct of n_tokens (begin and end included), ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded
    text in UTF-8). A null text counts as empty.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        bpe = load_pieces(model)
        rows = []
        for text in texts:
            ids = np.r_[bpe.begin, bpe.encode(text.as_py() or ""), bpe.end].astype("<u4")
            rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()))
        columns = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
