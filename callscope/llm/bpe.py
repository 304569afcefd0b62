"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

Two neighbouring bytes that stand together in no vocabulary token can never be
merged, so a token boundary between them is certain. Texts are cut at such
places into fragments of bounded length, which are encoded on their own, and
the ids are concatenated. Cuts lie where the tokenizer's split pattern doesn't
look across either: before a space that follows a non-space, and between two
letters. Text without such a place stays in one fragment.

The ids equal those of the ``tokenizers`` library for byte-level BPE files
without truncation and padding. A null or empty text has no ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Fragments end at the first certain boundary after this many characters.
FRAGMENT = 64


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ForcedBoundaryBPE:
    """Encoder and decoder for the contents of one byte-level BPE ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model, letters = spec["model"], _byte_letters()
        if model["type"] != "BPE" or spec["normalizer"] or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("Only byte-level BPE without a normalizer is supported.")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]):
            raise ValueError("Added tokens must hold no spaces and take none with them.")
        ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in self.special}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("Merges must be listed in the order of their tokens' ids.")
        self._bpe = tiktoken.Encoding("fragments", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self._token_bytes = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self._joined = np.zeros((256, 256), dtype=bool)
        for token in self._token_bytes.values():
            for left, right in zip(token, token[1:]):
                self._joined[left, right] = True

    def _certain(self, left: str, right: str) -> bool:
        """Whether a token boundary between two neighbouring characters is certain."""
        split_apart = left.isalpha() and right.isalpha() or right == " " and not left.isspace()
        return split_apart and not self._joined[left.encode()[-1], right.encode()[0]]

    def fragments(self, text: str) -> Iterator[str]:
        """Cut a text at certain boundaries, at the first one after every FRAGMENT characters."""
        start = 0
        while len(text) - start > FRAGMENT:
            stop = start + FRAGMENT
            while stop < len(text) and not self._certain(text[stop - 1], text[stop]):
                stop += 1
            yield text[start:stop]
            start = stop
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids as unsigned 32-bit integers."""
        special = {t for t in self.special if t in text}
        parts = [self._bpe.encode_to_numpy(f, allowed_special=special, disallowed_special=()) for f in self.fragments(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self._token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(tokenizer_json: str) -> ForcedBoundaryBPE:
    """One encoder per Python worker and tokenizer."""
    return ForcedBoundaryBPE(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The contents of a ``tokenizer.json``, which travel to the tasks (a few MB whatever the corpus)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_text(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids of each whole text as array<int>; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load_bpe(tokenizer_json)
        rows = [bpe.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint32), *rows]).view(np.int32))

    return encode(text)


def decode_ids(ids: Column | str, tokenizer_json: str) -> Column:
    """The text of each array of token ids; null for null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        bpe = load_bpe(tokenizer_json)
        return pa.array([bpe.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else None for r in rows], pa.string())

    return decode(ids)


def token_digests(text: Column | str, tokenizer_json: str) -> Column:
    """Encode and decode each whole text; return the token count and digests of both results.

    A struct of n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8). Comparing digests between
    runs or tokenizers needs no copy of the ids.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        bpe = load_bpe(tokenizer_json)
        rows = []
        for text in texts:
            ids = bpe.encode(text.as_py() or "")
            decimal = ",".join(map(str, ids.tolist()))
            rows.append((len(ids), sha256(decimal.encode()).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()))
        columns = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
