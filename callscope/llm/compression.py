"""Classify texts by how well dictionaries of each class compress them.

A zstandard dictionary of raw text lets a short text point to what it has in
common with a class. The class whose dictionary gives the smallest output is
the likeliest. Dictionaries and thresholds are learned from a bounded sample of
labelled documents; every document is then scored whole.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents of each class that the models learn from.
SAMPLE_PER_CLASS = 2000
#: Longest text, in characters, that one sampled document adds to a dictionary.
DICTIONARY_SHARE = 600
#: Bytes of a language's dictionary, and of the pieces in which texts are compressed.
LANGUAGE_BYTES, LANGUAGE_WINDOW = 1 << 16, 1 << 14
#: Lengths of the word beginnings that can tell toxic texts, with the space before; whole words count at any length from the first.
BEGINNINGS = range(5, 10)
#: Fewest toxic texts that a telling beginning stands in, and how surely (by a G-test) it isn't there by chance.
TELLING_TEXTS, TELLING = 3, 12.0
#: Words of the sampled texts kept for each telling beginning, bytes of them all, and bytes of ordinary text in both dictionaries.
EXAMPLES, TOXIC_BYTES, ORDINARY_BYTES = 8, 1 << 16, 1 << 11
#: Times that a window is written out, so that a match with a dictionary shows in so short a text.
WRITTEN = 4
#: Misses that one ordinary text taken for toxic outweighs.
FALSE_ALARM = 6
#: Weaker evidence than this (odds of twelve to one) doesn't count, or else that of many words would add up in long texts.
LEAST_EVIDENCE = 2.5
#: Windows whose outcome each Python worker remembers.
KNOWN_WINDOWS = 1_000_000


_WORDS = re.compile(r"[^\W\d_]+")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> list[tuple]:
    """(label, text) of at most per_class documents of each label, chosen by a hash of doc_id.

    labels holds doc_id and label; rows without either and texts that are null don't count.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = labels.dropna().distinct().withColumn("rank", F.row_number().over(order))
    chosen = ranked.where(F.col("rank") <= per_class).select("doc_id", "label")
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").collect()
    return [(r["label"], r["text"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["label"], r["text"]))]


def compressor(dictionary: bytes, level: int, source_size: int) -> zstandard.ZstdCompressor:
    """A compressor for sources of about the given size that finds matches of four bytes and more."""
    padded = dictionary + b" \n" * 16  # the last bytes of a dictionary are never matched
    data = zstandard.ZstdCompressionDict(padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=source_size, dict_size=len(padded), min_match=4, write_content_size=False, write_dict_id=False)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def language_dictionaries(sample: Iterable[tuple[str, str]]) -> dict[str, bytes]:
    """A raw-content dictionary for each language, the commonest language first."""
    texts: dict[str, list[str]] = {}
    for language, text in sample:
        texts.setdefault(language, []).append(text[:DICTIONARY_SHARE].lower())
    ordered = sorted(texts, key=lambda x: (-len(texts[x]), x))
    return {language: " ".join(dict.fromkeys(texts[language])).encode()[:LANGUAGE_BYTES] for language in ordered}


def detect_language(text: Column | str, dictionaries: dict[str, bytes], least_margin: float = 0.0) -> Column:
    """A struct of language and score for each whole text.

    The score runs from 0 to 1 with the margin, in bits a character, between the
    smallest output and the next. A text that is null or has no letter, or whose
    score is below least_margin, is "und".
    """

    @F.arrow_udf("language string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        coders = {language: compressor(d, 3, LANGUAGE_WINDOW) for language, d in dictionaries.items()}
        languages, scores = [], []
        for text in texts.to_pylist():
            best, score = "und", 0.0
            if coders and any(map(str.isalpha, text or "")):
                data = text.lower().encode()
                pieces = [data[i : i + LANGUAGE_WINDOW] for i in range(0, len(data), LANGUAGE_WINDOW)]
                sizes = {language: sum(len(c.compress(p)) for p in pieces) for language, c in coders.items()}
                (least, first), *others = sorted(((size, i) for i, size in enumerate(sizes.values())))
                score = 1.0 if not others else 1 - math.exp(-40 * (others[0][0] - least) / (len(data) + 20))
                best = list(sizes)[first] if score >= least_margin else "und"
            languages.append(best)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return detect(text)


class ToxicityModel:
    """Two dictionaries, and how much each combination of lengths speaks for toxicity.

    Both dictionaries end with the same ordinary text; one has toxic text before
    it, so that only what is toxic makes the lengths differ. A window is one
    word, because in longer ones the neighbours hide the difference. Its evidence
    is the log-odds of its own and its two compressed lengths. A text counts as toxic when the evidence
    of its distinct words adds up to the threshold.
    """

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.dictionaries = b" " * len(toxic) + ordinary, toxic + ordinary
        self.evidence: dict[tuple[int, int, int], float] = {}
        self.threshold = 0.0

    def lengths(self) -> Callable[[str], tuple[int, int, int]]:
        """A function from a word to its length and its two compressed lengths."""
        ordinary, toxic = (compressor(d, 8, 64).compress for d in self.dictionaries)

        def measure(word: str) -> tuple[int, int, int]:
            window = f" {word}".encode() * WRITTEN
            return len(word), len(ordinary(window)), len(toxic(window))

        return measure

    def weigher(self) -> Callable[[str], float]:
        """A function from a text to its evidence."""
        lengths = self.lengths()
        known: dict[str, float] = {}

        def weigh(word: str) -> float:
            weight = self.evidence.get(lengths(word), 0.0)
            weight = weight if weight > LEAST_EVIDENCE else 0.0
            if len(known) < KNOWN_WINDOWS:
                known[word] = weight
            return weight

        return lambda text: math.fsum(known[w] if w in known else weigh(w) for w in set(_WORDS.findall(text.lower())))

    def scorer(self) -> Callable[[str], float]:
        """A function from a text to a score from 0 to 1."""
        weigh = self.weigher()
        return lambda text: 1 / (1 + math.exp(min(self.threshold - weigh(text), 700.0)))


def beginnings(word: str) -> set[str]:
    """A word and its beginnings, each with the space before, that are long enough to tell something."""
    spaced = f" {word} "
    return {spaced[:n] for n in (*BEGINNINGS, len(spaced)) if BEGINNINGS[0] <= n <= len(spaced)}


def telling_beginnings(texts: list[tuple[int, set[str]]]) -> dict[str, float]:
    """Beginnings that stand in toxic texts far more often than in ordinary ones, with their G-test.

    texts holds (1 or 0, distinct words). What counts is the number of texts, not
    their share, so that a language with few toxic texts has its place too.
    """
    found, sizes = {0: Counter(), 1: Counter()}, Counter(label for label, _ in texts)
    for label, words in texts:
        found[label].update(set().union(*map(beginnings, words)))
    telling = {}
    for start, n in found[1].items():
        other = found[0][start]
        if n >= TELLING_TEXTS and (n + 0.5) / (sizes[1] + 1) > 8 * (other + 0.5) / (sizes[0] + 1):
            expected = (n + other) * sizes[1] / len(texts)
            test = 2 * (n * math.log(n / expected) + (other * math.log(other / (n + other - expected)) if other else 0.0))
            if test > TELLING:
                telling[start] = test
    return telling


def toxicity_dictionaries(texts: list[tuple[int, str]]) -> tuple[bytes, bytes]:
    """Ordinary text with a share of every ordinary sample, and the words of toxic samples that begin tellingly, the surest last."""
    split = [(label, _WORDS.findall(text.lower())) for label, text in texts]
    telling = telling_beginnings([(label, set(words)) for label, words in split])
    used, examples = Counter(), []
    for word in (w for label, words in split if label for w in words):
        held = [start for start in beginnings(word) if start in telling]
        if any(used[start] < EXAMPLES for start in held):
            used.update(held)
            examples.append((max(telling[start] for start in held), word))
    ordinary = [words for label, words in split if not label]
    share = ORDINARY_BYTES // len(ordinary) + 1
    common = " ".join(" ".join(words[:share])[:share] for words in ordinary)
    return f" {common}".encode()[:ORDINARY_BYTES], " ".join(word for _, word in sorted(examples)).encode()[-TOXIC_BYTES:]


def train_toxicity(sample: list[tuple[int, str]]) -> ToxicityModel | None:
    """Learn from (1 or 0, text) pairs: dictionaries from one half, evidence and threshold from the other.

    Texts that begin alike are taken for copies and count once. A false alarm
    weighs as much as FALSE_ALARM misses, because ordinary texts are far more
    frequent than in the sample. Without texts of both classes there is no model.
    """
    texts = list({(label, text[:40]): (label, text) for label, text in sample}.values())
    random.Random(7).shuffle(texts)
    learn, calibrate = texts[::2], texts[1::2]
    if min(len({label for label, _ in half}) for half in (learn, calibrate)) < 2:
        return None
    model = ToxicityModel(*toxicity_dictionaries(learn))
    lengths, found = model.lengths(), {0: Counter(), 1: Counter()}
    for label, text in calibrate:
        found[label].update(map(lengths, set(_WORDS.findall(text.lower()))))
    sizes = {label: found[label].total() for label in found}
    share = lambda x, label: (found[label][x] + 0.5) / (sizes[label] + 1)
    model.evidence = {x: math.log(share(x, 1) / share(x, 0)) for x in found[0] | found[1]}
    weigh = model.weigher()
    scored = [(weigh(text), label) for label, text in calibrate]
    steps = sorted({0.0, *(s for s, _ in scored)})
    middles = [(a + b) / 2 for a, b in zip(steps, steps[1:])]
    cost = lambda limit: sum((1 if label else FALSE_ALARM) * ((s >= limit) != label) for s, label in scored)
    model.threshold = min(middles, key=cost, default=1.0)
    return model


def toxicity_score(text: Column | str, model: ToxicityModel | None) -> Column:
    """A score from 0 to 1 for each whole text, 0.5 and more meaning toxic; 0 for null and empty texts and without a model."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scorer = model.scorer() if model else None
        return pa.array([scorer(t) if scorer and t else 0.0 for t in texts.to_pylist()], pa.float64())

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on a bounded sample of the documents that labels marks toxic (1) or not (0)."""
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    return train_toxicity(labelled_sample(docs, chosen))


def learn_languages(docs: DataFrame) -> dict[str, bytes]:
    """Dictionaries from a bounded sample of the documents whose lang is known."""
    return language_dictionaries(labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label"))))
