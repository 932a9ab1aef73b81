"""Quality rules by distribution divergence.

A text in a natural language uses letters, spaces and marks, and the language's
most common words, about as often as other texts do. Both histograms of a
document are compared with those of its language by Jensen-Shannon distance. The
references of all languages, common words included, are counted over the whole
corpus. Texts that are too short for stable histograms are not judged by them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLASSES = ("lower", "upper", "digit", "blank", "stop", "other")
SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 100  # of each language, in its histogram
LEAST_WORDS = 50  # below this, a document is too short for its histograms
LEAST_REFERENCE = 5_000  # words of a language, below which its common words are not known well enough
# Limits for the distances, and for how much nearer the words of another language may be.
MOST_DISTANCE = {"classes": 0.25, "words": 0.49, "language": 0.05}

# Words are compared in lower case (A to Z) and without the marks around them.
_PLAIN = bytes(32 if chr(b) in ".,;:!?\"()" else b for b in range(256)).lower()
_IN_WORDS = np.array([b & 0xC0 != 0x80 and not bytes([b]).isspace() for b in range(256)], dtype=np.int64)


def class_of(c: str) -> int:
    """The place in ``CLASSES`` of a character, by its Unicode category."""
    kind = unicodedata.category(c)
    if kind in ("Lu", "Lt"):
        return 1
    if kind[0] in "LM":
        return 0
    if kind[0] == "N":
        return 2
    if kind[0] == "Z" or c.isspace():
        return 3
    return 4 if c in ".,;:'-\"!?()" else 5


@cache
def _class_table() -> np.ndarray:
    """The class of every code point."""
    return np.array([class_of(chr(point)) for point in range(0x110000)], dtype=np.int8)


def class_histogram(text: str) -> np.ndarray:
    """How many characters of each class a text has."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.bincount(_class_table()[points], minlength=len(CLASSES))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance between the distributions in the rows of ``p`` and ``q``: 0 to 1."""
    p, q = (x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300) for x in (p, q))
    m = (p + q) / 2

    def against(x: np.ndarray) -> np.ndarray:
        ratio = np.divide(x, m, out=np.ones(np.broadcast(x, m).shape), where=(x > 0) & (m > 0))
        return (x * np.log2(ratio)).sum(axis=-1)

    return np.sqrt(np.clip((against(p) + against(q)) / 2, 0, 1))


@dataclass
class Reference:
    """What is usual in a language: counts of character classes, of its common words, and of all others together."""

    classes: np.ndarray
    places: dict[bytes, int]
    words: np.ndarray

    def word_distance(self, words: list[bytes]) -> float:
        """How far a text's use of the common words is from the language's."""
        places = self.places
        counts = np.bincount([places[w] for w in words if w in places] or np.zeros(0, dtype=int), minlength=len(self.words))
        counts[-1] = len(words) - counts.sum()
        return float(jensen_shannon(counts, self.words))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, Reference]:
    """The reference of every language in the corpus, from one pass over all documents."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                classes[lang] = classes.get(lang, 0) + class_histogram(text)
                words.setdefault(lang, Counter()).update(text.encode().translate(_PLAIN).split())
        for lang, own in words.items():
            rows = [(-1 - i, b"", int(n)) for i, n in enumerate(classes[lang])] + [(0, word, n) for word, n in own.items()]
            for start in range(0, len(rows), 50_000):
                place, word, n = zip(*rows[start : start + 50_000])
                arrays = [pa.array([lang] * len(n)), pa.array(place, pa.int32()), pa.array(word, pa.binary()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "place", "word", "n"])

    counts = known.mapInArrow(count, "lang string, place int, word binary, n long").groupBy("lang", "place", "word").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang", (F.col("place") == 0).alias("is_word")).agg(F.sum("n").alias("total")).where("is_word")
    first = Window.partitionBy("lang", "place").orderBy(F.desc("n"), "word")
    usual = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= COMMON_WORDS)
    found: dict[str, dict] = {}
    for row in usual.select("lang", "place", "word", "n").collect():  # some hundred rows for each language
        found.setdefault(row.lang, {})[row.place, bytes(row.word)] = row.n
    references = {}
    for lang, _, total in totals.collect():
        words = sorted(word for place, word in found[lang] if place == 0)
        times = [found[lang][0, word] for word in words]
        classes = np.array([found[lang].get((-1 - i, b""), 0) for i in range(len(CLASSES))])
        references[lang] = Reference(classes, {word: i for i, word in enumerate(words)}, np.array([*times, total - sum(times)]))
    return references


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window which occurs more than once."""
    if len(words) < 4:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    mixed = np.sort(hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(0x9E3779B97F4A7C15) + (hashes[2:] ^ (hashes[2:] >> np.uint64(29))))
    if not (mixed[1:] == mixed[:-1]).any():  # equal windows have equal hashes
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered, repeated = Counter(windows), -1, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated += i + 2 - max(covered, i - 1)
            covered = i + 2
    return repeated


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          least_words: int = LEAST_WORDS, most_distance: dict[str, float] = MOST_DISTANCE, least_reference: int = LEAST_REFERENCE) -> DataFrame:
    """Measure every document and say whether it is kept.

    Documents of under ``least_words`` words, and those of whose words over half
    stand in repeated three-word windows, fail the base rules. Others are kept
    unless either histogram is too far from that of the document's language, or the
    words are clearly nearer to another language. Where the language is null or has
    fewer than ``least_reference`` words in the corpus, its common words are not
    known: then only the characters are judged, by the closest reference. A null
    text has no words. Without any language that is known, the base rules alone
    decide. Other columns are ignored.
    """
    references = {lang: r for lang, r in language_references(docs, text, lang).items() if r.words.sum() >= least_reference}
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept")

    def distances(text: str, lang: str | None) -> tuple[float | None, float | None, bool]:
        """Distances of characters and words from the language, and whether they are within the limits."""
        if not references:
            return None, None, True
        classes = class_histogram(text)
        if lang not in references:
            closest = min(float(jensen_shannon(classes, r.classes)) for r in references.values())
            return closest, None, closest <= most_distance["classes"]
        words = text.encode().translate(_PLAIN).split()
        by_class = float(jensen_shannon(classes, references[lang].classes))
        by_word = references[lang].word_distance(words)
        near = by_class <= most_distance["classes"] and by_word <= most_distance["words"]
        if near:
            near = all(r.word_distance(words) >= by_word - most_distance["language"] for other, r in references.items() if other != lang)
        return by_class, by_word, near

    def measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode()
                words, counts = data.split(), np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
                measured = (int(counts @ _IN_WORDS), int(counts[list(SYMBOLS)].sum()), repeated_lines(data), repeated_words(words))
                failed = len(words) < least_words or 100 * measured[3] > 50 * len(words)
                by_class, by_word, near = (None, None, False) if failed else distances(text, lang)
                rows.append((doc, len(words), *measured, failed, by_class, by_word, near))
            kinds = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, class_distance double, word_distance double, kept boolean"
    return docs.select(F.col(doc_id).cast("long"), F.col(lang), F.col(text)).mapInArrow(measure_all, schema)
