"""SimHash near-duplicate detection with pigeonring filtering.

Documents are linked where their 64-bit fingerprints differ in a few bits at
most. The fingerprint is a ring of four segments, and the allowed difference is
a budget of which every segment has an equal share. If a pair stays within the
budget, some segment starts a chain in which every prefix (one, two, three, four
consecutive segments) stays within the budget of its length. With 3 bits, the
first segment of such a chain is equal and the second differs in one bit at
most, so one of its halves is equal too: first segment and half make a join key
of 24 bits. Candidates under a key are pruned by the longer chains before whole
fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import free_name, sorted_groups
from strata.operators.components import connected_components
from strata.session import stable

SEGMENTS = 4
WIDTH = 64 // SEGMENTS
LARGE_BUCKET = 2048  # fingerprints under one key that are compared with each other directly


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, repeats count,
    and a text of fewer words is one shingle. A bit is set if more than half of
    the shingle hashes (XXH64, seed 42) have it. Null and wordless texts give 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        digest = xxhash.xxh64_intdigest
        out = np.zeros(len(texts), dtype=np.uint64)
        for i, text in enumerate(texts):
            words = text.encode().lower().split() if text else ()
            if not words:
                continue
            grams = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else (words,)
            hashes = np.fromiter((digest(b" ".join(g), 42) for g in grams), dtype=np.uint64)
            out[i] = _majority(hashes)
        return pd.Series(out.view(np.int64))

    return simhash(text)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, dtype=np.uint64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _keys(budget: int) -> list[Column]:
    """Join keys of a fingerprint ``f``: for each start of a chain, its first segment and a part of the second.

    The second segment holds at most ``budget * 2 // SEGMENTS`` differences, so
    one of one more parts of it is equal.
    """
    if budget >= SEGMENTS:
        raise ValueError(f"chains start with an equal segment only below {SEGMENTS} bits")
    parts = budget * 2 // SEGMENTS + 1
    keys = []
    for start in range(SEGMENTS):
        first = F.shiftrightunsigned("f", start * WIDTH).bitwiseAND(F.lit((1 << WIDTH) - 1))
        second = F.shiftrightunsigned("f", (start + 1) % SEGMENTS * WIDTH)
        for part in range(parts):
            low, high = part * WIDTH // parts, (part + 1) * WIDTH // parts
            piece = F.shiftrightunsigned(second, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            keys.append(F.shiftleft(first, WIDTH).bitwiseOR(piece) * 64 + F.lit(start * parts + part))
    return keys


def near_links(fingerprints: DataFrame, column: str, budget: int = 3) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``budget`` (0 to 3) bits.

    Returns links ``(a, b)`` that connect exactly what the full set of such
    pairs connects, but far fewer: under each join key, a fingerprint gets a
    link to one that it reaches there, directly or through others.
    """
    keyed = fingerprints.select(F.col(column).alias("f")).distinct().select("f", F.explode(F.array(*_keys(budget))).alias("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, ["key"]):
            if group.num_rows > 1:
                f = group.column("f").to_numpy().astype(np.int64).view(np.uint64)
                start = int(group.column("key")[0].as_py()) % 64 // (budget * 2 // SEGMENTS + 1)
                for i, j in _forest(f, start, budget):
                    a.append(f[i].view(np.int64))
                    b.append(f[j].view(np.int64))
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _within(x: np.ndarray, start: int, budget: int) -> np.ndarray:
    """Which differences ``x`` keep every chain from ``start`` within its share of the budget."""
    good, total = np.ones(x.shape, dtype=bool), np.zeros(x.shape, dtype=np.uint8)
    for length in range(1, SEGMENTS + 1):
        shift = np.uint64((start + length - 1) % SEGMENTS * WIDTH)
        total += np.bitwise_count((x >> shift) & np.uint64((1 << WIDTH) - 1)).astype(np.uint8)
        good &= total <= budget * length // SEGMENTS
        if not good.any():
            break
    return good


def _forest(f: np.ndarray, start: int, budget: int, bits: tuple[int, ...] = tuple(range(64))) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among the fingerprints of a key, as index arrays; at most a few per fingerprint.

    A large bucket is split again: two fingerprints within the budget agree in
    one of ``budget + 1`` parts of any set of bits, so each part's groups of
    equal value are taken in turn, down to the size that is compared directly.
    """
    if len(f) <= LARGE_BUCKET or len(bits) <= budget:
        for low in range(0, len(f), LARGE_BUCKET):
            rows = f[low : low + LARGE_BUCKET]
            close = _within(rows[:, None] ^ f[None, :], start, budget)
            i, j = np.nonzero(close)
            keep = i + low < j
            i, j = i[keep] + low, j[keep]
            if len(i):
                yield _spanning(i, j, len(f))
        return
    differing = int(np.bitwise_or.reduce(f ^ f[0]))
    bits = tuple(b for b in bits if differing >> b & 1)
    for part in range(budget + 1):
        own = bits[part :: budget + 1]
        value = f & np.uint64(sum(1 << b for b in own))
        order = np.argsort(value, kind="stable")
        edges = np.flatnonzero(np.diff(value[order])) + 1
        rest = tuple(b for b in bits if b not in own)
        for group in np.split(order, edges):
            if len(group) > 1:
                for i, j in _forest(f[group], start, budget, rest):
                    yield group[i], group[j]


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest node that it reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(n))
    return root[moved], moved


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, budget: int = 3) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns ``doc_id``, ``content`` (a hash that tells apart different texts
    under one id), the ``fingerprint`` as a signed number and ``component_id``,
    the smallest id of the group; null only if the whole group has no id.
    Documents without words link like any other. Other columns are ignored.
    """
    content = F.xxhash64(F.lit(7), text, F.col(text).isNull())
    marked = stable(docs.select(F.col(doc_id).alias("doc_id"), content.alias("content"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    roots = connected_components(near_links(marked, "fingerprint", budget))
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    linked = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    classes = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    member = linked.join(classes, "root").select("fingerprint", "component_id")
    return marked.join(member, "fingerprint").select("doc_id", "content", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, budget: int = 3) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id.

    Repeated rows, and groups without any id, keep one row too: of several
    contents under the smallest id that with the smallest hash.
    """
    groups = near_duplicates(docs, text, doc_id, shingle, budget)
    best = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # A group is known by its smallest id; groups without one by their fingerprint.
    nameless = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    chosen = best.groupBy("component_id", nameless.alias("nameless")).agg(F.min("content").alias("content"), F.count("*").alias("rows"))
    key, rows = free_name(docs, "chosen"), free_name(docs, "chosen_rows")
    chosen = stable(chosen.select(F.xxhash64("component_id", "content").alias(key), F.col("rows").alias(rows)))
    own = F.xxhash64(F.col(doc_id), F.xxhash64(F.lit(7), text, F.col(text).isNull()))
    kept = docs.withColumn(key, own).join(chosen, key)
    single = kept.where(F.col(rows) == 1).select(*docs.columns)
    if chosen.where(F.col(rows) > 1).isEmpty():
        return single
    return single.unionByName(kept.where(F.col(rows) > 1).dropDuplicates([key]).select(*docs.columns))
