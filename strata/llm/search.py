"""Ranked lexical search for many items at once, by a search over two trees.

Documents and items are both rows of weights over the items' terms, and a score is
the product of two rows. Similar rows are gathered in nodes, and nodes in larger ones,
each with the largest weight of every term below it. The product of an item node's and
a document node's maxima bounds all scores between them, so if it is below the
weakest score that still counts for every item of the node, the pair is done with.
Only pairs of leaves that remain are scored. The result is exact.

Each task searches its own documents in blocks, and the best of all tasks are ranked.
A small part of the documents is searched first, so that every task starts with scores
to beat. Documents are reduced beforehand to the terms that items hold; the items
themselves are the query set, and are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stable

ITEM_BLOCK = 4096  # items searched for in one pass
CELLS = 1 << 23  # weights held at once in a task
LEAF, FAN = 16, 4  # rows of a leaf; nodes of a larger node
FIRST = 64  # one document in so many is searched first

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split()


def _bytes(column: pa.Array) -> Iterator[bytes]:
    """Texts in UTF-8; empty for null."""
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column)


@dataclass
class Node:
    """Rows ``start`` to ``end`` of a matrix and the largest weight of each column among them."""

    start: int
    end: int
    peak: np.ndarray
    parts: list["Node"]


def tree(rows: np.ndarray) -> tuple[np.ndarray, Node]:
    """Order rows so that similar ones are neighbours, and gather them in nodes; returns the order too."""
    strongest = rows.argmax(axis=1)
    order = np.lexsort((-rows[np.arange(len(rows)), strongest], strongest))
    starts = range(0, len(rows), LEAF)
    nodes = [Node(i, min(i + LEAF, len(rows)), rows[order[i : i + LEAF]].max(axis=0), []) for i in starts]
    while len(nodes) > 1:
        groups = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = [Node(g[0].start, g[-1].end, np.max([part.peak for part in g], axis=0), g) for g in groups]
    return order, nodes[0]


class Ranking:
    """The best documents of each item so far: highest score first, then lowest id."""

    def __init__(self, items: np.ndarray, to_beat: np.ndarray, k: int) -> None:
        self.order, self.root = tree(items)
        self.items, self.k = items[self.order], k
        self.weakest = np.maximum(to_beat[self.order], 1.0)  # scores are whole numbers above 0
        self.best: list[list[tuple[float, int]]] = [[] for _ in items]

    def search(self, docs: np.ndarray, ids: np.ndarray) -> None:
        """Take in a block of documents, given by the weights of their terms."""
        order, root = tree(docs)
        docs, ids = docs[order], ids[order]
        pairs = [(self.root, root)]
        while pairs:
            item, doc = pairs.pop()
            if item.peak @ doc.peak < self.weakest[item.start : item.end].min():
                continue
            if not item.parts and not doc.parts:
                self._score(item, docs[doc.start : doc.end], ids[doc.start : doc.end])
            elif doc.parts and (not item.parts or doc.end - doc.start >= item.end - item.start):
                bounds = [item.peak @ part.peak for part in doc.parts]
                pairs += [(item, doc.parts[i]) for i in np.argsort(bounds)]  # the most promising part is next
            else:
                pairs += [(part, doc) for part in item.parts]

    def _score(self, item: Node, docs: np.ndarray, ids: np.ndarray) -> None:
        scores = self.items[item.start : item.end] @ docs.T
        for row in np.flatnonzero((scores >= self.weakest[item.start : item.end, None]).any(axis=1)):
            at = item.start + row
            found = np.flatnonzero(scores[row] >= self.weakest[at])
            best = self.best[at] + [(-scores[row, i], int(ids[i])) for i in found]
            self.best[at] = best = sorted(best)[: self.k]
            if len(best) == self.k:
                self.weakest[at] = max(self.weakest[at], -best[-1][0])

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """(place of the item, document, score) of what was found."""
        for at, best in enumerate(self.best):
            for score, doc in best:
                yield int(self.order[at]), doc, int(-score)


def _reduced(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds the items' terms, by their places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in _bytes(batch.column(1)):
                words = terms_of(text)
                held = Counter(filter(None, map(place.get, words)))
                lengths.append(len(words))
                terms.append(list(held))
                times.append(list(held.values()))
            arrays = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "length", "terms", "times"])

    return docs.mapInArrow(count, "doc long, length long, terms array<int>, times array<long>")


def _found(docs: DataFrame, items: np.ndarray, weights: np.ndarray, to_beat: np.ndarray, mean: tuple[int, int], k: int) -> DataFrame:
    """The best documents for each item within every partition: (item, doc, score)."""
    n_docs, n_terms = mean
    width = len(weights)
    block = max(LEAF, CELLS // width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(items, to_beat, k)
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                ids, lengths = (part.column(i).to_numpy() for i in (0, 1))
                row = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                term, times = (part.column(i).flatten().to_numpy() for i in (2, 3))
                # 75 for an empty document, 100 for one of mean length.
                norm = 75 + 25 * lengths * n_docs // n_terms
                dense = np.zeros((len(ids), width))
                dense[row, term] = 1_000_000_000 * times // (1000 * times + 12 * norm[row])
                ranking.search(dense, ids)
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "doc", "score"), row)) for row in ranking.rows()], schema)

    schema = pa.schema([("item", pa.int32()), ("doc", pa.int64()), ("score", pa.int64())])
    return docs.mapInArrow(search, "item int, doc long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, queries: list[list[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents for each list of terms, as (item, rank, doc, score)."""
    place = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}), start=1)}  # place 0 stays free
    reduced = stable(_reduced(docs, place))
    n_docs, n_terms = reduced.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(place) + 1)
    for term, df in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the items' terms
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    items = np.zeros((len(queries), len(weights)))
    for i, query in enumerate(queries):
        for term, times in Counter(query).items():
            items[i, place[term]] = times * weights[place[term]]
    mean = (n_docs, max(n_terms, 1))
    holding = reduced.where(F.size("terms") > 0)
    to_beat = np.zeros(len(queries))
    first = _ranked(_found(holding.where(F.pmod(F.xxhash64("doc"), F.lit(FIRST)) == 0), items, weights, to_beat, mean, k), k)
    for item, score in first.where(F.col("rank") == k).select("item", "score").collect():  # one row for an item
        to_beat[item] = score
    return _ranked(_found(holding, items, weights, to_beat, mean, k), k)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Rank documents for each item: (item_id, rank, doc_id, score), scores above 0 only.

    ``docs`` has the columns doc_id (long) and text, ``items`` item_id and text; others
    are ignored. A term counts for more the fewer documents hold it, the more often the
    document and the item do, and the shorter the document is. Equal scores are ranked
    by document id, null first. Null texts hold no terms. The texts of items with the
    same id are searched for as one.
    """
    spark = docs.sparkSession
    lowest = F.lit(-(2**63)).cast("long")
    texts = docs.select(F.coalesce("doc_id", lowest).alias("doc"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    grouped = stable(items.groupBy("item_id").agg(F.array_sort(F.collect_list("text")).alias("texts")))
    blocks = max(1, math.ceil(grouped.count() / ITEM_BLOCK))
    result = None
    for block in range(blocks):
        rows = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        queries = [[term for text in row.texts for term in terms_of(text.encode())] for row in rows]
        if not any(queries):
            continue
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item int, item_id {kind}")
        ranked = _search_block(texts, queries, k).join(F.broadcast(ids), "item")
        ranked = ranked.select("item_id", "rank", F.nullif("doc", lowest).alias("doc_id"), "score")
        result = ranked if result is None else result.unionByName(ranked)
    return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long") if result is None else result
