"""Embedding near-duplicates by spherical-cap filters.

A filter is a direction, and a vector passes it if their product exceeds a
threshold: the vector lies in the filter's cap. Vectors at a small angle share
caps, others hardly do. The directions are products of small random codes: a
direction joins one code word for each part of the coordinates, so the caps of a
vector are decoded from the products with few words instead of being tried one by one.
Vectors meet by the filters they share, and exact cosines decide. To each meeting
a vector sends a short sketch only, the signs of its products with random
directions; whole vectors follow where sketches are alike.

The caps of each label follow its own number of vectors, so that a cap holds about
a hundred unrelated vectors at any size. Smaller caps are shared less often, so
larger labels get more codes: as many as keep the share of missed pairs at the
cosine limit the same. A label for which caps save little has a single one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import sorted_groups
from strata.operators.components import connected_components
from strata.operators.running import bounded_broadcast
from strata.session import stable

CAP_ROWS = 128  # unrelated vectors in a cap, at most, on average
CAPS_PER_CODE = 0.25  # that a vector passes, on average; caps of one code often come together
MISSED = 0.0005  # share of the pairs at the cosine limit that have no cap in common
WORTH = 0.125  # share of a label's comparisons that caps may leave
BLOCK = 2048  # vectors of a cap that one task compares at once
SKETCH_BITS = 256
UNLIKE = 1e-9  # share of the pairs at the cosine limit whose sketches differ too much
MEETING = ["label", "cap", "low", "high"]  # what vectors that are compared have in common


def cap_shares(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles from 0 to a right angle, and the share of the sphere within each of them around a direction."""
    angles = np.linspace(0, np.pi / 2, 1 << 17)
    ring = np.sin(angles) ** (dimensions - 2)
    within = np.concatenate([[0], np.cumsum(ring[1:] + ring[:-1])])
    return angles, within / within[-1] / 2


class CapFilters:
    """Random product codes over vectors of a given length, with caps that each hold a share of the sphere."""

    def __init__(self, dimensions: int, share: float, codes: int, seed: int = 3) -> None:
        draw = np.random.default_rng([seed, dimensions])
        self.half = dimensions // 2
        self.words = max(2, round((CAPS_PER_CODE / share) ** 0.5))
        self.codes = []
        for _ in range(codes):
            mixed = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
            left, right = (draw.standard_normal((self.words, k)) for k in (self.half, dimensions - self.half))
            scale = [(k / dimensions) ** 0.5 for k in (self.half, dimensions - self.half)]
            left, right = (s * w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-9) for s, w in zip(scale, (left, right)))
            self.codes.append((mixed, left, right))
        angles, shares = cap_shares(dimensions)
        self.threshold = math.cos(np.interp(share, shares, angles))

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each unit vector passes, ascending."""
        who, which = [], []
        for c, (mixed, left, right) in enumerate(self.codes):
            turned = vectors @ mixed
            by_left, by_right = turned[:, : self.half] @ left.T, turned[:, self.half :] @ right.T
            # Only words that pass with their best partner are tried with all others.
            vector, first = np.nonzero(by_left + by_right.max(axis=1, keepdims=True) > self.threshold)
            step = max(1, 2_000_000 // self.words)
            for v, i in ((vector[k : k + step], first[k : k + step]) for k in range(0, len(vector), step)):
                row, second = np.nonzero(by_left[v, i][:, None] + by_right[v] > self.threshold)
                who.append(v[row])
                which.append((c * self.words + i[row]) * self.words + second)
        if not who:
            return [np.zeros(0, dtype=np.int64)] * len(vectors)
        who, which = np.concatenate(who), np.concatenate(which)
        ends = np.cumsum(np.bincount(who, minlength=len(vectors)))
        return np.split(which[np.lexsort([which, who])], ends[:-1])


def fit_caps(dimensions: int, rows: int, cosine: float) -> tuple[float, int] | None:
    """The share of the sphere in a cap and the number of codes for a label of so many vectors.

    Codes miss a pair independently, whatever its place on the sphere, so the
    share that one code misses, measured on random pairs at the cosine limit,
    tells how many are needed. None if more than the share ``WORTH`` of all comparisons
    were left, as each cap of a vector also costs a row to send.
    """
    angles, shares = cap_shares(dimensions)
    # Caps narrower than the limit's own angle would only miss pairs: so many vectors link anyway.
    share = max(CAP_ROWS / rows, float(np.interp(math.acos(min(cosine, 1.0)), angles, shares)))
    if share >= WORTH:
        return None
    tried, pairs = 12, 500
    x, y = np.random.default_rng(dimensions).standard_normal((2, pairs, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = cosine * x + max(0.0, 1 - cosine**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    filters = CapFilters(dimensions, share, tried)
    met = sum(len(np.unique(np.intersect1d(a, b) // filters.words**2)) for a, b in zip(filters.decode(x), filters.decode(y)))
    missed = min(max(1 - met / (tried * pairs), 1e-9), 1 - 1e-9)
    codes = math.ceil(math.log(MISSED) / math.log(missed))
    return (share, codes) if codes * CAPS_PER_CODE * share < WORTH else None


def sketch_limit(cosine: float) -> int:
    """Number of bits in which the sketches of a pair at the cosine limit may differ.

    Each bit differs with the chance of a random plane to part the two vectors.
    """
    parted = math.acos(max(-1.0, min(cosine, 1.0))) / math.pi
    chances = [math.comb(SKETCH_BITS, k) * parted**k * (1 - parted) ** (SKETCH_BITS - k) for k in range(SKETCH_BITS + 1)]
    beyond = 0.0
    for k in range(SKETCH_BITS, 0, -1):
        beyond += chances[k]
        if beyond > UNLIKE:
            return k
    return 0


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors ``(vec_id, embedding, label)`` of equal label by cosine, in double precision.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked to
    it directly), ``component_id`` (smallest id reachable) and ``kept``. Null,
    empty and zero vectors, those with null or non-finite components, and rows
    without a label link with nothing; so do vectors of different length.
    Repeated vectors are compared once and counted as often as they occur.
    """
    usable = F.expr("label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)")
    # Of a single component only the sign counts.
    sign = F.transform("embedding", F.signum).cast(vectors.schema["embedding"].dataType)
    direction = F.when(F.size("embedding") == 1, sign).otherwise(F.col("embedding"))
    marked = vectors.select("vec_id", F.col("label"), F.when(usable, direction).alias("v"))
    # Two hashes stand for a vector and its label where results are joined back.
    key = [F.xxhash64(F.lit(i), "label", "v").alias(f"key{i}") for i in range(2)]
    distinct = stable(
        marked.where("v IS NOT NULL").groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), *key, "vec_id", "copies", F.xxhash64("label", F.size("v")).alias("label"), "v")
    )
    # Sizes are rounded up to powers of 2, so that labels of similar size have the same filters.
    many = distinct.groupBy("label").agg(F.count("*").alias("n"), F.first(F.size("v")).alias("length")).where(F.col("n") > 4 * CAP_ROWS)
    many = many.select(F.col("label").alias("l"), "length", F.ceil(F.log2("n")).cast("int").alias("level"))
    fitted = {(r.length, r.level): fit_caps(r.length, 2**r.level, cosine) for r in many.select("length", "level").distinct().collect()}
    levelled = distinct.join(bounded_broadcast(many.select("l", "level")), F.col("label") == F.col("l"), "left").select("node", "label", "v", F.coalesce("level", F.lit(0)).alias("level"))

    capped = stable(levelled.mapInArrow(_decode(fitted), "node long, label long, sketch binary, caps array<int>"))
    entries = capped.select("node", "label", "sketch", "caps", F.posexplode("caps").alias("place", "cap"))
    entries = entries.withColumn("earlier", F.expr("slice(caps, 1, place)"))
    sizes = entries.groupBy("label", "cap").count()
    large = sizes.where(F.col("count") > BLOCK).select(F.col("label").alias("l"), F.col("cap").alias("c"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = entries.join(bounded_broadcast(large), (F.col("label") == F.col("l")) & (F.col("cap") == F.col("c")), "left")
    # The vectors of a large cap are dealt into blocks, and each pair of blocks meets in a task of its own.
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("label", "cap", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "sketch", "earlier")
    alike = stable(
        dealt.repartition(*MEETING).sortWithinPartitions(*MEETING)
        .mapInArrow(_sift(sketch_limit(cosine)), "label long, cap int, low int, high int, own int, node long, earlier array<int>")
    )
    needed = distinct.join(bounded_broadcast(alike.select("node").distinct()), "node", "leftsemi").select("node", "copies", "v")
    found = stable(alike.join(needed, "node").repartition(*MEETING).sortWithinPartitions(*MEETING).mapInArrow(_compare(cosine), "node long, links long, root long"))

    roots = connected_components(found.where("node <> root"), "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(roots, "node", "left").select("key0", "key1", "vec_id", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    classes = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    told = known.join(classes, "root").select("key0", "key1", "n_links", "component_id")
    linked = marked.where("v IS NOT NULL").select("vec_id", *key).join(told, ["key0", "key1"]).select("vec_id", "n_links", "component_id")
    alone = marked.where("v IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit vectors in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _decode(fitted: dict[tuple[int, int], tuple[float, int] | None]):
    """Attach to each vector its sketch and the filters that it passes.

    ``fitted`` has share and codes by length and level; without them, all pass filter 0.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[tuple[int, int], CapFilters] = {}
        planes: dict[int, np.ndarray] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                kinds = np.stack([pc.list_value_length(batch.column("v")).to_numpy(), batch.column("level").to_numpy()], axis=1)
                for kind in map(tuple, np.unique(kinds, axis=0).tolist()):
                    chosen = batch.filter(pa.array((kinds == kind).all(axis=1)))
                    x = _units(chosen.column("v"))
                    length = kind[0]
                    if length not in planes:
                        planes[length] = np.random.default_rng([7, length]).standard_normal((length, SKETCH_BITS))
                    sketches = [row.tobytes() for row in np.packbits(x @ planes[length] > 0, axis=1)]
                    if not fitted.get(kind):
                        caps = [[0]] * len(x)
                    else:
                        if kind not in filters:
                            filters[kind] = CapFilters(length, *fitted[kind])
                        caps = filters[kind].decode(x)
                    yield pa.RecordBatch.from_arrays(
                        [chosen.column("node"), chosen.column("label"), pa.array(sketches, pa.binary()), pa.array(caps, pa.list_(pa.int32()))],
                        ["node", "label", "sketch", "caps"],
                    )

    return decode


def _met_earlier(earlier: pa.ChunkedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the rows ``left`` share an earlier filter with which of the rows ``right``."""
    passed = earlier.combine_chunks()
    row = np.repeat(np.arange(len(passed)), pc.list_value_length(passed).to_numpy())
    names, place, times = np.unique(passed.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    passes = np.zeros((len(passed), len(shared)), dtype=np.float32)
    some = times[place] > 1
    passes[row[some], np.searchsorted(shared, place[some])] = 1
    return passes[left] @ passes[right].T > 0


def _sift(limit: int):
    """Keep the vectors of each meeting that have a partner with a sketch within ``limit`` bits.

    A pair counts under the first filter that both pass, so it keeps its vectors there only.
    """

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for group in sorted_groups(batches, MEETING):
            own, low, high = group.column("own").to_numpy(), group.column("low")[0].as_py(), group.column("high")[0].as_py()
            left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
            if group.num_rows < 2 or not len(left) or not len(right):
                continue
            bits = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint8).reshape(group.num_rows, -1)
            signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
            near = signs[left] @ signs[right].T >= SKETCH_BITS - 2 * limit
            if low == high:
                np.fill_diagonal(near, False)
            across, down = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(across):
                continue
            near, left, right = near[np.ix_(across, down)], left[across], right[down]
            some = np.union1d(left, right)
            group = group.drop_columns("sketch").take(some)
            left, right = np.searchsorted(some, left), np.searchsorted(some, right)
            new = near & ~_met_earlier(group.column("earlier"), left, right)
            kept = np.union1d(left[new.any(axis=1)], right[new.any(axis=0)])
            held.append(group.take(kept))
            rows += len(kept)
            if rows > 10_000:
                yield from pa.concat_tables(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches()

    return sift


def _compare(cosine: float):
    """Compare the vectors of each cap, or of two blocks of a large one.

    A pair counts under the first filter that both pass and nowhere else, so
    links are summed up without listing pairs. Each vector also gets the
    smallest node that it reaches here.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, links, roots, held = [], [], [], 0
        for group in sorted_groups(batches, MEETING):
            if group.num_rows < 2:
                continue
            x = _units(group.column("v").combine_chunks())
            node, copies, own = (group.column(c).to_numpy() for c in ("node", "copies", "own"))
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            if group.column("low")[0] != group.column("high")[0]:
                near &= own[:, None] != own[None, :]
            if not near.any():
                continue
            every = np.arange(len(x))
            new = near & ~_met_earlier(group.column("earlier"), every, every)
            root = node.copy()
            while True:
                reached = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (reached == root).all():
                    break
                root = reached
            some = near.any(axis=1)
            nodes.append(node[some])
            links.append((new @ copies)[some])
            roots.append(root[some])
            held += int(some.sum())
            if held > 50_000:
                yield _rows(nodes, links, roots)
                nodes, links, roots, held = [], [], [], 0
        if nodes:
            yield _rows(nodes, links, roots)

    return compare


def _rows(*columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], ["node", "links", "root"])
