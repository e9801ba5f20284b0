"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations, with verified pairs.

A hash function multiplies a vector by random signs and a Hadamard transform, three times over, and takes the axis
that the result lies closest to. A table's bucket joins several functions. A vector lives in one bucket of each
table and also probes the next likely one. All pairs that meet are verified by their cosine in double precision. A pair
counts in the first bucket where it meets, so links are exact counts and no list of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import checkpoint_dir

COSINE = 0.95
#: Expected share of the pairs just at the threshold that meet in some table.
RECALL = 0.999
#: Rows of a bucket that are compared in one block; larger buckets are cut into blocks, which meet two at a time.
BLOCK = 1000


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of two."""
    for flip in signs:
        x, step = x * flip, 1
        while step < x.shape[1]:
            y = x.reshape(len(x), -1, 2, step)
            x = np.stack((y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]), axis=2).reshape(len(x), -1)
            step *= 2
    return x


def _closest(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closest axis of each row with its sign, the second closest, and how much closer the first is."""
    y = _rotated(x, signs)
    size, rows = np.abs(y), np.arange(len(y))
    best = size.argmax(axis=1)
    top = size[rows, best]
    size[rows, best] = -1
    second = size.argmax(axis=1)
    axis = lambda i: 2 * i + (y[rows, i] < 0)
    return axis(best), axis(second), top - size[rows, second]


def _signs(width: int, tables: int, functions: int) -> np.ndarray:
    return np.random.default_rng(7).choice([-1.0, 1.0], (tables, functions, 3, width))


def _codes(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Bucket numbers by row, table, and 0 for the home bucket or 1 for the probed one."""
    out = np.zeros((len(x), len(signs), 2), dtype=np.int64)
    for t, table in enumerate(signs):
        first, second, gap = (np.stack(z, axis=1) for z in zip(*(_closest(x, s) for s in table), strict=True))
        probe, rows = first.copy(), np.arange(len(x))
        unsure = gap.argmin(axis=1)
        probe[rows, unsure] = second[rows, unsure]
        places = (2 * x.shape[1]) ** np.arange(len(table), dtype=np.int64)
        out[:, t, 0], out[:, t, 1] = first @ places, probe @ places
    return out


def plan(rows: int, width: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Tables and functions per table: buckets keep their size as rows grow, and tables make up for the recall."""
    functions = max(1, round(math.log(max(rows, 2)) / math.log(2 * width)))
    rng = np.random.default_rng(11)
    a, b = rng.normal(size=(2, 4000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    signs = _signs(width, 1, functions)
    met = _met(_codes(a, signs), _codes(b, signs)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - min(met, 0.999))))), functions


def _met(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By pair and table, whether one's home bucket is the other's home or probed one."""
    return (a[..., 0] == b[..., 0]) | (a[..., 0] == b[..., 1]) | (a[..., 1] == b[..., 0])


def _unit(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, padded to ``width``, and the rows that have one."""
    out, good = np.zeros((len(column), width)), np.zeros(len(column), dtype=bool)
    for i, v in enumerate(column):
        if v.is_valid and v.values.null_count == 0 and 0 < len(v.values) <= width:
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x = x / top
                out[i, : len(x)], good[i] = x / np.sqrt(x @ x), True
    return out, good


def _placed(width: int, tables: int, functions: int):
    """A row for every bucket that a vector lives in or probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = _signs(width, tables, functions)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                x, good = _unit(part.column("v"), width)
                rows = np.flatnonzero(good)
                codes = _codes(x[rows], signs)
                flat = codes.reshape(len(rows), -1)
                kept = part.take(pa.array(rows))
                for t in range(tables):
                    for side in range(2):
                        yield pa.RecordBatch.from_arrays(
                            [kept.column("id"), kept.column("v"), pa.array([r.tobytes() for r in flat], pa.binary()),
                             pa.array(np.full(len(rows), t, np.int32)), pa.array(codes[:, t, side])],
                            names=["id", "v", "codes", "t", "bucket"])
    return run


def _pairs(x: np.ndarray, starts: np.ndarray, ends: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs within each block: small blocks row against row at growing distance, large ones as a matrix."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = ends - starts <= 16
    end_of = np.repeat(np.where(small, ends, 0), ends - starts)
    for step in range(1, 16):
        i = np.flatnonzero(np.arange(len(x)) + step < end_of)
        near = np.einsum("ij,ij->i", x[i], x[i + step]) >= cosine
        a.append(i[near])
        b.append(i[near] + step)
    for s, e in zip(starts[~small], ends[~small], strict=True):
        i, j = np.nonzero(np.triu(x[s:e] @ x[s:e].T >= cosine, 1))
        a.append(i + s)
        b.append(j + s)
    return np.concatenate(a), np.concatenate(b)


def _linked(width: int, cosine: float):
    """Links and a connected partner for the vectors of whole blocks; the last, unfinished block waits for more."""
    def found(t: pa.Table) -> pa.RecordBatch:
        ids, table, bucket = (t.column(c).to_numpy() for c in ("id", "t", "bucket"))
        part, low, high = (t.column(c).to_numpy() for c in ("part", "low", "high"))
        x, _ = _unit(t.column("v").combine_chunks(), width)
        codes = np.frombuffer(b"".join(t.column("codes").to_pylist()), np.int64).reshape(len(ids), -1, 2)
        key = np.stack((table, bucket, low, high))
        starts = np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(axis=0))))
        a, b = _pairs(x, starts, np.append(starts[1:], len(ids)), cosine)
        whole = np.minimum(part[a], part[b]) == low[a]
        whole &= (np.maximum(part[a], part[b]) == high[a]) & (ids[a] != ids[b])
        a, b = a[whole], b[whole]
        met = _met(codes[a], codes[b])
        first = met.argmax(axis=1)
        p, q, rows = codes[a, first], codes[b, first], np.arange(len(a))
        homes = np.stack((np.where((p[:, 0] == q[:, 0]) | (p[:, 0] == q[:, 1]), p[:, 0], 2**62),
                          np.where(q[:, 0] == p[:, 1], q[:, 0], 2**62))) if len(rows) else np.zeros((2, 0))
        new = met.any(axis=1) & (first == table[a]) & (homes.min(axis=0) == bucket[a])
        a, b = a[new], b[new]
        links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])],
                                          names=["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4 * BLOCK):
                new = pa.Table.from_batches([batch.slice(at, 4 * BLOCK)])
                held = pa.concat_tables([held, new]) if held is not None else new
                key = np.stack([held.column(c).to_numpy() for c in ("t", "bucket", "low", "high")])
                other = np.flatnonzero((key != key[:, -1:]).any(axis=0))
                cut = int(other[-1]) + 1 if len(other) else 0
                if cut:
                    yield found(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield found(held)
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and group them by links.

    Returns, for each id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id of its group)
    and ``kept`` (whether that is its own). Vectors that are null, empty or all zero, or that hold null, infinite or
    NaN components, link with nothing. Rows that repeat an id count as one vector, the largest; rows without an id
    are left out. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    one = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).filter("id is not null")
           .groupBy("id").agg(F.max("v").alias("v")))
    rows, widest = one.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = 1 << max(1, math.ceil(math.log2(max(2, widest or 2))))
    tables, functions = plan(rows, width, cosine, recall)
    kind = one.schema["v"].dataType.simpleString()
    placed = one.mapInArrow(_placed(width, tables, functions), f"id long, v {kind}, codes binary, t int, bucket long")
    large = (one.mapInArrow(_placed(width, tables, functions), f"id long, v {kind}, codes binary, t int, bucket long")
             .groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > BLOCK))
    parts = F.coalesce(F.ceil(F.col("held") / BLOCK), F.lit(1)).cast("int")
    blocks = (placed.join(large, ["t", "bucket"], "left").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "v", "codes", "t", "bucket", "part", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))
    by = ["t", "bucket", "low", "high"]
    found = (blocks.repartition(*by).sortWithinPartitions(*by)
             .mapInArrow(_linked(width, cosine), "id long, links long, root long").checkpoint())
    label = component_labels(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (one.select("id").join(links, "id", "left").join(label, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("label", "id").alias("component_id"),
                    (F.coalesce("label", "id") == F.col("id")).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all rows of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
