"""Score documents by cross-entropy difference between a target and a background language model.

Both are bigram models over every word that either has read. They are smoothed alike, so their per-word losses differ
only by what they have read. The score of a text is its mean loss under the target model less that under the
background model: the lower, the more it is like the target.

No task holds a whole model. Texts are stored in chunks of about 1.5 million words. Each chunk sends its distinct words
and bigrams, counted for both models, to the parts of the hash range; a part adds up what all chunks sent and answers
each of them with the totals of its own words and bigrams. Parts grow in number with the corpus, and a frequent word
comes once from each chunk. A target that is part of the corpus is named by ids, so that its texts are neither moved nor
sent a second time.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .wordhash import batch_words, mix

#: Weight of the bigram estimate; the rest goes to single words.
BIGRAM_WEIGHT = 0.7
#: Words of a chunk, give or take a text.
CHUNK = 3 << 19
#: Words of the corpus for each part of the hash range.
PART = 1 << 20
#: Stands before the first word of each text. Hashes of words are odd and larger, those of bigrams even.
_START = np.ones(1, np.uint64)


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values before their second bytes, and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw, n * width, codec="zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words in the chunk's own sorted vocabulary, each text after a 0."""
    task, made = TaskContext.get().partitionId() << 32, 0
    ids, parts, held = [], [], 0

    def chunk() -> pa.RecordBatch:
        read = np.concatenate(parts)
        parts.clear()
        words, numbers = np.unique(read, return_inverse=True)
        own = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array([task + made]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), pa.array([len(words)]),
             pa.array([_packed(np.diff(words, prepend=np.uint64(0)))]), pa.array([len(numbers)]), pa.array([_packed(numbers.astype(np.uint32))])],
            names=["chunk", "ids", "n_known", "known", "n_read", "read"])

    for batch in batches:
        first = 0
        for row, h in batch_words(batch.column("text"), lower=True):
            parts += [_START, h | np.uint64(1)]
            held += len(h) + 1
            if held >= CHUNK or row == batch.num_rows - 1:
                ids.append(batch.column("id").slice(first, row + 1 - first))
                first = row + 1
            if held >= CHUNK:
                yield chunk()
                ids, parts, held, made = [], [], 0, made + 1
    if parts:
        yield chunk()


class _Grams:
    """Words and bigrams of a stored chunk, in the order of their hashes."""

    def __init__(self, n_known: int, known: bytes, n_read: int, read: bytes):
        words = np.cumsum(_unpacked(known, n_known, np.uint64), dtype=np.uint64)
        self.read = _unpacked(read, n_read, np.uint32).astype(np.int64)
        self.at = np.flatnonzero(self.read)
        #: The text that each word stands in.
        self.text = np.cumsum(self.read == 0)[self.at] - 1
        pairs, self.pair = np.unique(self.read[self.at - 1] * n_known + self.read[self.at], return_inverse=True)
        self.before, self.word = np.divmod(pairs, n_known)
        both = mix(words[self.before] * np.uint64(0xD6E8FEB86659FD93) + words[self.word]) & ~np.uint64(1)
        keys = np.concatenate((words, both))
        self.order = np.argsort(keys)
        self.keys, self.n_known = keys[self.order], n_known

    def counts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the marked texts hold each, and how often a word follows it there."""
        held = np.bincount(self.pair[texts[self.text]], minlength=len(self.word))
        words, led = (np.bincount(x, held, self.n_known).astype(np.int64) for x in (self.word, self.before))
        return np.concatenate((words, held))[self.order], np.concatenate((led, np.zeros_like(held)))[self.order]


_STORED = ("n_known", "known", "n_read", "read")


#: Counts of the background and of the target: how often each word or bigram was read, and how often a word followed it.
_COUNTS = ("held", "target_held", "led", "target_led")


def _sent(parts: int):
    """The counts of each chunk, cut by the parts of the hash range."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)

    def run(texts: pa.Table, chosen: pa.Table) -> pa.Table:
        (row,) = texts.select(("chunk", "target", *_STORED)).to_pylist()
        grams, marked = _Grams(*(row[c] for c in _STORED)), np.zeros(len(texts.column("ids")[0]), bool)
        for places in chosen.column("places").to_pylist():
            marked[places] = True
        counts = dict(zip(("held", "led"), grams.counts(np.full(len(marked), not row["target"])), strict=True))
        counts |= zip(("target_held", "target_led"), grams.counts(marked), strict=True)
        cuts = [0, *np.searchsorted(grams.keys, edges).tolist(), len(grams.keys)]
        cut = lambda x: pa.array([_packed(x[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
        steps = np.diff(grams.keys, prepend=np.uint64(0))
        starts = [a for a in cuts[:-1] if a < len(steps)]
        steps[starts] = grams.keys[starts]
        return pa.table([pa.array(np.arange(parts)), pa.array([row["chunk"]] * parts), pa.array([row["target"]] * parts),
                         pa.array(np.diff(cuts)), cut(steps), *(cut(counts[c]) for c in _COUNTS)],
                        names=["part", "chunk", "target", "n", "steps", *_COUNTS])
    return run


def _answered(table: pa.Table) -> pa.Table:
    """Totals of one part of the hash range for each chunk of documents: first the background's, then the target's."""
    rows = table.to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(r["steps"], r["n"], np.uint64), dtype=np.uint64) for r in rows])
    known, number = np.unique(keys, return_inverse=True)
    total = np.stack([np.bincount(number, np.concatenate([_unpacked(r[c], r["n"], np.int64) for r in rows]), len(known))
                      for c in _COUNTS]).astype(np.int64)
    words = total[:2, (known & np.uint64(1)).astype(bool)]
    sums = [int((words.sum(axis=0) > 0).sum()), *words.sum(axis=1).tolist()]
    ends, out = np.cumsum([r["n"] for r in rows]), []
    for r, end in zip(rows, ends.tolist(), strict=True):
        if not r["target"]:
            own = total[:, number[end - r["n"] : end]]
            out.append((r["chunk"], r["part"], r["n"], _packed(own.ravel()), *sums))
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["chunk", "part", "n", "totals", "n_words", "background", "target"]
    return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names=names)


def _scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Number of words and score of each text of a chunk of documents."""
    (row,) = texts.select(("target", *_STORED)).to_pylist()
    ids = texts.column("ids").combine_chunks().flatten()
    if row["target"]:
        return pa.table([ids[:0], pa.array([], pa.int64()), pa.array([], pa.float64())], names=["id", "n_words", "score"])
    grams, answers = _Grams(*(row[c] for c in _STORED)), sorted(answers.to_pylist(), key=lambda r: r["part"])
    total = np.zeros((4, len(grams.keys)))
    total[:, grams.order] = np.concatenate([_unpacked(r["totals"], 4 * r["n"], np.int64).reshape(4, -1) for r in answers], axis=1)
    n_words, *read = (sum(r[c] for r in answers) for c in ("n_words", "background", "target"))
    loss = np.zeros(len(grams.word))
    for side, sign in ((0, 1), (1, -1)):
        single = (total[side, grams.word] + 1) / (read[side] + n_words)
        pair = total[side, row["n_known"] :] / np.maximum(total[2 + side, grams.before], 1)
        loss += sign * np.log(BIGRAM_WEIGHT * pair + (1 - BIGRAM_WEIGHT) * single)
    n = np.bincount(grams.text, minlength=len(ids))
    score = np.bincount(grams.text, loss[grams.pair], len(ids)) / np.maximum(n, 1)
    return pa.table([ids, pa.array(n), pa.array(score)], names=["id", "n_words", "score"])


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text of ``docs`` against the texts of ``target``; all of ``docs`` are the background.

    A ``target`` without ``text_col`` names rows of ``docs`` by ``id_col``: each row with such an id counts once.
    Returns ``id_col``, ``n_words`` and ``score`` for every row. A to Z count as a to z. Null, empty and blank texts have
    no words and score 0. With an empty target its model knows nothing and gives every word alike. Other columns are
    ignored. The numbered texts are stored in the session's shared checkpoint folder.
    """
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    path = f"{checkpoint_dir(spark)}/lmscore-{uuid4().hex}"
    texts = lambda df, name: df.select(name.cast(kind).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _chunked, f"chunk long, ids array<{kind}>, n_known long, known binary, n_read long, read binary")
    numbered = texts(docs, F.col(id_col)).withColumn("target", F.lit(False))
    if named := text_col not in target.columns:
        numbered.write.parquet(path)
    else:
        numbered.union(texts(target, F.lit(None)).withColumn("target", F.lit(True))).write.parquet(path)
    stored = spark.read.parquet(path)
    if named:
        chosen = (stored.select(F.col("chunk").alias("of"), F.posexplode("ids").alias("place", "id"))
                  .join(target.select(F.col(id_col).cast(kind).alias("id")), "id", "left_semi")
                  .groupBy("of").agg(F.collect_list("place").alias("places")))
    else:
        chosen = stored.filter("target").select(F.col("chunk").alias("of"), F.expr("sequence(0, size(ids) - 1)").alias("places"))
    parts = -(-(stored.agg(F.sum("n_read")).first()[0] or 1) // PART)
    # both steps group the whole of ``stored`` alike, so Spark moves it once
    chunks = stored.groupBy("chunk")
    answers = (chunks.cogroup(chosen.groupBy("of"))
               .applyInArrow(_sent(parts), "part long, chunk long, target boolean, n long, steps binary, " + ", ".join(f"{c} binary" for c in _COUNTS))
               .groupBy("part").applyInArrow(_answered, "chunk long, part long, n long, totals binary, n_words long, background long, target long"))
    return (chunks.cogroup(answers.groupBy("chunk"))
            .applyInArrow(_scored, f"id {kind}, n_words long, score double").withColumnRenamed("id", id_col))


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each of ``documents`` reads like those labelled as good."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return cross_entropy_difference(docs, spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1").select("doc_id"))
