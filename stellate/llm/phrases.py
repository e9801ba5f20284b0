"""Remove passages that an earlier document already has, with automata of repeated phrases.

A window is 13 consecutive words. It is repeated if it also starts in a document with a smaller id. The work goes in
three steps, each a grouping by hash, so that no more than the repeated part of the corpus is moved as windows:

1. every window names one of its 5-word runs, its anchor; anchors that two documents share are noted in a bit table;
2. windows with such an anchor are confirmed: the first document of each is found, and consecutive repeated windows of
   a document join to phrases;
3. the documents are streamed, a shard at a time, through an Aho-Corasick automaton of the shard's phrases. It locates
   every occurrence, and all words that one covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .wordhash import anchors, batch_words, chunks, distinct, grams, words_of

WORDS = 13
RUN = 5
#: Size of the table of shared anchors in bits, at any input size. Fuller tables only let more windows through.
TABLE_BITS = 27
#: Documents whose phrases share an automaton.
SHARD = 500


def _anchor_rows(words: int):
    """The distinct anchors of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, owner = batch.column("id").to_numpy(), [], []
            for row, h in batch_words(batch.column("text")):
                runs = grams(h, RUN)
                own = distinct(runs[np.unique(anchors(runs, words - RUN + 1))])
                found.append(own)
                owner.append(np.full(len(own), ids[row]))
                if len(found) == 1000 or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                                      pa.array(np.concatenate(owner))], names=["anchor", "id"])
                    found, owner = [], []
    return run


def _bit(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit numbers of anchors, each once."""
    for batch in batches:
        bits = np.unique(_bit(batch.column("anchor").to_numpy().view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array([bits.astype(np.int32).tobytes()])], names=["bits"])


def _window_rows(words: int, table):
    """Windows with a shared anchor: hash, document and position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = table.value
        for batch in batches:
            ids, found, owner, place = batch.column("id").to_numpy(), [], [], []
            for row, h in batch_words(batch.column("text")):
                runs = grams(h, RUN)
                bit = _bit(runs[anchors(runs, words - RUN + 1)])
                at = np.flatnonzero(shared[bit >> 3] & (1 << (bit & 7)).astype(np.uint8))
                found.append(grams(h, words)[at])
                owner.append(np.full(len(at), ids[row]))
                place.append(at.astype(np.int32))
                if len(found) == 1000 or row == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                                      pa.array(np.concatenate(owner)), pa.array(np.concatenate(place))],
                                                     names=["window", "id", "place"])
                    found, owner, place = [], [], []
    return run


def _automaton(phrases: dict[tuple[int, ...], int]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, since in phrases.items():
        out.add_word(words, (len(words), since))
    out.make_automaton()
    return out


def _located(words: int):
    """The text of each document without the words that its shard's phrases cover."""
    def shard(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, ids = part.column("text").cast(pa.binary()).to_pylist(), part.column("id").to_pylist()
        spans, hashes = [], []
        for _, _, joined, offsets in chunks(texts):
            starts, ends, h = words_of(joined)
            cuts = np.searchsorted(starts, offsets)
            for i in range(len(offsets) - 1):
                own = slice(cuts[i], cuts[i + 1])
                spans.append((starts[own] - offsets[i], ends[own] - offsets[i]))
                hashes.append(h[own])
        _, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        sequences = np.split(numbers, np.cumsum([len(h) for h in hashes])[:-1])
        phrases: dict[tuple[int, ...], int] = {}
        for own, places, firsts in zip(sequences, part.column("places").to_pylist(), part.column("firsts").to_pylist(), strict=True):
            if places:
                order = np.argsort(places)
                at, first = np.array(places)[order], np.array(firsts)[order]
                cut = np.flatnonzero(np.diff(at) > 1) + 1
                for p, f in zip(np.split(at, cut), np.split(first, cut), strict=True):
                    key = tuple(own[p[0] : p[-1] + words].tolist())
                    phrases[key] = min(phrases.get(key, 2**63 - 1), int(f.max()))
        finder = _automaton(phrases) if phrases else None
        total, removed, kept = [], [], []
        for doc, text, own, (starts, ends), places in zip(ids, texts, sequences, spans, part.column("places"), strict=True):
            edge = np.zeros(len(own) + 1, np.int64)
            if places.is_valid:
                for last, (size, since) in finder.iter(tuple(own.tolist())):
                    if since < doc:
                        edge[last + 1 - size] += 1
                        edge[last + 1] -= 1
            stay = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
            total.append(len(own))
            removed.append(len(own) - len(stay))
            kept.append(b" ".join([text[s:e] for s, e in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]))
        return pa.RecordBatch.from_arrays([part.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                yield shard(batch.slice(at, SHARD))
    return run


def likely_windows(docs: DataFrame, words: int) -> DataFrame:
    """Hash, document and position of every window that two documents may share, of ``docs`` with ``id`` and ``text``.

    All that are shared are among them; others are few.
    """
    twice = (docs.mapInArrow(_anchor_rows(words), "anchor long, id long").groupBy("anchor")
             .agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high"))
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    for (raw,) in twice.select("anchor").mapInArrow(_noted, "bits binary").toLocalIterator():
        bit = np.frombuffer(raw, np.int32)
        np.bitwise_or.at(table, bit >> 3, (1 << (bit & 7)).astype(np.uint8))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    return docs.mapInArrow(_window_rows(words, shared), "window long, id long, place int")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Each text without the words that lie in a window which also starts in a document with a smaller id.

    Windows are judged on the input. Words are runs of anything but ASCII blanks, unchanged. Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``kept`` (the words that stay, joined by single blanks). Null and empty texts have no
    words. Rows that repeat an id do not make each other repeated. Rows without an id are left out, and other columns
    are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .filter("id is not null"))
    windows = likely_windows(docs, words)
    first = F.first("id").over(Window.partitionBy("window").orderBy("id"))
    repeated = (windows.withColumn("first", first).filter("first < id")
                .groupBy("id").agg(F.collect_list("place").alias("places"), F.collect_list("first").alias("firsts")))
    return (docs.join(repeated, "id", "left")
            .mapInArrow(_located(words), "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each of ``documents`` repeats earlier ones, and a digest of what stays."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
