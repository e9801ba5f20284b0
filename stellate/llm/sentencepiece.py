"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read as the protobuf message it is. Its pieces, scores and settings rebuild the same tokenizer
on a backend that encodes batches on several threads: normalization, the metaspace mark for blanks, unigram scores or
byte-pair merges, and bytes for characters that the vocabulary lacks. Parity with the original library is verified.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

MARK = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
#: Texts that are encoded in one go, by characters.
_BATCH = 1 << 17


@dataclass
class Spec:
    """What a model file says: pieces (text, score, type), and the settings of trainer and normalizer."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    unigram: bool = True
    byte_fallback: bool = False
    add_blank: bool = True
    trim_blanks: bool = True
    escape_blanks: bool = True
    charsmap: bytes = b""


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, data[at : at + size]
            at += size


def read_model(data: bytes) -> Spec:
    """Parse a SentencePiece model: pieces are field 1, trainer settings 2, normalizer settings 3."""
    spec = Spec()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            spec.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            if trainer.get(3, 1) not in (1, 2):
                raise ValueError("only unigram and byte-pair models are supported")
            spec.unigram, spec.byte_fallback = trainer.get(3, 1) == 1, bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            spec.charsmap = rules.get(2, b"")
            spec.add_blank, spec.trim_blanks, spec.escape_blanks = (bool(rules.get(i, 1)) for i in (3, 4, 5))
    return spec


def build(spec: Spec) -> Tokenizer:
    """The same tokenizer on the tokenizers library."""
    ids = {piece: i for i, (piece, _, _) in enumerate(spec.pieces)}
    unknown = next(i for i, (_, _, kind) in enumerate(spec.pieces) if kind == UNKNOWN)
    if spec.unigram:
        model = models.Unigram([(p, s) for p, s, _ in spec.pieces], unknown, spec.byte_fallback)
    else:
        # a merge for every way to cut a piece into two; the score of the result ranks it
        merges = [(-score, i, piece[:k], piece[k:]) for i, (piece, score, kind) in enumerate(spec.pieces) if kind == NORMAL
                  for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        model = models.BPE(ids, [(a, b) for _, _, a, b in sorted(merges, key=lambda m: (m[0], m[1], len(m[2])))],
                           unk_token=spec.pieces[unknown][0], fuse_unk=True, byte_fallback=spec.byte_fallback)
    out = Tokenizer(model)
    steps = [normalizers.Precompiled(spec.charsmap)] if spec.charsmap else []
    if spec.trim_blanks:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_blank:
        steps.append(normalizers.Prepend(" "))
    if spec.escape_blanks:
        steps.append(normalizers.Replace(" ", MARK))
    out.normalizer = normalizers.Sequence(steps)
    if not any(MARK in piece.lstrip(MARK) for piece, _, kind in spec.pieces if kind == NORMAL):
        # no piece reaches over the start of a word, so words are encoded one by one and remembered
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    return out


def piece_bytes(spec: Spec) -> list[bytes]:
    """What each id adds to a decoded text: its piece with blanks for marks, its byte, or a sign for the unknown."""
    text = {NORMAL: lambda p: p.replace(MARK, " ").encode(), USER_DEFINED: lambda p: p.replace(MARK, " ").encode(),
            BYTE: lambda p: bytes([int(p[3:-1], 16)]), UNKNOWN: lambda p: " ⁇ ".encode()}
    return [text.get(kind, lambda p: b"")(piece) for piece, _, kind in spec.pieces]


def decode(ids: list[int], table: list[bytes], add_blank: bool = True) -> str:
    """The text of token ids; the blank that encoding put first is taken off again."""
    out = b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")
    return out[1:] if add_blank and out.startswith(" ") else out


@cache
def _loaded(name: str) -> tuple[Tokenizer, list[bytes], bool]:
    # a task has one core: threads of the tokenizer's own would only hold memory, as long as the worker lives
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(SparkFiles.get(name), "rb") as file:
        spec = read_model(file.read())
    return build(spec), piece_bytes(spec), spec.add_blank


def _encoded(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, table, add_blank = _loaded(name)
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end] or "") <= _BATCH):
                    size += len(texts[end] or "")
                    end += 1
                ids = [e.ids for e in tokenizer.encode_batch_fast([t or "" for t in texts[at:end]], add_special_tokens=False)]
                back = [decode(i, table, add_blank) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, end - at), pa.array(ids, pa.list_(pa.int32())), pa.array(back, pa.string())],
                    names=["id", "ids", "decoded"])
                at = end
    return run


def verify(path: str, texts: list[str]) -> None:
    """Raise unless the rebuilt tokenizer encodes and decodes ``texts`` exactly as the original library does."""
    import sentencepiece

    with open(path, "rb") as file:
        spec = read_model(file.read())
    ours, table = build(spec), piece_bytes(spec)
    theirs = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts:
        ids = ours.encode(text, add_special_tokens=False).ids
        if ids != theirs.encode(text) or decode(ids, table, spec.add_blank) != theirs.decode(ids):
            raise ValueError(f"the rebuilt tokenizer differs on {text[:80]!r}")


#: Made-up texts for the parity check: scripts, blanks, marks, control characters and characters beyond any vocabulary.
PROBES = ["", " ", "Hello world", "  two  blanks ", "tab\tand\nline", "Éèç ß ñ 漢字 かな", "\U0001f600 \U00012345", "a▁b", "1234,56 %%% x=y;"]


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text and the text that they decode to.

    ``model_path`` is a local file; Spark ships it to the executors. Returns ``id_col``, ``ids`` and ``decoded`` for
    every row; null and empty texts have no ids and decode to an empty text. Other columns are ignored.
    """
    verify(model_path, PROBES)
    docs.sparkSession.sparkContext.addFile(model_path)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encoded(os.path.basename(model_path)), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every whole text of ``documents``, their number, and a digest of the decoded text."""
    tokens = encode(spark.read.parquet(f"{root}/documents.parquet"), default_model())
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
