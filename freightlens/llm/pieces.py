"""SentencePiece encoding and decoding.

All pieces of the vocabulary sit in one Aho-Corasick automaton. A single pass
over a text gives, at each position, every piece that ends there (the automaton
follows its output links from the longest to the shortest), and each of them
may improve the best score of a segmentation up to that position. The last
position's best segmentation is the text's encoding.

Characters without a piece are encoded as their UTF-8 bytes, so decoding gives
back exactly the text that was encoded.

The ids are those of the most probable segmentation. For a unigram vocabulary
that is what the SentencePiece library returns too. For a BPE vocabulary the
library merges pairs of pieces instead and mostly gives other ids, so a model
trained on the library's ids can't read these.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.segments import SegmentEncoder

MODEL = "piece_bpe_32k.model"
# How the vocabulary writes a space.
SPACE = "▁"
# Stands for that sign itself in a text; no valid text holds a lone surrogate.
_OWN_SIGN = "\udc81"
# How much worse than the worst piece a character without one is.
UNKNOWN_PENALTY = 10.0
# Texts encoded and handed on at once.
BATCH = 512
# Words that a worker remembers before it forgets those met only once.
MEMORY = 300_000


def piece_scores(scores: list[float]) -> list[float]:
    """Log probabilities of pieces, from the scores in a vocabulary file.

    Unigram vocabularies hold log probabilities. BPE vocabularies hold whole
    numbers, minus a piece's rank by frequency, which Zipf's law turns into one.
    """
    if any(s != int(s) for s in scores):
        return scores
    harmonic = math.log(len(scores)) + 0.5772
    return [-math.log(1 - s) - math.log(harmonic) for s in scores]


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        names = [vocabulary.id_to_piece(i) for i in ids]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) for i in ids]
        self.bytes_of = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(names, special, strict=True)]
        self.byte_ids = {}
        pieces = []
        for i in ids:
            if vocabulary.is_byte(i):
                value = int(names[i][1:-1], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not special[i]:
                pieces.append(i)
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes, so it can't encode every text")
        scores = piece_scores([vocabulary.get_score(i) for i in pieces])
        self.automaton = ahocorasick.Automaton()
        for i, score in zip(pieces, scores, strict=True):
            self.automaton.add_word(names[i], (len(names[i]), score, i))
        self.automaton.make_automaton()
        self.characters = {names[i] for i in pieces if len(names[i]) == 1}
        self.unknown = min(scores, default=0.0) - UNKNOWN_PENALTY
        joined = any(SPACE in names[i].lstrip(SPACE) for i in pieces)
        #: Ids of each text of an Arrow array, as 32-bit integers. A text starts as if after a space.
        self.encode = self._encode_whole if joined else SegmentEncoder(self._encode_all, MEMORY, after_space=True)

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``, in which spaces are signs."""
        found = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            bare = [(i, (1, self.unknown, -1)) for i, c in enumerate(text) if c not in self.characters]
            found = sorted([*found, *bare], key=lambda match: match[0])
        best, last = [0.0] + [-math.inf] * len(text), [(0, -1)] * (len(text) + 1)
        for end, (length, score, piece) in found:
            score += best[end + 1 - length]
            if score > best[end + 1]:
                best[end + 1], last[end + 1] = score, (length, piece)
        ids, at = [], len(text)
        while at:
            length, piece = last[at]
            if piece >= 0:
                ids.append(piece)
            else:
                character = text[at - 1].replace(_OWN_SIGN, SPACE)
                ids += [self.byte_ids[b] for b in reversed(character.encode())]
            at -= length
        return ids[::-1]

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [np.array(self.segment(t.replace(SPACE, _OWN_SIGN).replace(" ", SPACE)), "<i4").tobytes() for t in texts]

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._encode_all([" " + t if t else "" for t in texts.to_pylist()]), pa.large_binary())

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")[1:]


@cache
def codec(model: bytes) -> PieceCodec:
    """A worker's codec for a serialised model."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_batches(batches: Iterable[pa.RecordBatch], model: bytes, text_col: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    """``batches`` with piece ids, handed on ``BATCH`` rows at a time: ids take several times as much memory as texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH):
            part = batch.slice(at, BATCH)
            _, bounds, data = codec(model).encode(part[text_col]).buffers()
            bounds = np.frombuffer(bounds, np.int64)[: part.num_rows + 1] // 4
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(data or b"", "<i4")[: bounds[-1]]))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, ids_col])


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with an added column of piece ids.

    Null and empty texts have no pieces. A column named ``ids_col`` is replaced.
    """
    docs = docs.drop(ids_col)
    schema = T.StructType([*docs.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(lambda batches: encode_batches(batches, model, text_col, ids_col), schema)


def decode_pieces(docs: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with an added column of the text that the ids stand for; null ids give an empty one."""
    docs = docs.drop(text_col)

    def decode(batches):
        for batch in batches:
            texts = pa.array([codec(model).decode(ids.as_py() or []) for ids in batch[ids_col]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    return docs.mapInArrow(decode, T.StructType([*docs.schema, T.StructField(text_col, T.StringType())]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its exact text."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_texts(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("bigint").alias("n_pieces"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"),
        "piece_ids",
    )
