"""Token ids in length-delimited binary files.

A record is a document's ids, framed as in TFRecord files: eight bytes of
length, a masked CRC-32C of those, the ids, and a masked CRC-32C of the ids.
Readers that know the format can stream the files. Beside each file lies an
index with every document's id, offset, length and first token, so that a
loader can read records in any order.

``TokenRecords`` makes this a Spark data source: tasks write files of their own
and Spark commits those of the successful attempts, which a manifest then lists
in order. Files of lost or repeated attempts are never listed.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from array import array
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from freightlens.llm.segments import SegmentEncoder
from freightlens.session import job_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
MANIFEST = "manifest.json"
# Texts tokenised, and records checked, at once.
BATCH = 1024
# Words tokenised as one text, and words that a worker remembers.
RUN = 2_000
MEMORY = 400_000


def _zero_bytes_tables() -> list[np.ndarray]:
    """Tables that carry a CRC-32C over 4, 8, 16, ... zero bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0x82F63B78), one >> 1).astype(np.uint32)
    state = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for _ in range(4):
        state = one[state & 255] ^ (state >> 8)
    tables = [state]
    for _ in range(28):
        tables.append(_carry(tables[-1], tables[-1]))
    return tables


def _carry(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    return table[0][state & 255] ^ table[1][(state >> 8) & 255] ^ table[2][(state >> 16) & 255] ^ table[3][state >> 24]


_ZERO_BYTES = _zero_bytes_tables()


def crc32c(records: list[bytes]) -> np.ndarray:
    """CRC-32C of each record.

    Records of like length are laid side by side as rows of 32-bit words with
    zeros in front, and neighbouring words are folded until one is left.
    """
    out = np.zeros(len(records), np.uint32)
    by_size: dict[int, list[int]] = {}
    for i, record in enumerate(records):
        by_size.setdefault((max(1, (len(record) + 7) // 4) - 1).bit_length(), []).append(i)
    for power, places in by_size.items():
        width = 4 << power
        # The register starts with all bits set: as if this word stood before the record.
        before = [b"\0" * (width - 4 - len(records[i])) for i in places]
        rows = b"".join(z + _START_WORD + records[i] for z, i in zip(before, places, strict=True))
        state = np.frombuffer(rows, "<u4").reshape(len(places), -1)
        for level in range(power):
            state = _carry(_ZERO_BYTES[level], state[:, 0::2]) ^ state[:, 1::2]
        out[places] = ~_carry(_ZERO_BYTES[0], state[:, 0])
    return out


def _start_word() -> bytes:
    """The four bytes that turn a CRC register of zero into one of all bits set."""
    columns = [int(_carry(_ZERO_BYTES[0], np.array([1 << b], np.uint32))[0]) for b in range(32)]
    rows = [(sum(((columns[b] >> r) & 1) << b for b in range(32)), 1) for r in range(32)]
    for b in range(32):
        at = next(i for i in range(b, 32) if rows[i][0] >> b & 1)
        rows[b], rows[at] = rows[at], rows[b]
        rows = [(m ^ rows[b][0], v ^ rows[b][1]) if i != b and m >> b & 1 else (m, v) for i, (m, v) in enumerate(rows)]
    return struct.pack("<I", sum(v << b for b, (_, v) in enumerate(rows)))


_START_WORD = _start_word()


def masked(crc: np.ndarray) -> np.ndarray:
    """The rotated form in which record files store checksums."""
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def frame(records: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(r)) for r in records]
    heads, sums = masked(crc32c(lengths)).astype("<u4"), masked(crc32c(records)).astype("<u4")
    return [n + h.tobytes() + r + s.tobytes() for n, h, r, s in zip(lengths, heads, records, sums, strict=True)]


def unframe(data: bytes, offsets: list[int], lengths: list[int]) -> list[bytes]:
    """Cut records out of a file's bytes and check them."""
    records = [data[o + 12 : o + 12 + n] for o, n in zip(offsets, lengths, strict=True)]
    if b"".join(frame(records)) != data[offsets[0] : offsets[-1] + lengths[-1] + 16] if offsets else False:
        raise ValueError("a record doesn't match its length or checksum")
    return records


@dataclass
class WrittenFile(WriterCommitMessage):
    partition: int
    name: str
    documents: int
    tokens: int


@dataclass
class RecordFile(InputPartition):
    name: str
    start: int


class TokenRecords(DataSource):
    """``path`` holds the files; rows are a document's ``id`` and its ``tokens``.

    Written tokens are ids of ``width`` bytes (2 or 4), little-endian. Reading
    gives ``id``, ``start`` (tokens before the document, in the order of the
    files) and ``tokens`` as written.
    """

    @classmethod
    def name(cls) -> str:
        return "token_records"

    def schema(self) -> str:
        return "id bigint, start bigint, tokens binary"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def writer(self, schema, overwrite) -> DataSourceArrowWriter:
        return _Writer(self.options)


class _Files:
    def __init__(self, options: dict):
        self.path, self.width = options["path"], int(options.get("width", 4))

    def open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(self.path)


class _Writer(_Files, DataSourceArrowWriter):
    def write(self, iterator) -> WrittenFile:
        store, folder = self.open()
        store.create_dir(folder)
        partition = TaskContext.get().partitionId()
        name = f"part-{partition:06d}-{uuid.uuid4().hex}"
        ids, lengths = [], []
        with store.open_output_stream(f"{folder}/{name}.tokens") as out:
            for batch in iterator:
                ids.append(batch["id"])
                for at in range(0, batch.num_rows, BATCH):
                    records = batch["tokens"].slice(at, BATCH).to_pylist()
                    lengths += map(len, records)
                    out.write(b"".join(frame(records)))
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        starts = ends // self.width
        index = {
            "id": pa.chunked_array(ids, pa.int64()),
            "offset": pa.array(ends[:-1] + 16 * np.arange(len(lengths))),
            "length": pa.array(lengths, pa.int64()),
            "start": pa.array(starts[:-1]),
        }
        pq.write_table(pa.table(index), f"{folder}/{name}.index", filesystem=store)
        return WrittenFile(partition, name, len(lengths), int(starts[-1]))

    def commit(self, messages: list[WrittenFile]) -> None:
        files = sorted((m for m in messages if m), key=lambda m: m.partition)
        listed = [{"name": m.name, "documents": m.documents, "tokens": m.tokens} for m in files]
        store, folder = self.open()
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps({"width": self.width, "files": listed}).encode())

    def abort(self, messages) -> None:
        """Leave the files: without a manifest, nothing reads them."""


class _Reader(_Files, DataSourceReader):
    def partitions(self) -> list[RecordFile]:
        store, folder = self.open()
        with store.open_input_stream(f"{folder}/{MANIFEST}") as file:
            files = json.loads(file.read())["files"]
        starts = np.concatenate([[0], np.cumsum([f["tokens"] for f in files], dtype=np.int64)]).tolist()
        return [RecordFile(f["name"], s) for f, s in zip(files, starts, strict=False)] or [RecordFile("", 0)]

    def read(self, partition: RecordFile):
        if not partition.name:
            return
        store, folder = self.open()
        index = pq.read_table(f"{folder}/{partition.name}.index", filesystem=store)
        with store.open_input_file(f"{folder}/{partition.name}.tokens") as file:
            for batch in index.to_batches(BATCH):
                offsets, lengths = batch["offset"].to_pylist(), batch["length"].to_pylist()
                file.seek(offsets[0])
                data = file.read(offsets[-1] + lengths[-1] + 16 - offsets[0])
                records = unframe(data, [o - offsets[0] for o in offsets], lengths)
                starts = pa.array(batch["start"].to_numpy() + partition.start, pa.int64())
                yield pa.RecordBatch.from_arrays([batch["id"], starts, pa.array(records, pa.binary())], ["id", "start", "tokens"])


@cache
def byte_bpe_encoder(vocabulary: str, width: int) -> SegmentEncoder:
    """A worker's encoder for the text of a byte-level BPE vocabulary file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    kind = "H" if width == 2 else "I"

    # A byte-level vocabulary writes a space as this sign.
    after_space = np.zeros(tokenizer.get_vocab_size(), bool)
    after_space[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def encode(words: list[str]) -> list[bytes]:
        if all(w.rfind(" ") == 0 for w in words):
            return [ids for at in range(0, len(words), RUN) for ids in encode_run(words[at : at + RUN])]
        return [array(kind, e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode_run(words: list[str]) -> list[bytes]:
        """Tokenise words that each begin with their only space: the tokens with one are where words start."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, kind)
        data, cuts = ids.tobytes(), (np.append(np.flatnonzero(after_space[ids]), len(ids)) * width).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    return SegmentEncoder(encode, MEMORY)


def write_tokens(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` into record files below ``path``, in the order of their ids.

    Every document ends with ``end_id``; null and empty texts are that id alone.
    Documents without an id come first; repeated ids follow each other. Ids take
    two bytes each if the vocabulary allows it. Gives the records as read back.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    splitter = json.loads(vocabulary).get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError("only byte-level vocabularies that keep spaces as they are can be used")
    width = 2 if max([end_id, *json.loads(vocabulary)["model"]["vocab"].values()]) < 2**16 else 4
    end = end_id.to_bytes(width, "little")

    def tokenise(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = byte_bpe_encoder(vocabulary, width)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                tokens = pc.binary_join_element_wise(encoder(part["text"]), pa.scalar(end, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
                yield pa.RecordBatch.from_arrays([part["id"], tokens.cast(pa.binary())], ["id", "tokens"])

    spark.dataSource.register(TokenRecords)
    order = "id", F.xxhash64("text")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    # Texts are tokenised on their way into the files, each of them once.
    ordered.mapInArrow(tokenise, "id bigint, tokens binary").write.format("token_records").mode("append").option("width", width).save(path)
    return spark.read.format("token_records").option("width", width).load(path)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the record files, with their checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = write_tokens(docs, job_dir(spark, "token-records"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def digest(batches):
        for batch in batches:
            ids = [np.frombuffer(t, "<u2").astype("<u4") for t in batch["tokens"].to_pylist()]
            columns = [batch["id"], batch["start"], pa.array(map(len, ids), pa.int64()), pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return written.mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
