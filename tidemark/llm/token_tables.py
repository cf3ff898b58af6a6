"""Token ids of a corpus in compressed planes, with a chunk index.

Ids are cut into chunks of fixed length. A chunk is transposed into byte planes (all lowest
bytes, then all second bytes, ...) or bit planes, and each plane is compressed with
zstandard on its own, which packs the mostly empty high planes to almost nothing. A
table holds one row per chunk: its position, its planes, and which documents it
covers. Spark writes and reads the rows, so tables live in any store and survive lost tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.byte_pairs import cached_encoder

CHUNK_IDS = 65_536
END_ID = 0
SCHEMA = ("part int, chunk long, n_ids int, bits boolean, planes array<binary>, "
          "first_document long, doc_ids array<long>, doc_lengths array<int>, opens boolean, closes boolean")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids, lowest first."""
    data = np.ascontiguousarray(ids, "<u4")
    pack = zstandard.ZstdCompressor(level=1).compress
    if not bits:
        return [pack(np.ascontiguousarray(plane).tobytes()) for plane in data.view(np.uint8).reshape(-1, 4).T]
    grid = np.unpackbits(data.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return [pack(np.packbits(plane, bitorder="little").tobytes()) for plane in grid.T]


def from_planes(planes: list[bytes], n_ids: int, bits: bool = False) -> np.ndarray:
    """Ids of one chunk."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes]) if n_ids else np.empty((4, 0), np.uint8)
    if bits and n_ids:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids, bitorder="little").T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    itself = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in itself)
    return {byte: chr(byte) for byte in itself} | {byte: chr(256 + i) for i, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class _Library:
    """The tokenizers library's model as the machine that encodes pieces not met before."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize

    def encode(self, piece: bytes) -> list[int]:
        return [token.id for token in self.tokenize(piece.decode("latin-1").translate(BYTE_LETTERS))]


class LibraryEncoder:
    """Texts as the tokenizers library encodes them with a byte-level vocabulary, as little-endian 32-bit ids.

    The library's model runs once per piece of the split pattern. Texts that hold the name of a
    special token go through the whole library, which gives that token for it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.chunks = cached_encoder(_Library(tokenizer))
        self.names = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.names):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.chunks.encode(text)


@lru_cache(maxsize=1)
def _worker_encoder(model: str) -> LibraryEncoder:
    """One encoder per Python worker, so that later tasks start with what earlier ones remember."""
    return LibraryEncoder(Tokenizer.from_str(model))


class _Chunks:
    """Collects documents' ids and gives full chunks as rows."""

    def __init__(self, part: int, bits: bool):
        self.part, self.bits = part, bits
        self.chunk = self.documents = 0
        self.opens = True
        self._clear()

    def _clear(self) -> None:
        self.pieces, self.size, self.doc_ids, self.lengths = [], 0, [], []
        self.first = self.documents

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[dict]:
        while len(ids) > CHUNK_IDS - self.size:
            taken = CHUNK_IDS - self.size
            if taken:
                self._put(doc_id, ids[:taken])
                ids = ids[taken:]
                yield self.row(closes=False)
                self.opens = False
            else:
                yield self.row(closes=True)
                self.opens = True
        self._put(doc_id, ids)
        self.documents += 1

    def _put(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.pieces.append(ids)
        self.size += len(ids)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))

    def row(self, closes: bool) -> dict:
        row = {"part": self.part, "chunk": self.chunk, "n_ids": self.size, "bits": self.bits,
               "planes": to_planes(np.concatenate(self.pieces), self.bits), "first_document": self.first,
               "doc_ids": self.doc_ids, "doc_lengths": self.lengths, "opens": self.opens, "closes": closes}
        self.chunk += 1
        self._clear()
        return row


ARROW = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("n_ids", pa.int32()), ("bits", pa.bool_()),
                   ("planes", pa.list_(pa.binary())), ("first_document", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("doc_lengths", pa.list_(pa.int32())), ("opens", pa.bool_()), ("closes", pa.bool_())])


def write_token_table(documents: DataFrame, location: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", bits: bool = False) -> None:
    """Encode all texts and write them in ascending id order, each followed by the end id 0.

    The tokenizer file is read by the driver and sent to the tasks; its size does not
    depend on the data. Null texts count as empty and leave only the end id. The name of a special
    token in a text becomes that token, as the library has it. Null ids come first;
    rows that repeat an id stay separate documents. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model.value)
        end = np.array([END_ID], "<u4").tobytes()
        chunks = _Chunks(TaskContext.get().partitionId(), bits)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.frombuffer((encoder.encode(text) if text else b"") + end, "<u4")
                    for row in chunks.add(doc_id, ids):
                        yield pa.RecordBatch.from_pylist([row], ARROW)
        if chunks.size:
            yield pa.RecordBatch.from_pylist([chunks.row(closes=True)], ARROW)

    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SCHEMA).write.parquet(location)


def part_starts(table: DataFrame) -> DataFrame:
    """``part`` and ``part_start``, the number of ids before it. One row per part."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (table.groupBy("part").agg(F.sum("n_ids").alias("n"))
            .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))


def read_token_table(spark: SparkSession, location: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    Chunks are read where they lie. Only documents that cross from one chunk into the
    next travel, to be put together.
    """
    table = spark.read.schema(SCHEMA).parquet(location)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = from_planes(row["planes"], row["n_ids"], row["bits"]).tobytes()
                ends = np.cumsum(row["doc_lengths"])
                count = len(ends)
                whole = [(j or row["opens"]) and (j < count - 1 or row["closes"]) for j in range(count)]
                yield pa.record_batch([
                    pa.array([row["part"]] * count, pa.int32()), pa.array(range(row["first_document"], row["first_document"] + count), pa.int64()),
                    pa.array([row["chunk"]] * count, pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["chunk"] * CHUNK_IDS + ends - row["doc_lengths"], pa.int64()), pa.array(map(bool, whole), pa.bool_()),
                    pa.array([data[4 * (end - n):4 * end] for end, n in zip(ends, row["doc_lengths"])], pa.binary()),
                ], ["part", "document", "chunk", "doc_id", "at", "whole", "ids"])

    pieces = table.mapInArrow(run, "part int, document long, chunk long, doc_id long, at long, whole boolean, ids binary")
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    cut = (pieces.where("not whole").groupBy("part", "document")
           .agg(F.first("doc_id").alias("doc_id"), F.min("at").alias("at"), joined.alias("ids")))
    found = pieces.where("whole").select("part", "doc_id", "at", "ids").union(cut.select("part", "doc_id", "at", "ids"))
    return found.join(part_starts(table), "part").select(
        "doc_id", (F.col("part_start") + F.col("at")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")
