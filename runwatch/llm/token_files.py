"""Token ids of a corpus as binary segments with Elias-Fano document boundaries.

The file format is a Parquet table of segments.  A segment holds consecutive
documents: ``ids`` is one concatenated array of little-endian unsigned ids (2
bytes wide if the vocabulary allows, else 4), ``bounds`` says where each
document ends in it, and ``doc_ids`` names the documents.  Boundaries take
about ``2 + log2(ids / documents)`` bits a document instead of 64: their low
bits are packed as they are, their high bits as the positions of ones in a
bit vector, and the i-th boundary is found by selecting the i-th one.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.tables import map_arrow
from runwatch.sources.state_store import fresh_folder

SEGMENT_IDS = 1_000_000
CACHED_PIECES = 1_000_000
# A tokenizer that cuts before white space and after runs of letters gives the same ids for a text as for these pieces.
_PIECE = re.compile(r"[ \t\n\r]*[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]++(?![^\W\d_])|[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_OTHER_SPACE = re.compile(r"[^\S \t\n\r]")

SEGMENTS = "shard int, segment int, n_docs long, n_ids long, width int, doc_ids array<long>, bounds binary, ids binary"


def pack_bounds(ends: np.ndarray) -> bytes:
    """Elias-Fano code of a sequence that never decreases: count, low bit width, low bits, high bits."""
    n = len(ends)
    low = max(0, (int(ends[-1]) // n).bit_length() - 1) if n else 0
    lows = (ends[:, None] >> np.arange(low)) & 1
    high = np.zeros(n + (int(ends[-1]) >> low) + 1 if n else 0, np.uint8)
    high[(ends >> low) + np.arange(n)] = 1
    return struct.pack("<QB", n, low) + np.packbits(lows.astype(np.uint8)).tobytes() + np.packbits(high).tobytes()


class Bounds:
    """Reads boundaries out of their Elias-Fano code."""

    def __init__(self, code: bytes):
        self.n, self.low = struct.unpack_from("<QB", code)
        cut = 9 + (self.n * self.low + 7) // 8
        self._lows = np.frombuffer(code, np.uint8, cut - 9, 9)
        self._high = np.frombuffer(code, np.uint8, offset=cut)
        # Ones before each byte of the high bits: the select structure.
        self._ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)))

    def select(self, i: int) -> int:
        """The i-th boundary, counted from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte = int(np.searchsorted(self._ones, i, side="right")) - 1
        bit = np.flatnonzero(np.unpackbits(self._high[byte : byte + 1]))[i - self._ones[byte]]
        first = i * self.low
        lows = np.unpackbits(self._lows[first // 8 : (first + self.low + 7) // 8])[first % 8 :][: self.low]
        return (8 * byte + int(bit) - i << self.low) + int(lows @ (1 << np.arange(self.low)))

    def all(self) -> np.ndarray:
        """All boundaries at once."""
        high = np.flatnonzero(np.unpackbits(self._high)) - np.arange(self.n)
        lows = np.unpackbits(self._lows, count=self.n * self.low).reshape(self.n, self.low)
        return (high << self.low) + lows @ (1 << np.arange(self.low))


class Encoder(dict):
    """Encodes texts with a file of the tokenizers library; a dictionary of the pieces met so far and their ids."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.width, self._type = (2, "H") if self._tokenizer.get_vocab_size() <= 1 << 16 else (4, "I")
        self._whole = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> bytes:
        ids = array(self._type, self._tokenizer.encode(text, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._ids(piece)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text, little-endian and ``width`` bytes each."""
        if _OTHER_SPACE.search(text) or any(token in text for token in self._whole):
            return self._ids(text)
        if len(self) > CACHED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return Encoder(path)


def _segments(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = end_id.to_bytes(encode.width, "little")
        shard, segment = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // encode.width for x in ids])
            return pa.record_batch({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()), "n_docs": [len(ids)],
                "n_ids": [int(ends[-1])], "width": pa.array([encode.width], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "bounds": [pack_bounds(ends)], "ids": [b"".join(ids)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                ids.append(encode.encode(text.as_py() or "") + end)
                size += len(ids[-1]) // encode.width
                if size >= SEGMENT_IDS:
                    yield packed()
                    doc_ids, ids, size, segment = [], [], 0, segment + 1
        if ids:
            yield packed()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, sort: bool = True) -> None:
    """Encode the texts of ``docs`` and write their ids under ``path``, ``end_id`` after each document.

    Documents are in ascending order of doc_id (nulls first), or with
    ``sort=False`` in the order in which ``docs`` comes.  A null text is
    empty; rows that repeat a doc_id are documents of their own.
    ``tokenizer`` is a file that every executor can read.
    """
    docs = docs.select("doc_id", "text")
    if sort:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_arrow(docs, _segments(tokenizer, end_id), SEGMENTS).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in batch.to_pylist():
            ends = Bounds(s["bounds"]).all()
            starts = np.concatenate(([0], ends[:-1]))
            ids = np.frombuffer(s["ids"], f"<u{s['width']}").astype("<u4")
            yield pa.record_batch({
                "shard": pa.array([s["shard"]] * len(ends), pa.int32()), "segment": pa.array([s["segment"]] * len(ends), pa.int32()),
                "doc_id": pa.array(s["doc_ids"], pa.int64()), "start": starts.astype(np.int64), "n_tokens": (ends - starts).astype(np.int64),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())})


def read_token_files(df: DataFrame) -> DataFrame:
    """Documents of a table of segments: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The checksum is over the document's ids as little-endian unsigned 32-bit
    integers, its end id included.
    """
    # Two sums, over shards and within each, so that no task gets the segments of the whole corpus.
    shards = df.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("_shard_start"))
    segments = df.select("shard", "segment", "n_ids").select(
        "shard", "segment", before(Window.partitionBy("shard").orderBy("segment")).alias("_segment_start"))
    starts = segments.join(shards, "shard")
    docs = map_arrow(df, _documents, "shard int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["shard", "segment"]).select(
        "doc_id", (F.col("start") + F.col("_segment_start") + F.col("_shard_start")).alias("start"), "n_tokens", "ids_crc32")


def tokenise(docs: DataFrame, tokenizer: str, end_id: int = 0, sort: bool = True, path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and read their documents back; ``path`` defaults to a new shared folder."""
    spark = docs.sparkSession
    path = path or f"{fresh_folder(spark, 'llm')}/tokens"
    write_token_files(docs, path, tokenizer, end_id, sort)
    return read_token_files(spark.read.schema(SEGMENTS).parquet(path))
