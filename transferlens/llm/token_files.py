"""Token ids in files of length-delimited records, with an offset index.

A file is a run of records. Each is framed as::

    length of the payload          8 bytes
    masked checksum of the length  4 bytes
    payload                        doc_id 8, flags 1, bytes per id 1, ids
    masked checksum of the payload 4 bytes
    line break                     1 byte

All numbers are little-endian. A checksum is the CRC-32 turned right by 15 bits
plus a constant, so that data that holds checksums itself can be checked too.
The index names each record's file, offset and length, for readers that seek.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transferlens.llm.tokens import encoder

HEAD, LENGTH, CHECK = struct.Struct("<QI"), struct.Struct("<Q"), struct.Struct("<I")
START = struct.Struct("<qBB")
BREAK = b"\n"
NO_ID = 1


def masked(data: bytes) -> int:
    """The masked checksum of ``data``."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def record(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """The record of one document, without its line break."""
    payload = START.pack(doc_id or 0, NO_ID * (doc_id is None), width) + ids
    return HEAD.pack(len(payload), masked(LENGTH.pack(len(payload)))) + payload + CHECK.pack(masked(payload))


def record_at(data: memoryview | bytes, offset: int) -> tuple[memoryview, int]:
    """The payload of the record at ``offset`` and the offset after it; an error if it is damaged."""
    length, check = HEAD.unpack_from(data, offset)
    if masked(LENGTH.pack(length)) != check:
        raise ValueError(f"damaged length at byte {offset}")
    begin = offset + HEAD.size
    payload = memoryview(data)[begin : begin + length]
    if len(payload) < length or masked(payload) != CHECK.unpack_from(data, begin + length)[0]:
        raise ValueError(f"damaged record at byte {offset}")
    return payload, begin + length + CHECK.size + len(BREAK)


def entries(data: memoryview) -> Iterator[tuple[int, int, int | None, int, int, int]]:
    """For each record of a file: offset, bytes, doc_id, number and checksum of its ids, and the ids before it."""
    at = before = 0
    while at < len(data):
        payload, after = record_at(data, at)
        doc_id, flags, width = START.unpack_from(payload)
        ids = np.frombuffer(payload, f"<u{width}", offset=START.size).astype("<u4")
        yield at, after - at, None if flags & NO_ID else doc_id, len(ids), zlib.crc32(ids), before
        at, before = after, before + len(ids)


def write_ids(docs: DataFrame, path: str, tokenizer: str, end: int = 2, file_text_bytes: int = 32 << 20) -> None:
    """Writes each document's ids, then ``end``, to files under ``path`` in ascending order of ``doc_id``, null first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                out = []
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                    out.append(record(doc_id, code.encode(text, end), code.width))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    files = size // file_text_bytes + 1
    # The text breaks ties between rows that repeat an id.
    rows = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts down each value's bytes as they are, with a line break after each.
    rows.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.text(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Reads and verifies every record under ``path``: ``file``, ``at`` and ``bytes`` of each, its ``doc_id``, ``n_tokens``
    and ``ids_crc32`` (over four bytes per id), and ``before``, the ids before it in its file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                out = [(path.as_py(), *entry) for entry in entries(memoryview(content.as_buffer()))]
                columns = zip(*out, strict=True) if out else [[]] * 7
                kinds = [pa.string()] + [pa.int64()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = "file string, at long, bytes long, doc_id long, n_tokens long, ids_crc32 long, before long"
    names = [x.split()[0] for x in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2, **options) -> DataFrame:
    """Writes ``docs`` under ``path/records`` and the index under ``path/index``, and returns the index with ``start``,
    the number of ids of all documents before each one.

    * A null or empty text has its end id alone.
    * Rows that repeat an id are all written, in order of their texts; rows without an id come first.
    * An empty table gives an empty index.
    """
    spark = docs.sparkSession
    write_ids(docs, f"{path}/records", tokenizer, end, **options)
    read_index(spark, f"{path}/records").write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    # One row per file; files hold ranges of ids, so the first id orders them.
    files = index.groupBy("file").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.sum("n_tokens").alias("ids"))
    order = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("base"))
    return index.join(files, "file").withColumn("start", F.col("base") + F.col("before")).drop("base", "before")
