"""Uploaded payout files (CSV bytes held in a table column) to numbered raw rows.

Each file is one cell, so it is parsed where it lies: ``mapInPandas`` runs
Python's CSV reader on the files of each partition, which spreads files
over tasks and never moves a file through the driver. Rows leave a task in
batches while its files are still being read.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from transferlens.session import ship_package

REQUIRED_HEADERS = ("recipient_id", "source_amount")

#: Parsed rows that a task holds at a time.
ROWS_PER_BATCH = 50_000

RAW_ROW_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("row", T.LongType()),
    T.StructField("recipient_id_text", T.StringType()),
    T.StructField("source_amount_text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def parse_upload(file_name: str | None, content: bytes | None) -> tuple[str | None, Iterable[tuple[int, str | None, str | None]]]:
    """(file error, (row, recipient_id text, amount text) for each row in turn) of one uploaded file."""
    if file_name is None or not file_name.endswith(".csv"):
        return "NOT_CSV", []
    try:
        text = bytes(content or b"").decode("utf-8")
    except UnicodeDecodeError:
        return "NOT_UTF8", []
    csv.field_size_limit(sys.maxsize)  # one unclosed quote can make the rest of a file one field
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    if not header or any(h not in header for h in REQUIRED_HEADERS):
        return "MISSING_HEADERS", []
    places = [header.index(h) for h in REQUIRED_HEADERS]
    filled = (rec for rec in reader if len(rec) > 1 or (rec and rec[0].strip()))
    return None, ((n, *(rec[k] if k < len(rec) else None for k in places)) for n, rec in enumerate(filled, 1))


def _raw_rows(files: pd.DataFrame) -> Iterator[tuple]:
    for upload_id, sender_id, file_name, content in files.itertuples(index=False):
        error, rows = parse_upload(file_name, content)
        if error:
            yield upload_id, sender_id, 0, None, None, error
        for row in rows:
            yield upload_id, sender_id, *row, None


def _parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for rows in batched(_raw_rows(files), ROWS_PER_BATCH):
            yield pd.DataFrame(rows, columns=RAW_ROW_SCHEMA.names).astype({"upload_id": "int64", "row": "int64"})


def bulk_csv_read(uploads: DataFrame) -> DataFrame:
    """One row per non-blank data row of each readable file; one row 0 with the error otherwise."""
    ship_package(uploads.sparkSession)
    return uploads.select("upload_id", "sender_id", "file_name", "content").mapInPandas(_parse_partition, RAW_ROW_SCHEMA)
