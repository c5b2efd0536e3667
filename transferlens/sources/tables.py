"""Declared schemas of the service tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so Parquet scans get
an explicit schema (no inference, column pruning and filter pushdown intact)
and column names are lower-cased whatever the writer used.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transferlens.sources.sinks import children

TS = T.TimestampNTZType()
L = T.LongType()
S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()
I = T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TRANSFER_CORE = (
    ("reference_number", S), ("sender_id", L), ("recipient_id", L),
    ("source_currency", S), ("target_currency", S), ("source_amount", D),
    ("target_amount", D), ("exchange_rate", D), ("fee", D), ("status", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", L), ("email", S), ("full_name", S), ("role", S), ("kyc_status", S),
        ("kyc_document_type", S), ("kyc_document_number", S), ("wallet_balance", D),
        ("wallet_frozen", S), ("base_currency", S), ("created_at", TS), ("updated_at", TS),
    ),
    "recipients": _schema(
        ("id", L), ("sender_id", L), ("name", S), ("bank_name", S), ("account_number", S),
        ("routing_number", S), ("country", S), ("currency", S), ("created_at", TS),
    ),
    "transfers": _schema(
        ("id", L), *TRANSFER_CORE, ("created_at", TS), ("updated_at", TS),
        ("anomaly_score", D), ("velocity_flags", S), ("fraud_explanation", S), ("fraud_evidence", S),
    ),
    "transfer_queue": _schema(
        ("id", L), ("txn_id", L), *TRANSFER_CORE, ("created_at", TS), ("processed", B),
    ),
    "transfer_requests": _schema(
        ("request_id", L), ("sender_id", L), ("recipient_id", L), ("source_amount", D),
        ("at", TS), ("seq", L),
    ),
    "bulk_uploads": _schema(
        ("upload_id", L), ("sender_id", L), ("file_name", S), ("uploaded_at", TS),
        ("content", T.BinaryType()),
    ),
    "account_commands": _schema(
        ("command_id", L), ("user_id", L), ("command", S), ("email", S), ("full_name", S),
        ("amount", D), ("document_type", S), ("document_number", S), ("value", S),
        ("reason", S), ("at", TS), ("seq", L),
    ),
    "status_updates": _schema(
        ("update_id", L), ("txn_id", L), ("status_value", S), ("anomaly_score", D),
        ("velocity_flags", S), ("fraud_explanation", S), ("fraud_evidence", S),
        ("actor", S), ("at", TS), ("seq", L),
    ),
    "model_replies": _schema(
        ("reply_id", L), ("txn_id", L), ("attempt", I), ("replied_at", TS), ("reply", S),
    ),
    "analysis_log": _schema(
        ("id", L), ("txn_id", L), ("reference_number", S), ("sender_id", L),
        ("recipient_id", L), ("source_amount", D), ("is_fraud", B), ("fraud_type", S),
        ("explanation", S), ("anomaly_score", D), ("velocity_flags", T.ArrayType(S)),
        ("evidence", T.ArrayType(S)), ("decision", S), ("analyzed_at", TS),
    ),
    "exchange_rates": _schema(
        ("id", L), ("source_currency", S), ("target_currency", S), ("rate", D),
        ("fee_percentage", D), ("created_at", TS), ("updated_at", TS),
    ),
    "rate_updates": _schema(
        ("update_id", L), ("source_currency", S), ("target_currency", S), ("rate", D),
        ("fee_percentage", D), ("at", TS), ("seq", L),
    ),
}

SERVICE_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Lower-case names, drop unknown columns, add missing ones as nulls, cast to the declared types."""
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in lowered:
            cols.append(F.col(f"`{lowered[field.name]}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str | Sequence[str], name: str) -> DataFrame:
    """Read one service table with its declared schema and lower-case names.

    Each file is matched with the declared schema by name, in any case, so a
    folder may mix layouts: missing columns read as null, extra ones are dropped.

    ``data_dir`` may also be a data folder followed by folders that jobs wrote
    to, oldest first. The table is then as those jobs left it: of each folder,
    the newest snapshot counts, then added rows, then changed ones.
    """
    schema = SCHEMAS[name]
    read = lambda path: spark.read.schema(schema).parquet(path).select(*schema.names)
    if isinstance(data_dir, str):
        return spark.read.schema(schema).parquet(table_path(data_dir, name))
    first, *written = data_dir
    out = read(table_path(first, name))
    for folder in written:
        added = os.path.join(folder, name)
        for snapshot in children(spark, f"{added}-snapshots")[-1:]:
            out = read(snapshot)
        if children(spark, added):
            out = out.unionByName(read(added))
        for changes in map(read, children(spark, f"{added}-changes")):
            out = out.join(changes.select("id"), "id", "left_anti").select(*schema.names).unionByName(changes)
    return out


def table_scan(spark: SparkSession, data_dir: str | Sequence[str], name: str = "transfers") -> DataFrame:
    """Scan any service table: declared columns in stored order, rows unchanged."""
    return read_table(spark, data_dir, name)


class Tables:
    """Lazy access to the service tables of one data folder, and of what jobs wrote since (see :func:`read_table`)."""

    def __init__(self, spark: SparkSession, data_dir: str | Sequence[str]):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
