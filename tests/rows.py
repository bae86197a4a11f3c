"""Helpers for building small test inputs. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,5)": pa.decimal128(18, 5),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
LOG_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
SONG_FILE_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "body": "string",
}

Record = Mapping[str, object]


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Record | Sequence]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]

    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, ARROW_TYPES[sql_type])

    return pa.table(
        {name: build_column(name, sql_type) for name, sql_type in columns.items()}
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Record | Sequence], **columns: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows))


def events(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return create_dataframe(spark, rows, **STAGING_EVENTS.columns)


def catalog(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return create_dataframe(spark, rows, **STAGING_SONGS.columns)


def lines(
    spark: SparkSession, texts: Iterable[str], file_path: str = "events.json"
) -> DataFrame:
    return create_dataframe(
        spark,
        [(file_path, *line) for line in enumerate(texts, start=1)],
        **LOG_LINE_COLUMNS,
    )


def play(
    user_id: int | None, ts: int | None, song: str | None = "Tide", **overrides: object
) -> Record:
    return {
        "page": "NextSong",
        "artist": "Mora",
        "song": song,
        "user_id": user_id,
        "ts": ts,
    } | overrides


def make_song_record(
    song_id: str | None, title: str | None = "Tide", **overrides: object
) -> Record:
    return {
        "song_id": song_id,
        "title": title,
        "artist_id": "AR1",
        "artist_name": "Mora",
        **overrides,
    }


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_json_lines(path: Path, records: Iterable[Record]) -> None:
    write_file(path, "".join(json.dumps(record) + "\n" for record in records))
