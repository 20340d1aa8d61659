"""Readers for the daily zip archives published by the venues."""

import datetime as dt
import itertools
from collections.abc import Collection, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.relational import lookup_join
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.session import register_pickle_by_value, get_shuffle_partitions, store
from tickloom.sources import zip_stream
from tickloom.sources.files import BINARY_FILE_SCHEMA
from tickloom.sources.scope import FULL_SCOPE, Scope
from tickloom.sources.store import Store, conform_to_schema, empty_table
from tickloom.sources.zip_stream import unzip_lines

register_pickle_by_value(__name__)
register_pickle_by_value(zip_stream.__name__)

# Partition directory layout: "exchange_id=basalt/mkt_type=spot/symbol=BTC%2FUSDT/kind=trades/archive_date=...".
ARCHIVE_PARTITION_SCHEMA = (
    "exchange_id STRING, mkt_type STRING, symbol STRING, kind STRING, archive_date DATE"
)

Dates = Collection[dt.date] | None

_ZIP_ID_EXPR = "xxhash64(_metadata.file_path) AS zip_id"
_ZIP_GLOB_OPTIONS = {"pathGlobFilter": "*.zip"}
_LINE_CHUNK_SCHEMA = "zip_id BIGINT, member_no BIGINT, file_name STRING, lines_before BIGINT, lines ARRAY<STRING>"
# Bits of line_id reserved for the file number within a day and the line number within a file.
_FILE_BITS, _LINE_BITS = 17, 30


def _rejoin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rejoin the fragments of each file split with line feeds, yielding numbered chunks of the file."""
    chunk_counter = itertools.count()
    for batch in batches:
        split_keys = np.column_stack([batch["zip_id"], batch["split"]])
        boundaries = [
            0,
            *np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1,
            len(batch),
        ]
        for start, end in itertools.pairwise(boundaries):
            content = b"\n".join([*batch["fragment"][start:end].to_pylist(), b""])
            chunk = (
                batch[start : start + 1]
                .drop_columns("fragment")
                .append_column("piece_no", [next(chunk_counter)])
            )
            yield chunk.append_column("content", [content])


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for zip_id, zip_chunks in itertools.groupby(chunks, itemgetter("zip_id")):
        for member_no, file_name, line_offset, lines in unzip_lines(
            chunk["content"] for chunk in zip_chunks
        ):
            metadata = {
                "zip_id": [zip_id],
                "member_no": [member_no],
                "file_name": [file_name],
                "lines_before": [line_offset],
            }
            yield pa.record_batch(
                metadata | {"lines": pa.array([lines], pa.list_(pa.string()))}
            )


def _filter_archives(df: DataFrame, scope: Scope, dates: Dates) -> DataFrame:
    return scope.instruments(
        df if dates is None else df.filter(F.col("archive_date").isin(*dates))
    )


def read_zip_archives(
    spark: SparkSession, root: str, scope: Scope = FULL_SCOPE, dates: Dates = None
) -> DataFrame:
    """Read the lines of the zips under ``root`` for the instruments in ``scope``, optionally filtered by ``dates``.

    Files are read with Spark's text source, which splits arbitrary bytes on line feeds without altering them, so a zip
    can be any size and on any file system available to the session. Compressed files are not splittable, so one task
    decompresses each zip and the lines are materialized for parallel parsing. A corrupt zip fails the job instead of
    silently dropping trades. ``line_id`` is ordered by archive date, file name and line number, regardless of which
    dates are read.
    """
    reader = spark.read.options(**_ZIP_GLOB_OPTIONS)
    if reader.format("binaryFile").load(root).isEmpty():
        return empty_table(spark, TABLE_SCHEMAS["archive_lines"])
    listing = _filter_archives(
        reader.schema(f"{BINARY_FILE_SCHEMA}, {ARCHIVE_PARTITION_SCHEMA}").load(root),
        scope,
        dates,
    )
    zips = listing.selectExpr(
        _ZIP_ID_EXPR, "path", *empty_table(spark, ARCHIVE_PARTITION_SCHEMA).columns
    )

    text_df = _filter_archives(
        reader.schema(f"value STRING, {ARCHIVE_PARTITION_SCHEMA}").text(
            root, lineSep="\n"
        ),
        scope,
        dates,
    )
    fragments = text_df.selectExpr(
        _ZIP_ID_EXPR, "_metadata.file_block_start AS split", "binary(value) AS fragment"
    )
    chunks = fragments.mapInArrow(
        _rejoin, "zip_id BIGINT, split BIGINT, piece_no BIGINT, content BINARY"
    )
    sorted_chunks = chunks.repartition(
        get_shuffle_partitions(spark), "zip_id"
    ).sortWithinPartitions("zip_id", "split", "piece_no")
    line_chunks = store(sorted_chunks.mapInArrow(_unpack, _LINE_CHUNK_SCHEMA))

    members = (
        line_chunks.select("zip_id", "member_no", "file_name")
        .distinct()
        .join(zips, "zip_id")
    )
    file_no_expr = "row_number() OVER (PARTITION BY archive_date ORDER BY file_name, path, member_no)"
    numbered_members = members.selectExpr(
        "* EXCEPT (path, file_name)", f"{file_no_expr} AS file_no"
    )
    enriched_chunks = lookup_join(
        line_chunks, numbered_members, ["zip_id", "member_no"]
    )
    lines = enriched_chunks.selectExpr("*", "posexplode(lines) AS (place, line)")
    lines = lines.withColumn("line_no", F.expr("lines_before + place + 1"))
    line_id_expr = f"""IF(file_no < {2**_FILE_BITS} AND line_no < {2**_LINE_BITS},
        (unix_date(archive_date) * {2**_FILE_BITS}L + file_no) * {2**_LINE_BITS} + line_no,
        raise_error('a day has too many files, or a file too many lines'))"""
    return conform_to_schema(
        lines.withColumn("line_id", F.expr(line_id_expr)),
        TABLE_SCHEMAS["archive_lines"],
    )


def open_archives(
    spark: SparkSession, location: str, scope: Scope = FULL_SCOPE, dates: Dates = None
) -> DataFrame:
    """Read archive lines for the instruments in ``scope``, optionally filtered by ``dates``.

    Uses the ``archive_lines`` table if it exists and falls back to the zips under ``archives``.
    """
    tables = Store(spark, location)
    if tables.has("archive_lines"):
        return _filter_archives(tables.table("archive_lines"), scope, dates)
    return read_zip_archives(spark, f"{location}/archives", scope, dates)


def stream_archive_dates(spark: SparkSession, location: str) -> DataFrame:
    """Stream the ``archive_date`` of newly added archive data, regardless of file modification time."""
    tables = Store(spark, location)
    file_age_options = {"maxFileAge": "36500d"}
    if tables.has("archive_lines"):
        return tables.stream("archive_lines", **file_age_options).select("archive_date")
    reader = spark.readStream.format("binaryFile").schema(
        f"{BINARY_FILE_SCHEMA}, {ARCHIVE_PARTITION_SCHEMA}"
    )
    return reader.load(
        f"{location}/archives", **_ZIP_GLOB_OPTIONS, **file_age_options
    ).select("archive_date")
