"""Helpers for reading documents, assigning them unique keys and applying filter results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.words import BATCH_BYTES, ROW_BYTES
from tickloom.operators.relational import lookup_join, skew_join
from tickloom.session import materialize, get_shuffle_partitions, store, sum_over_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key for joining a narrow result back to its document rows.
ROW_KEY = ("doc_id", "text_hash")

MAX_BROADCAST_BYTES = 32 * 2**20

_COPIES_PER_BATCH = 10_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def text_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null), ``text_hash`` and any ``extra_cols``.

    Also caps the session's Arrow batches at just under 16 MB, unless a limit is already set. Text would fill the
    default 64 MB batches, and each task holds several times that much off-heap.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_SETTING, int(3.8 * BATCH_BYTES))
    columns = {
        "doc_id": docs["doc_id"].cast("long"),
        "text": text_or_empty(docs),
        "text_hash": F.xxhash64(text_or_empty(docs)),
    }
    return docs.select(
        *(column.alias(name) for name, column in (columns | extra_cols).items())
    )


def broadcast_if_small(table: DataFrame, row_bytes: int | str = 48) -> DataFrame:
    """Hint a broadcast join if the materialized table's measured size allows, otherwise a sort-merge join.

    ``row_bytes`` is the size of a row, as a number or an SQL expression.
    """
    return table.hint(
        "broadcast"
        if sum_over_rows(table, row_bytes) <= MAX_BROADCAST_BYTES
        else "merge"
    )


def row_key_join_condition(result: DataFrame, docs: DataFrame) -> Column:
    """Build the null-safe condition for joining a materialized result to its documents on ``ROW_KEY``."""
    return result["doc_id"].eqNullSafe(docs["doc_id"]) & (
        result["text_hash"] == F.xxhash64(text_or_empty(docs))
    )


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``ROW_KEY`` is in ``rejected``. A small key set is broadcast to avoid shuffling text."""
    rejected = broadcast_if_small(store(rejected.select(*ROW_KEY)))
    return docs.join(rejected, row_key_join_condition(rejected, docs), "left_anti")


def explode_copies(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in ``copy``.

    ``copy_counts`` is a cheap-to-scan DataFrame with the same ``copies`` values, used to detect skew. If any count
    exceeds ``_COPIES_PER_BATCH``, batches of copies are repartitioned across all tasks at the cost of a shuffle.
    """
    batches = rows.withColumn(
        "copy", F.expr(f"explode(sequence(1, copies, {_COPIES_PER_BATCH}))")
    )
    if not copy_counts.filter(F.col("copies") > _COPIES_PER_BATCH).isEmpty():
        batches = batches.repartition(
            get_shuffle_partitions(rows.sparkSession), F.xxhash64(*batches.columns)
        )
    return batches.withColumn(
        "copy",
        F.expr(
            f"explode(sequence(copy, least(copy + {_COPIES_PER_BATCH - 1}, copies)))"
        ),
    )


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in per-row deduplication results, with one copy of any duplicate row."""
    flags = results.groupBy(*ROW_KEY).agg(
        F.bool_or("kept").alias("stays"), F.bool_and("kept").alias("untouched")
    )
    affected_keys = broadcast_if_small(store(flags.filter("NOT untouched")))
    unaffected_docs = docs.join(
        affected_keys, row_key_join_condition(affected_keys, docs), "left_anti"
    )
    if affected_keys.filter("stays").isEmpty():
        return unaffected_docs
    duplicates = docs.join(
        affected_keys,
        row_key_join_condition(affected_keys, docs) & affected_keys["stays"],
        "left_semi",
    )
    keyed_rows = duplicates.select(
        "doc_id",
        F.xxhash64(text_or_empty(docs)).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    return unaffected_docs.union(
        keyed_rows.dropDuplicates(list(ROW_KEY)).select("row.*")
    )


def _split_by_id_uniqueness(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``(doc_id, text)`` rows into those with unique ids and those with null or duplicate ids (None if empty)."""
    rows = text_rows(docs).drop("text_hash")
    invalid_ids = materialize(
        rows.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    if invalid_ids.isEmpty():
        return rows, None
    non_null = rows.filter("doc_id IS NOT NULL")
    unique, duplicates = (
        lookup_join(non_null, invalid_ids, ["doc_id"], how, materialized=True)
        for how in ("left_anti", "left_semi")
    )
    return unique, duplicates.union(rows.filter("doc_id IS NULL"))


def salted_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a uniformly distributed ``salt`` that differs even between duplicate rows.

    The salt is a hash of the id. For null or duplicate ids it also depends on the row's position in the input, and is
    materialized so that it stays stable across task retries.
    """
    valid_rows, invalid_rows = _split_by_id_uniqueness(docs)
    salted = valid_rows.withColumn("salt", F.xxhash64("doc_id"))
    if invalid_rows is None:
        return salted
    return salted.union(
        store(
            invalid_rows.withColumn(
                "salt", F.xxhash64("doc_id", F.monotonically_increasing_id())
            )
        )
    )


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``(doc_id, text)``, with a unique integer ``key`` and its row count in ``copies``.

    The key is the id itself. Null or duplicate ids get a hashed surrogate key above 2**62, so they sort last.
    """
    valid_rows, invalid_rows = _split_by_id_uniqueness(docs)
    keyed = valid_rows.selectExpr("doc_id AS key", "doc_id", "text", "1L AS copies")
    if invalid_rows is None:
        return keyed
    hashed_key = f"shiftrightunsigned(xxhash64(doc_id, text), 2) + {2**62}"
    return keyed.union(
        store(
            invalid_rows.groupBy("doc_id", "text")
            .count()
            .selectExpr(f"{hashed_key} AS key", "*")
        )
    )


@dataclass(frozen=True)
class DistinctTexts:
    """A corpus deduplicated by text, where the document with the lowest key represents each group."""

    documents: DataFrame
    """All documents, as returned by ``keyed_documents``."""
    members: DataFrame
    """Materialized, one row per document: ``key``, the ``ROW_KEY``, ``copies`` and its ``representative`` key."""
    texts: DataFrame
    """``key`` and ``text`` of the representatives."""
    count: int
    total_bytes: int


def distinct_texts(docs: DataFrame) -> DistinctTexts:
    """Deduplicate texts by SHA-256 so that more expensive comparisons process each text only once."""
    documents = keyed_documents(docs)
    summary_exprs = (
        "xxhash64(text) AS text_hash",
        "unhex(sha2(text, 256)) AS digest",
        "octet_length(text) AS bytes",
    )
    digests = store(documents.selectExpr("key", "doc_id", "copies", *summary_exprs))
    min_keys = digests.groupBy("digest").agg(F.min("key").alias("representative"))
    members = store(skew_join(digests, min_keys, ["digest"]).drop("digest"))
    representatives = members.filter("key = representative")
    count, total_bytes = representatives.selectExpr(
        "count(*)", f"sum(bytes + {ROW_BYTES})"
    ).first()
    duplicate_keys = broadcast_if_small(
        members.filter("key != representative").select("key")
    )
    texts = documents.select("key", "text").join(duplicate_keys, "key", "left_anti")
    return DistinctTexts(
        documents, members.drop("bytes"), texts, count, total_bytes or 0
    )
