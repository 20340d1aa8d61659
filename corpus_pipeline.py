"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT [--progress FOLDER]``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Each result is checkpointed to Parquet, so losing an executor recomputes at most part of
one stage. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import read_documents
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.secret_scan import redact_secrets, scan_secrets
from tickloom.session import get_session, store_result
from tickloom.sources.files import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, without dropping any documents.

    Deduplication removes the copies that identify an example, so owners are also counted in the raw documents.
    """
    return redact_secrets(
        docs, scan_secrets(docs, witnesses=read_documents(spark, sf_dir))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, pack them into 1,024-token sequences and return the segments with their ids."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def _load_or_build(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the checkpoint in ``folder``, building it first unless a previous run completed it."""
    publish(
        spark,
        folder,
        lambda staging_path: build().write.parquet(staging_path, compression="zstd"),
    )
    return spark.read.parquet(folder)


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``.

    If ``progress`` is set to a shared directory, each stage is checkpointed there under its name, and an interrupted
    run resumes after the last completed stage. Checkpoints are tied to one input: use a new directory when it changes.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        build = partial(stage, spark, docs, sf_dir)
        docs = (
            _load_or_build(spark, f"{progress}/{name}", build)
            if progress
            else store_result(build)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--progress",
        help="a folder for each stage's result, from which a stopped run goes on",
    )
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.progress).write.parquet(options.output)
