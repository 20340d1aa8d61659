"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    near_dedup,
    negatives,
    packing,
    passages,
    pieces,
    quality,
    secret_scan,
    sharding,
    whitening,
)
from tickloom.llm.corpus import read_documents, text_rows
from tickloom.llm.embeddings import QUANTIZATION_SCALE, read_embeddings, valid_vectors
from tickloom.session import store, resolve_output_dir

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (keeper IS NULL OR doc_id = keeper), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    packed_df = packing.pack_documents(read_documents(spark, data_dir))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).drop("text_hash")


def sharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to shards by consistent hashing, then read them back with their slot and shard."""
    sharded_df = sharding.assign_shards(
        read_documents(spark, data_dir), sharding.make_shard_names(shards)
    )
    return sharding.write_shards(sharded_df, resolve_output_dir(spark, output))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).drop("text_hash")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 90% of the corpus."""
    return language_model.score_documents(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are duplicated, possibly with edits, from an earlier document."""
    return passages.find_repeated_passages(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def _filter_findings_by_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _filter_findings_by_verdict(verdict: str) -> Column:
    return F.filter("findings", lambda finding: finding["verdict"] == verdict)


def _format_spans(findings: Column) -> Column:
    return F.array_join(
        F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        ),
        ",",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and its live, shared and example counts, treating sources as owners.

    ``spans`` lists every match from the base detectors, plus other matches that look like real credentials.
    """
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    reported_findings = F.filter(
        "findings",
        lambda f: f["kind"].isin(base_kinds) | f["verdict"].isin("live", "shared"),
    )
    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_findings_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(_filter_findings_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(reported_findings).alias("spans"),
        *(
            F.size(_filter_findings_by_verdict(verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the SHA-256 of the decoded text."""
    model = pieces.load_model()
    decoded_df = pieces.decode_documents(
        pieces.encode_documents(read_documents(spark, data_dir), model), model
    )
    return decoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped boilerplate line counts and the SHA-256 of the remaining text."""
    docs = text_rows(read_documents(spark, data_dir))
    bitmaps = line_dedup.build_keep_bitmaps(docs)
    with_line_counts_df = docs.selectExpr(
        "*", r"1L + octet_length(text) - octet_length(replace(text, '\n')) AS n_lines"
    )
    cleaned_df = line_dedup.apply_bitmaps(
        with_line_counts_df, bitmaps, count_as="n_dropped"
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine triplets for every ``anchor_every``-th embedding id: its top positives and their hardest negatives."""
    return negatives.mine_hard_negatives(
        read_embeddings(spark, data_dir), lambda vec_id: vec_id % anchor_every == 0
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return the leading whitened components of each quantized embedding with their explained variance ratios.

    ``n`` is the number of distinct vectors. ``deviation`` is the row's squared distance from their mean, multiplied by
    ``n`` squared to make it an integer; it is null on 64-bit overflow.
    """
    vectors_df = store(
        valid_vectors(read_embeddings(spark, data_dir), QUANTIZATION_SCALE)
    )
    model = whitening.fit_whitening(vectors_df, components)
    sums_sql = f"CAST(array({', '.join(f'{total:.0f}' for total in model.sums)}) AS ARRAY<BIGINT>)"
    centered_sql = f"zip_with({model.padded()}, {sums_sql}, (x, total) -> try_subtract(try_multiply(x, {model.count}), total))"
    deviation_sql = f"aggregate({centered_sql}, 0L, (squares, x) -> try_add(squares, try_multiply(x, x))) AS deviation"
    projected_df = model.apply(vectors_df.selectExpr("*", deviation_sql), "components")
    return projected_df.selectExpr(
        "vec_id", "deviation", "posexplode(components) AS (axis, whitened)"
    ).select(
        "vec_id",
        F.expr("axis + 1 AS component"),
        F.expr(f"{model.count}L AS n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "axis").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        quality_verdicts,
        exact_duplicates,
        near_duplicates,
        repeated_passages,
        repeated_lines,
        secret_findings,
        document_licenses,
        language_model_scores,
        sentence_pieces,
        packed_pieces,
        sharded_documents,
        hard_negatives,
        whitened_embeddings,
    )
}
