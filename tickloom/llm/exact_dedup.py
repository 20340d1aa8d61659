"""Exact deduplication using content-defined chunking, in pure Spark SQL.

Each text is split at content-defined boundaries, and every distinct chunk gets an identifier that is verified against
its bytes. A text's recipe is the ordered list of its chunk identifiers, so equal recipes guarantee equal texts. Chunk
bytes are shuffled once, as small records; all later stages shuffle only recipes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    ROW_KEY,
    explode_copies,
    filter_kept_documents,
    text_rows,
)
from tickloom.operators.relational import lookup_join, skew_join
from tickloom.session import store

# Matches up to and including the next full stop or line break, capped at 512 characters.
_SENTENCE_PATTERN = r"[^\n.]{0,511}[\s\S]"


def chunked(docs: DataFrame, sentences_per_chunk: int = 16) -> DataFrame:
    """Split each text into content-defined chunks, returning ``doc_id``, ``text``, ``text_hash`` and ``chunks``.

    A chunk ends after a sentence whose hash is divisible by ``sentences_per_chunk``, so an edit changes only the
    chunks around it. Chunks are capped at ``4 * sentences_per_chunk`` sentences.
    """
    max_sentences = 4 * sentences_per_chunk
    is_boundary = f"pmod(xxhash64(sentence), {sentences_per_chunk}) = 0 OR i = size(sentences) - 1"
    boundaries = f"filter(transform(sentences, (sentence, i) -> IF({is_boundary}, i + 1, 0)), cut -> cut > 0)"
    chunk = f"array_join(transform(sequence(head, least(head + {max_sentences}, cut) - 1), i -> sentences[i]), '')"
    starts = f"sequence(coalesce(get(cuts, n - 1), 0), cut - 1, {max_sentences})"
    return (
        text_rows(docs)
        .withColumn(
            "sentences", F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0)
        )
        .withColumn("cuts", F.expr(boundaries))
        .withColumn(
            "chunks",
            F.expr(
                f"flatten(transform(cuts, (cut, n) -> transform({starts}, head -> {chunk})))"
            ),
        )
        .drop("sentences", "cuts")
    )


def _resolve_digest_collisions(recipes: DataFrame, collisions: DataFrame) -> DataFrame:
    """Add variant numbers to recipes to distinguish different chunks that have the same digest."""
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        collisions.select("digest", "chunk").distinct().withColumn("variant", variant)
    )
    variant_list = F.expr(
        "transform(array_sort(collect_list(struct(position, variant))), use -> use.variant)"
    )
    doc_variants = (
        skew_join(collisions, variants, ["digest", "chunk"])
        .groupBy("document")
        .agg(variant_list.alias("variants"))
    )
    joined = recipes.join(doc_variants.hint("merge"), "document", "left")
    return joined.withColumn("recipe", F.struct("recipe", "variants")).drop("variants")


def chunk_recipes(
    docs: DataFrame, sentences_per_chunk: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``text_sha256``, ``recipe`` and the ``copies`` count for each distinct row.

    Each chunk is identified by a digest of ``digest_bits`` bits. Chunks are deduplicated by their bytes to detect
    hash collisions, and colliding chunks get variant numbers. Both parameters affect only performance, not which
    texts count as duplicates.
    """
    digest = f"shiftrightunsigned(xxhash64(chunk), {64 - digest_bits})"
    document = F.struct(*ROW_KEY, F.sha2("text", 256).alias("text_sha256")).alias(
        "document"
    )
    chunks = chunked(docs, sentences_per_chunk).select(document, "chunks")
    row_recipes = chunks.selectExpr(
        "document", f"transform(chunks, chunk -> {digest}) AS recipe"
    )
    recipes = store(
        row_recipes.groupBy("document", "recipe").agg(F.count("*").alias("copies"))
    )

    # With a non-outer explode, Catalyst would infer a filter that chunks every text a second time.
    chunk_rows = chunks.selectExpr(
        "document", "posexplode_outer(chunks) AS (position, chunk)"
    )
    chunk_rows = chunk_rows.filter("chunk IS NOT NULL").withColumn(
        "digest", F.expr(digest)
    )
    distinct_chunks = chunk_rows.select("digest", "chunk").distinct()
    colliding_digests = store(
        distinct_chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    if not colliding_digests.isEmpty():
        collisions = lookup_join(
            chunk_rows, colliding_digests, ["digest"], "left_semi", materialized=True
        )
        recipes = store(
            _resolve_digest_collisions(recipes, store(collisions.distinct()))
        )
    return recipes.select("document.*", "recipe", "copies")


def exact_duplicates(
    docs: DataFrame, sentences_per_chunk: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts, without normalisation, and mark the row with the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, ``kept``,
    ``text_sha256`` and ``text_hash``. Null and empty texts form one group. Exactly one row per group is kept, even
    if that row is duplicated; a null id ranks below all others.
    """
    recipes = chunk_recipes(docs, sentences_per_chunk, digest_bits)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return explode_copies(skew_join(recipes, groups, ["recipe"]), recipes).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND copy = 1 AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``exact_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, exact_duplicates(docs))
