"""Replace spans in document text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import ROW_KEY, broadcast_if_small, row_key_join_condition
from tickloom.session import store


def with_new_text(
    docs: DataFrame, joined: DataFrame, new_text: Column, **extra_columns: Column
) -> DataFrame:
    """Select the ``docs`` columns and ``extra_columns`` from ``joined``, updating the text where ``new_text`` is not null."""
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    doc_struct = F.struct(docs["*"])
    for name, column in extra_columns.items():
        doc_struct = doc_struct.withField(name, column)
    edited = joined.select(doc_struct.alias("row"), new_text.alias("new_text"))
    return edited.select(row.alias("row")).select("row.*")


def replace_spans(docs: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """Replace the given text spans with ``replacement``, and update ``n_chars`` if the column exists.

    ``spans`` has at most one row per ``ROW_KEY``, with a ``spans`` array of ``start`` and ``end`` code point offsets.
    Overlapping spans are merged. Rows without spans, including those with null text, are left unchanged.
    """

    def splice(text: str, text_spans: list[dict]) -> str:
        segments, cursor = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in text_spans):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return replacement.join([*segments, text[cursor:]])

    @F.arrow_udf("string")
    def splice_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                splice(text, text_spans) if text_spans else None
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    spans = broadcast_if_small(
        store(spans.select(*ROW_KEY, "spans")), "64 + 32 * size(spans)"
    )
    joined = docs.join(spans, row_key_join_condition(spans, docs), "left")
    new_text = splice_udf(
        F.when(spans["spans"].isNotNull(), docs["text"].cast("string")), spans["spans"]
    )
    return with_new_text(docs, joined, new_text)
