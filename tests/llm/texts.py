"""Small corpora for tests. All texts built here are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kept",
    "key",
    "text_hash",
    "copies",
    "row",
    "spans",
    "count",
    "chunks",
    "cohort",
    "new_text",
    "a.b",
)

_SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "li",
    "mo",
    "nu",
    "pé",
    "ra",
    "si",
    "to",
    "vü",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate text from random words, with a few sentences per line."""
    words = random_words(rng, num_words)
    sentences = []
    while words:
        length = rng.randint(6, 16)
        sentences.append(
            " ".join(words[:length]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words = words[length:]
    return "".join(sentences).strip()


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = [f"new{rng.randrange(10**9)}"] * num_added
    return words


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def corpus(spark: SparkSession, texts: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame. Texts get their zero-based index as ID; row dicts are used as is."""
    rows = (
        text if isinstance(text, dict) else make_document(n, text)
        for n, text in enumerate(texts)
    )
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and very long texts, a duplicate row and an ID collision."""
    rng = random.Random(7)
    first = random_prose(rng, 80)
    second = random_prose(rng, 90)
    third = random_prose(rng, 70)
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r"),
        make_document(4, first, None, None),
        make_document(5, second),
        make_document(5, second),
        make_document(6, third),
        make_document(6, "Another text \x00 with\u00a0the same id: 漢字 \U0001f600 İ."),
        make_document(None, first),
        make_document(None, "No id at all."),
        make_document(-7, random_prose(rng, 30_000)),
        make_document(8, "x" * 40_000),
    ]


def edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a DataFrame from ``edge_case_rows``, with ``CONFLICTING_COLUMNS`` added."""
    return corpus(spark, edge_case_rows()).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def canonicalize_rows(rows: Iterable) -> list[str]:
    """Return sorted row reprs for null-safe, order-independent comparison."""
    return sorted(map(repr, rows))
