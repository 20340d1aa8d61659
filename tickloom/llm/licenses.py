"""Licence detection by sentence matching (based on German, Manabe and Inoue, ASE 2010).

A text is split into sentences, which are normalised and mapped to the ids of known licence sentences. Ordered rules
then match sequences of ids. Detection runs as a single projection in the JVM, with no shuffle or Python UDFs.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import text_rows, drop_rejected_rows
from tickloom.llm.license_rules import (
    CATEGORIES,
    CONTRAST_PATTERN,
    NEUTRAL_SENTENCE_IDS,
    LEGAL_WORDS,
    LICENSE_SEPARATOR_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_STATEMENT_PATTERN,
    SYNONYMS,
    LicenseRule,
)
from tickloom.session import store

# Notices wrap across lines and appear inside comments, so a single line break does not end a sentence.
_LAYOUT_REPLACEMENTS = (
    (r"(?m)^[ \t]*+[#*/;%!<>-]++", " "),
    (r"(spdx-license-identifier|(?m:^) *+licen[sc]e):([^\n]*)", "\n\nlicense $2\n\n"),
    (
        r"(?m)^[ \t]*+(?:copyright (?:\(c\) |© )?|© ?)(\d{4}[^\n]*)",
        "\n\ncopyright $1\n\n",
    ),
    (r"(?<=foundation)[;:]", ","),
)
_SENTENCE_END_PATTERN = r"[.!?;:][\"')]?\s|\n[ \t\r]*+\n"
# Replace everything except letters, digits and the dots in version numbers with spaces.
_PUNCTUATION_REPLACEMENTS = ((r"(?<!\d)\.|\.(?!\d)", " "), (r"[^\p{L}\d.]+", " "))


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda result, replacement: F.regexp_replace(result, *replacement),
        replacements,
        text,
    )


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, words))


def extract_legal_sentences(text: Column, legal_words: Sequence[str]) -> Column:
    """Extract sentences with a legal keyword from lowercased text, removing punctuation and normalising synonyms."""
    sentences = F.when(
        _contains_any(text, legal_words),
        F.split(_apply_replacements(text, _LAYOUT_REPLACEMENTS), _SENTENCE_END_PATTERN),
    )
    legal_sentences = F.filter(
        sentences.otherwise(F.array()),
        lambda sentence: _contains_any(sentence, legal_words),
    )
    return F.transform(
        legal_sentences,
        lambda sentence: F.trim(
            _apply_replacements(sentence, _PUNCTUATION_REPLACEMENTS + SYNONYMS)
        ),
    )


def _match_sentence_id(sentence: Column, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(sentence.rlike(pattern), sentence_id)
            for sentence_id, pattern in patterns.items()
        )
    )


def _split_clauses(sentence: Column) -> Column:
    """Split a normalised sentence into clauses naming at most one licence. A negation covers all names after it."""

    def split_by_license(clause: Column) -> Column:
        delimited = F.when(
            clause.rlike(LICENSE_STATEMENT_PATTERN),
            F.regexp_replace(clause, LICENSE_SEPARATOR_PATTERN, "\nlicense "),
        )
        return F.split(delimited.otherwise(clause), "\n")

    return F.flatten(F.transform(F.split(sentence, CONTRAST_PATTERN), split_by_license))


def _match_sentence_ids(sentences: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of matching sentences in order, with one id for each licence that a sentence names."""
    matched_sentences = F.filter(
        sentences, lambda sentence: _match_sentence_id(sentence, patterns).isNotNull()
    )
    clauses = F.flatten(F.transform(matched_sentences, _split_clauses))
    return F.array_compact(
        F.transform(clauses, lambda clause: _match_sentence_id(clause, patterns))
    )


def _rule_to_replacement(rule: LicenseRule) -> tuple[str, str]:
    """Convert a rule to a regex replacement that rewrites matching ids, like ``<first><second>``, to ``[licence]``."""

    def token_to_pattern(token: str) -> str:
        return (
            r"[^\[]*?"
            if token == "..."
            else f"(<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"
        )

    return "".join(map(token_to_pattern, rule.sequence.split())), f"[{rule.license}]"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document's text.

    Returns one row per input row: ``doc_id``; ``licenses``, as SPDX identifiers in order of appearance; the most
    restrictive ``category`` among them; the ``sentence_ids`` found; the ``unmatched_ids`` of licence sentences not
    consumed by any rule; and ``text_hash``. Unrelated text between licence sentences is skipped, and consecutive
    duplicate sentences count once. Every licence named in a sentence counts, even when offered as an alternative.
    Unmatched sentences raise the category to at least ``unknown``. A text that is null, empty or has none of the
    ``legal_words`` gets empty lists and the category ``none``.
    """
    rank_by_license = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.map_from_arrays(
        F.lit(list(rank_by_license)), F.lit(list(rank_by_license.values()))
    )
    remaining_ids = F.regexp_extract_all("matched", F.lit("<(.+?)>"))
    category_rank = F.greatest(
        F.array_max(F.transform("licenses", lambda license_id: rank_map[license_id])),
        F.when(F.size("unmatched_ids") > 0, CATEGORIES.index("unknown")).otherwise(0),
    )
    id_sequence = F.expr(
        "array_join(transform(sentence_ids, id -> concat('<', id, '>')), '')"
    )
    return (
        text_rows(docs)
        .withColumn("lowered", F.lower("text"))
        .withColumn(
            "found",
            _match_sentence_ids(
                extract_legal_sentences(F.col("lowered"), legal_words),
                sentence_patterns,
            ),
        )
        .withColumn(
            "sentence_ids",
            F.expr("filter(found, (id, i) -> NOT id <=> get(found, i - 1))"),
        )
        .withColumn(
            "matched",
            _apply_replacements(
                id_sequence, [_rule_to_replacement(rule) for rule in rules]
            ),
        )
        .withColumn(
            "licenses",
            F.array_distinct(F.regexp_extract_all("matched", F.lit(r"\[(.+?)\]"))),
        )
        .withColumn(
            "unmatched_ids",
            F.array_except(remaining_ids, F.lit(list(NEUTRAL_SENTENCE_IDS))),
        )
        .withColumn("category", F.lit(list(CATEGORIES))[category_rank])
        .select(
            "doc_id",
            "licenses",
            "category",
            "sentence_ids",
            "unmatched_ids",
            "text_hash",
        )
    )


def filter_by_license(
    docs: DataFrame, allowed: Collection[str] = ("none", "public_domain", "permissive")
) -> DataFrame:
    """Return the documents whose licence category is in ``allowed``, preserving all columns."""
    categories_df = store(scan_licenses(docs).select("doc_id", "text_hash", "category"))
    return drop_rejected_rows(
        docs, categories_df.filter(~F.col("category").isin(*allowed))
    )
