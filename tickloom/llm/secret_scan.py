"""Detect credentials and classify them by how widely they occur across the corpus.

Patterns alone cannot distinguish a leaked key from a tutorial example, but ownership can: an example appears in many
repositories with many owners, while a live credential has a single owner. Secret values are only output as hashes.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.llm.corpus import ROW_KEY, explode_copies, text_rows
from tickloom.llm.splice import replace_spans
from tickloom.operators.relational import skew_join
from tickloom.session import store

_QUOTED_SUFFIX_PATTERNS = {
    quote: re.compile(rf"(?:\\.|[^{quote}\\\n])*+(?={quote})") for quote in "\"'"
}
_UNQUOTED_SUFFIX_PATTERN = re.compile(r"""(?:[^\s"'&;,<>(){}\[\]]|&(?!\w+=))*+""")
_CODE_PATTERN = re.compile(
    r"[A-Za-z_][\w.]*+[(\[]|[A-Za-z_]++(?:\.[A-Za-z_]++)++(?![^\s;,)])"
)
_CREDENTIAL_KEYWORD_PATTERN = re.compile(
    r"(?i)key|secret|token|passw|pwd|auth(?!or\b)|credential|bearer|session"
)
_CONTEXT_CHARS = 40


def _get_match_end(match: re.Match) -> int | None:
    return match.end("value")


def _find_literal_end(match: re.Match) -> int | None:
    """Return the end of an assigned literal (closing quote or end of token), or None for a call or attribute access."""
    text, (start, end) = match.string, match.span("value")
    if text[start - 1] in _QUOTED_SUFFIX_PATTERNS:
        return (
            _QUOTED_SUFFIX_PATTERNS[text[start - 1]].match(text, end)
            or _UNQUOTED_SUFFIX_PATTERN.match(text, end)
        ).end()
    return (
        None
        if _CODE_PATTERN.match(text, start)
        else _UNQUOTED_SUFFIX_PATTERN.match(text, end).end()
    )


def _get_end_if_labelled(match: re.Match) -> int | None:
    """Return the match end if a credential keyword shortly precedes it. This excludes commits, checksums and numbers."""
    is_labelled = _CREDENTIAL_KEYWORD_PATTERN.search(
        match.string, max(match.start() - _CONTEXT_CHARS, 0), match.start()
    )
    return match.end("value") if is_labelled else None


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both RE2 and Python, whose ``value`` group must meet a minimum length and entropy.

    ``secret_end`` inspects the context of a match and returns the secret's actual end offset, or None for a false positive.
    """

    kind: str
    pattern: str
    min_length: int = 0
    min_entropy: float = 0.0
    secret_end: Callable[[re.Match], int | None] = _get_match_end


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
)
BASE_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN + r"""["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
        secret_end=_find_literal_end,
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]{12,})"),
    Detector("hex", r"(?P<value>[0-9a-f]{32,})", secret_end=_get_end_if_labelled),
)
# Documented token formats of common services, followed by generic patterns.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "service_token",
        r"(?P<value>(gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,})",
    ),
    Detector("jwt", r"\b(?P<value>eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"),
    Detector("bearer", r"Bearer (?P<value>[\w.~+/-]{20,}=*)"),
    Detector("url_password", r"://[^\s:/@]+:(?P<value>[^\s/@]{4,})@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----(?P<value>(?:[\w+/=\s\\:,.]|-\w)+)-----END",
    ),
    Detector(
        "quoted",
        _ASSIGNMENT_PATTERN
        + r"""["'](?P<value>[\w+/.=-]{0,7}[!#$%&*?@^~][^\s"'{(]*)["']""",
        8,
    ),
    Detector("random", r"(?P<value>[A-Za-z0-9+/]{32,}=*)", min_entropy=4.5),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|your[_-]|placeholder|redacted|x{6}"
)
_MIN_LIVE_ENTROPY = 2.5
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "detector": pa.int32(),
            "kind": pa.string(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "value_end": pa.int64(),
            "value_sha256": pa.string(),
            "looks_live": pa.bool_(),
            "harmless": pa.bool_(),
        }
    )
)


def _entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character."""
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _find_candidates(texts: pa.Array, detectors: Sequence[Detector]) -> pa.Array:
    """Return each text's leftmost non-overlapping matches per detector. RE2 prefilters to the few texts that match."""
    candidates = [[] for _ in range(len(texts))]
    for detector_idx, detector in enumerate(detectors):
        for row in np.flatnonzero(pc.match_substring_regex(texts, detector.pattern)):
            for match in re.finditer(detector.pattern, texts[row].as_py(), re.ASCII):
                if (
                    len(match["value"]) >= detector.min_length
                    and _entropy(match["value"]) >= detector.min_entropy
                ):
                    start = match.start("value")
                    end = detector.secret_end(match)
                    value = match.string[start : end or match.end("value")]
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    looks_live = _entropy(value) >= _MIN_LIVE_ENTROPY and not re.search(
                        _PLACEHOLDER_PATTERN, value
                    )
                    match_fields = (
                        match.start(),
                        detector_idx,
                        detector.kind,
                        match.end(),
                        start,
                        start + len(value),
                    )
                    candidates[row].append(
                        (*match_fields, digest, looks_live, end is None)
                    )
    return pa.array(candidates, _CANDIDATES_TYPE)


def classify_by_ownership(
    occurrences: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    """Compute ``n_owners``, ``n_repositories`` and the ``verdict`` for each ``value_sha256``.

    Counts are aggregated one level at a time, so a hot key (say, in a third of all documents) is summed, never collected.
    """
    distinct_occurrences = occurrences.select(
        "value_sha256", "looks_live", "owner", "repository"
    ).distinct()
    by_owner = distinct_occurrences.groupBy(
        "value_sha256", "looks_live", "owner"
    ).count()
    counts = by_owner.groupBy("value_sha256", "looks_live").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    verdict = (
        F.when(
            (F.col("n_owners") >= example_owners)
            & (F.col("n_repositories") >= example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return counts.withColumn("verdict", verdict).drop("looks_live")


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    *,
    example_owners: int = 5,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
    witnesses: DataFrame | None = None,
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``text_hash`` and ``findings``, sorted by start and then by detector.

    Each finding contains its ``kind``; the match's ``start`` and ``end`` and the secret's ``value_start`` and
    ``value_end``, as end-exclusive code point offsets; ``value_sha256``; the corpus-wide ``n_owners`` and
    ``n_repositories`` of that value; and a ``verdict``:

    - ``harmless``: the context identifies it as code, a checksum or a number.
    - ``example``: it occurs under at least ``example_owners`` owners and in at least ``example_repositories`` repositories.
    - ``placeholder``: it is not widely copied, but has low entropy or matches a placeholder pattern.
    - ``live``: it looks randomly generated and has a single owner. With a few owners it is ``shared``.

    ``owner`` and ``repository`` are column names. Null counts as a single owner, or a single repository per owner, so
    neither nulls nor duplicate rows can get a credential classified as an example. Null or empty texts have no findings.
    ``witnesses`` supplies additional documents for the ownership counts, such as the corpus before deduplication.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("text").append_column(
                "candidates", _find_candidates(batch["text"], detectors)
            )

    def with_candidates(df: DataFrame) -> DataFrame:
        rows = text_rows(
            df, owner=df[owner].cast("string"), repository=df[repository].cast("string")
        )
        return store(
            rows.mapInArrow(
                scan_batches,
                rows.drop("text").schema.add(
                    "candidates", from_arrow_type(_CANDIDATES_TYPE)
                ),
            )
        )

    doc_candidates = with_candidates(docs)
    all_candidates = (
        doc_candidates
        if witnesses is None
        else doc_candidates.union(with_candidates(witnesses))
    )
    occurrences = all_candidates.selectExpr("owner", "repository", "inline(candidates)")

    scanned = doc_candidates.withColumn("document", F.struct(*ROW_KEY))
    matches = store(
        scanned.selectExpr("document", "inline(candidates)")
        .drop("looks_live")
        .distinct()
    )
    classified = skew_join(
        matches,
        classify_by_ownership(occurrences, example_owners, example_repositories),
        ["value_sha256"],
    )
    verdict = F.expr("IF(harmless, 'harmless', verdict) AS verdict")
    finding = F.struct(
        *matches.drop("document", "harmless").columns,
        "n_owners",
        "n_repositories",
        verdict,
    )
    findings = classified.groupBy("document").agg(
        F.array_sort(F.collect_list(finding)).alias("findings")
    )
    distinct_rows = scanned.groupBy("document").agg(F.count("*").alias("copies"))
    all_rows = explode_copies(
        distinct_rows.join(findings.hint("merge"), "document", "left"), distinct_rows
    )
    return all_rows.select(
        "document.*", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    scan_results: DataFrame,
    verdicts: Collection[str] = ("live", "shared", "placeholder"),
    mask: str = "<SECRET>",
) -> DataFrame:
    """Return all documents, substituting ``mask`` for each value whose verdict in ``scan_results`` is in ``verdicts``.

    By default only harmless matches and widely copied examples are left unmasked, because a weak password may be real.
    """
    to_redact = F.filter("findings", lambda finding: finding["verdict"].isin(*verdicts))
    spans = F.transform(
        to_redact,
        lambda finding: F.struct(
            finding["value_start"].alias("start"), finding["value_end"].alias("end")
        ),
    )
    return replace_spans(
        docs,
        scan_results.select(*ROW_KEY, spans.alias("spans"))
        .where("size(spans) > 0")
        .distinct(),
        mask,
    )
