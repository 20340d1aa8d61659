"""Licence sentence patterns and the rules that map sentence sequences to licences."""

from dataclasses import dataclass

# Ordered from least to most restrictive. A document gets the most restrictive category that applies.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Keyword prefilter: every known sentence contains one of these, so texts and sentences without any can be skipped.
LEGAL_WORDS = (
    *"licen copyright © reserved permi distribut warrant software domain under terms gpl".split(),
    *("cc0", "cc by", "cc-by", "creative commons", "exhibit a"),
)

# Replacements that normalise equivalent spellings, applied in order after lowercasing and removing punctuation.
SYNONYMS = (
    (r"licenc", "licens"),
    (r"(gnu )?affero general public license", "agpl"),
    (r"(gnu )?(lesser|library) general public license", "lgpl"),
    (r"(gnu )?general public license", "gpl"),
    (r"gnu (?=[al]?gpl)", ""),
    (r"(gnu )?free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"creative commons", "cc"),
    (r"cc attribution", "cc by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv(ative)?s", "nd"),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(version |v ?)(?=\d)", ""),
    (
        r"\b([\d.]{1,4}) (or later )?of the ([al]?gpl|gfdl|mpl|apache license)\b",
        "$3 $1 $2",
    ),
    (r"  +", " "),
)

_UNDER_THE_PATTERN = (
    r"\bunder (the terms (and conditions )?of )?(either (of )?|both )?(the |an? )?"
)
_LICENSE_PREFIX_PATTERN = rf"({_UNDER_THE_PATTERN}|\b(covered by|governed by|subject to)( the terms of)? (the |an? )?|^license )"
_NEGATION_PATTERN = r"\b(not|never|no longer) (be |been )?(licensed|released|distributed|available|published) under"
# Matches the start of a licence name, including some licences that have no rule.
_LICENSE_NAME_PATTERN = r"(mit|expat|isc|(new |[23] clause )?bsd|apache|mpl|[al]?gpl|cc0?|epl|eupl|cddl|sspl|busl|gfdl|licenseref)\b"
# Other names are matched by structure: a few words between an article and "license", or one word and a version.
_LICENSE_TITLE_PATTERN = (
    r"((?!(of|in|the|this|that|same|full|above|attached|included) )\S+ ){1,4}license\b"
)
_OTHER_LICENSE_PREFIX_PATTERN = rf"(and |or ){{1,2}}((under (the terms of )?)?(the|an?) (?={_LICENSE_TITLE_PATTERN})|(?=[a-z]+ \d+\.\d))"

# A sentence can have several clauses. It is split at CONTRAST_PATTERN, and clauses matching LICENSE_STATEMENT_PATTERN
# are split again at each LICENSE_SEPARATOR_PATTERN, which precedes a licence name.
CONTRAST_PATTERN = r" but (?=(\w+ ){0,3}under )"
LICENSE_STATEMENT_PATTERN = rf"^(?!.*{_NEGATION_PATTERN}).*{_LICENSE_PREFIX_PATTERN}"
LICENSE_SEPARATOR_PATTERN = rf" ((and |or ){{1,2}}(the |an? )?|(and |or ){{0,2}}{_UNDER_THE_PATTERN})(?={_LICENSE_NAME_PATTERN})| {_OTHER_LICENSE_PREFIX_PATTERN}"

_GNU_VERSIONS = (
    ("AGPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "2.0"),
    ("LGPL", "3.0"),
    ("GPL", "2.0"),
    ("GPL", "3.0"),
)
_CC_TERMS = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")
# Licence and category for names with no version. In that case the GNU licences allow any version to be chosen.
_UNVERSIONED_LICENSES = {
    "agpl": ("AGPL-3.0-or-later", "copyleft"),
    "lgpl": ("LGPL-2.0-or-later", "copyleft"),
    "gpl": ("GPL-1.0-or-later", "copyleft"),
    "gfdl": ("GFDL-1.1-or-later", "copyleft"),
    "mpl": ("LicenseRef-MPL", "copyleft"),
    **{
        f"cc-{terms.lower()}": (f"LicenseRef-CC-{terms}", category)
        for terms, category in _CC_TERMS.items()
    },
}
_GRANT_PATTERN = r"\b(released|(re)?distributed?|available|published|provided|offered|shared|used|covered|governed)\b.{0,60}?"
_GENERIC_LICENSE_PATTERN = r".{0,80}\b(license|[al]?gpl|mpl|gfdl|cc)\b"

# A full licence text mentions other licences and quotes sample notices, so it is matched as one span from its title
# to a closing sentence: the end of its appendix if present, otherwise the end of its terms.
_CLOSING_PATTERNS = {
    "end_of_terms": r"^end of terms and conditions$",
    "gnu_disclaimer": r"hereby disclaims all copyright interest in the (program|library)",
    "gpl_end": r"use the lgpl instead of this license",
    "lgpl_end": r"whether future versions of the lgpl shall apply",
    "gfdl_end": r"to permit their use in free software",
    "mpl1_end": r"text of this exhibit a may differ slightly",
    "mpl2_end": r"incompatible with secondary licenses as defined by the mpl",
    "artistic_end": r"package is provided as is and without any express or implied warranties",
    "cc0_end": r"has no duty or obligation with respect to this cc0",
}
_FULL_TEXT_LICENSES = {
    "Apache-2.0": (
        "permissive",
        r"^apache license 2\.0 january 2004",
        "apache_see end_of_terms",
    ),
    "GPL-1.0-only": (
        "copyleft",
        r"^gpl 1 february 1989",
        "gnu_disclaimer end_of_terms",
    ),
    "GPL-2.0-only": ("copyleft", r"^gpl 2 june 1991", "gpl_end end_of_terms"),
    "GPL-3.0-only": ("copyleft", r"^gpl 3 29 june 2007", "gpl_end end_of_terms"),
    "AGPL-3.0-only": ("copyleft", r"^agpl 3 19 november 2007", "gnu_copy end_of_terms"),
    "LGPL-2.0-only": ("copyleft", r"^lgpl 2 june 1991", "gnu_disclaimer end_of_terms"),
    "LGPL-2.1-only": (
        "copyleft",
        r"^lgpl 2\.1 february 1999",
        "gnu_disclaimer end_of_terms",
    ),
    "LGPL-3.0-only": ("copyleft", r"^lgpl 3 29 june 2007", "lgpl_end"),
    "GFDL-1.2-only": ("copyleft", r"^gfdl (license )?1\.2 november 2002", "gfdl_end"),
    "GFDL-1.3-only": ("copyleft", r"^gfdl (license )?1\.3 3 november 2008", "gfdl_end"),
    "MPL-1.1": ("copyleft", r"^mpl (license )?1\.1$", "mpl1_end"),
    "MPL-2.0": ("copyleft", r"^mpl (license )?2\.0$", "mpl2_end"),
    "Artistic-1.0-Perl": ("copyleft", r"^the artistic license$", "artistic_end"),
    "CC0-1.0": ("public_domain", r"^cc0 1\.0 universal$", "cc0_end"),
}


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(\.0)?(?![.\d])" if minor == "0" else rf"{major}\.{minor}\b"


# Maps each sentence id to a pattern over normalised text. A sentence gets the id of the first pattern that matches.
SENTENCE_PATTERNS: dict[str, str] = {
    **{
        f"{name.lower()}_title": title
        for name, (_, title, _) in _FULL_TEXT_LICENSES.items()
    },
    **_CLOSING_PATTERNS,
    "denial": _NEGATION_PATTERN,
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"above copyright notice and this permission notice shall be included",
    "mit_as_is": r"software is provided as is without warranty of any kind",
    "isc_grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without",
    "isc_as_is": r"software is provided as is and the authors? disclaims? all warranties",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorse": r"be used to endorse or promote products derived from this software",
    "bsd_as_is": r"software is provided by .{1,120} as is and any express or implied warranties",
    "apache_comply": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "gnu_no_fitness": r"without even the implied warranty of merchantability",
    "gnu_see": r"see the [al]?gpl for more details",
    "gnu_copy": r"you should have received a copy of the [al]?gpl",
    "mpl_copy": r"if a copy of the mpl was not distributed with this file",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "mit_name": rf"{_LICENSE_PREFIX_PATTERN}(mit|expat)( license|$)",
    "isc_name": rf"{_LICENSE_PREFIX_PATTERN}isc( license|$)",
    "bsd3_name": rf"{_LICENSE_PREFIX_PATTERN}(bsd 3 clause|3 clause bsd|new bsd)",
    "bsd2_name": rf"{_LICENSE_PREFIX_PATTERN}(bsd 2 clause|2 clause bsd|simplified bsd)",
    "apache_name": rf"{_LICENSE_PREFIX_PATTERN}apache (software )?(license )?{_build_version_pattern('2.0')}",
    "mpl_name": rf"{_LICENSE_PREFIX_PATTERN}mpl {_build_version_pattern('2.0')}",
    "cc0_name": rf"{_LICENSE_PREFIX_PATTERN}(cc )?(cc0|cc zero)",
    **{
        f"{family}-{version}{suffix}".lower(): (
            rf"{_LICENSE_PREFIX_PATTERN}{family.lower()} (license )?(as published by the free software foundation )?(either )?"
            rf"{_build_version_pattern(version)}{suffix_pattern}"
        )
        for family, version in _GNU_VERSIONS
        for suffix, suffix_pattern in (("_later", r".{0,60}\blater\b"), ("_only", ""))
    },
    **{
        f"cc-{terms}-{version}_name".lower(): rf"{_LICENSE_PREFIX_PATTERN}cc {terms.lower().replace('-', ' ')} {_build_version_pattern(version)}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
    **{
        f"{name}_any": rf"{_LICENSE_PREFIX_PATTERN}{name.replace('-', ' ')}\b(?! (nc\b|nd\b|sa\b|\d))"
        for name in _UNVERSIONED_LICENSES
    },
    "dedication": r"(released|placed|dedicated) (in|into|to) the public domain",
    "reserved": r"all rights reserved",
    "copyright": r"^copyright (c )?\d{4}",
    "bare_name": r"(^|\b(is|are) )([al]?gpl|cc by( nc| nd| sa)*)( [\d.]+)?( international| licensed?)*$",
    "unknown": rf"\blicensed under\b|({_GRANT_PATTERN} under|\b(is|are) under (the|an?))\b{_GENERIC_LICENSE_PATTERN}|^license \w",
}


@dataclass(frozen=True)
class LicenseRule:
    """A licence and its ordered sentence ids. A trailing ``?`` marks an id as optional; ``...`` is a wildcard."""

    license: str
    category: str
    sequence: str


def _build_grant_rule(license_id: str, category: str, sequence: str) -> LicenseRule:
    """Build a rule that also consumes a leading "all rights reserved", so the grant is not marked proprietary."""
    return LicenseRule(license_id, category, f"reserved? copyright? {sequence}")


_GNU_TAIL = "gnu_no_warranty? gnu_no_fitness? gnu_see? gnu_copy?"

# Rules are applied in order and consume the sentences they match, so longer sequences must precede their prefixes.
RULES: tuple[LicenseRule, ...] = (
    *(
        _build_grant_rule(name, category, f"{name.lower()}_title {tail}")
        for name, (category, _, closing_ids) in _FULL_TEXT_LICENSES.items()
        for tail in (*(f"... {closing_id}" for closing_id in closing_ids.split()), "")
    ),
    _build_grant_rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorse bsd_as_is?",
    ),
    _build_grant_rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorse bsd_as_is?",
    ),
    _build_grant_rule(
        "BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_as_is?"
    ),
    _build_grant_rule("BSD-3-Clause", "permissive", "bsd3_name"),
    _build_grant_rule("BSD-2-Clause", "permissive", "bsd2_name"),
    _build_grant_rule("MIT", "permissive", "mit_grant mit_notice mit_as_is?"),
    _build_grant_rule("MIT", "permissive", "mit_name"),
    _build_grant_rule("ISC", "permissive", "isc_grant isc_as_is"),
    _build_grant_rule("ISC", "permissive", "isc_name"),
    _build_grant_rule(
        "Apache-2.0",
        "permissive",
        "apache_name apache_comply? apache_copy? apache_as_is? apache_see?",
    ),
    _build_grant_rule("MPL-2.0", "copyleft", "mpl_name mpl_copy?"),
    *(
        _build_grant_rule(
            f"{family}-{version}-{scope}",
            "copyleft",
            f"{family.lower()}-{version}{suffix} {_GNU_TAIL}",
        )
        for family, version in _GNU_VERSIONS
        for suffix, scope in (("_later", "or-later"), ("_only", "only"))
    ),
    *(
        _build_grant_rule(
            f"CC-{terms}-{version}", category, f"cc-{terms.lower()}-{version}_name"
        )
        for terms, category in _CC_TERMS.items()
        for version in _CC_VERSIONS
    ),
    *(
        _build_grant_rule(license_id, category, f"{name}_any {_GNU_TAIL}")
        for name, (license_id, category) in _UNVERSIONED_LICENSES.items()
    ),
    _build_grant_rule("CC0-1.0", "public_domain", "cc0_name"),
    _build_grant_rule("Unlicense", "public_domain", "unlicense_grant mit_as_is?"),
    _build_grant_rule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "reserved"),
)

# Sentences that do not raise a document's category to "unknown" when no rule matches them.
NEUTRAL_SENTENCE_IDS = ("copyright", "denial")
