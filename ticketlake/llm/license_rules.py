"""Normalisation rules, sentence patterns and matching rules for licence detection."""

from collections.abc import Iterator
from typing import NamedTuple

# Prefilter: only sentences with one of these keywords are classified. It runs before
# normalisation, so it must match every known sentence regardless of punctuation or line wrapping.
LEGAL_KEYWORD_PATTERN = (
    r"licen[sc]|lizenz|copyright|©|rights|rechte|droits|derechos|permission|redistribut|warrant"
    r"|public[\W_]+domain|creative[\W_]*commons|\bcc[ -]?(?:by|0)|gpl|endorse|later version"
    r"|either version|\(c\)[\W_]*[0-9]{4}"
    r"|(?<![a-z0-9])(?:apache|[me]plv?|bsd|[234][\W_]+clause|cc[\W_]*(?:by|0|zero|attribution))"
    r"(?![a-z])"
)

# Regex replacements, applied in order, that normalise a lowercased sentence.
NORMALISATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?<![0-9])\.|\.(?![0-9])|[^\p{L}0-9.]", " "),
    (r" {2,}", " "),
    (r"licenc(?=e|ing)", "licens"),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative ?commons(?: org licenses)?", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" as published by the free software foundation", ""),
    (r"(?: either)?(?: version | v ?|(?<=pl)v)(?=[0-9])", " "),
    (r"\b([0-9])\.0\b", "$1"),
)

# A sentence that negates a licence is never labelled as a known sentence.
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:licensed|released|distributed|available|covered|in the)\b"


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence labels to a ``license``."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_GRANT_PATTERN = (
    r"\b(?:under|terms of|governed by|subject to|license(?: identifier)?)\b.{0,40}?\b"
)
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Maps each sentence label to a regex for its normalised form. Labels may reference capture groups
# as $1 and so on. A sentence that matches several patterns gets all their labels, in order.
SENTENCES = {
    "copyright": r"\bcopyright (?:copyright )?[0-9]{4}",
    "all_rights_reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "mit_name": rf"{_GRANT_PATTERN}mit license\b|\blicense (?:identifier )?mit\b|\bmit licensed\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_name_$1": rf"{_GRANT_PATTERN}(?:bsd )?([234]) clause\b",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorsement": "be used to endorse or promote products",
    "apache_name_$1": rf"{_GRANT_PATTERN}apache (?:software )?(?:license )?(2|1\.1)\b",
    "mpl_name_$1": rf"{_GRANT_PATTERN}mpl (2|1\.1)\b",
    "epl_name_$1": rf"{_GRANT_PATTERN}epl ([12])\b",
    "$1_name": rf"{_GRANT_PATTERN}([al]?gpl)\b",
    "gnu_version_$1": r"gpl (2\.1|[23])\b",
    "or_later": r"gpl [0-9].{0,40}?\bor (?:at your option )?(?:any )?later\b",
    "cc_$1": rf"{_GRANT_PATTERN}cc (by(?: nc)?(?: sa| nd)?)\b",
    "cc_version_$1": r"\bcc by(?: nc)?(?: sa| nd)?(?: license)? (2\.5|[234])\b",
    "cc_zero": r"\bcc ?0\b|\bcc zero\b",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": r"(?:\bis|dedicated|placed|released) (?:in|into|to) the public domain",
    "no_warranty": r"\bas is\b.{0,60}?warrant|without any warranty",
}


def _shorten_version(version: str) -> str:
    return version.removesuffix(".0")


def _gnu_rules(family: str) -> Iterator[LicenseRule]:
    label = f"{family.lower()}_name"
    for version in _GNU_VERSIONS[family]:
        versioned_labels = (label, f"gnu_version_{_shorten_version(version)}")
        yield LicenseRule(
            f"{family}-{version}-or-later", "copyleft", (*versioned_labels, "or_later")
        )
        yield LicenseRule(f"{family}-{version}-only", "copyleft", versioned_labels)
    yield LicenseRule(family, "copyleft", (label,))


def _cc_rules(terms: str) -> Iterator[LicenseRule]:
    label = f"cc_{terms.lower().replace('-', '_')}"
    category = _CC_TERMS[terms]
    for version in _CC_VERSIONS:
        versioned_labels = (label, f"cc_version_{_shorten_version(version)}")
        yield LicenseRule(f"CC-{terms}-{version}", category, versioned_labels)
    yield LicenseRule(f"CC-{terms}", category, (label,))


_BSD = ("bsd_grant", "bsd_source", "bsd_binary")

# Order matters: at each position, the first matching rule applies and consumes its sentences.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", ("all_rights_reserved", *_BSD, "bsd_endorsement")
    ),
    LicenseRule("BSD-2-Clause", "permissive", ("all_rights_reserved", *_BSD)),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    *(
        LicenseRule(f"BSD-{n}-Clause", "permissive", (f"bsd_name_{n}",))
        for n in (2, 3, 4)
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "no_warranty")),
    LicenseRule("MIT", "permissive", ("mit_name",)),
    LicenseRule("ISC", "permissive", ("isc_grant", "no_warranty")),
    LicenseRule("Apache-2.0", "permissive", ("apache_name_2",)),
    LicenseRule("Apache-1.1", "permissive", ("apache_name_1.1",)),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_name_2",)),
    LicenseRule("MPL-1.1", "copyleft", ("mpl_name_1.1",)),
    LicenseRule("EPL-2.0", "copyleft", ("epl_name_2",)),
    LicenseRule("EPL-1.0", "copyleft", ("epl_name_1",)),
    *(rule for family in _GNU_VERSIONS for rule in _gnu_rules(family)),
    *(rule for terms in _CC_TERMS for rule in _cc_rules(terms)),
    LicenseRule("CC0-1.0", "public_domain", ("cc_zero", "public_domain")),
    LicenseRule("CC0-1.0", "public_domain", ("cc_zero",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense", "public_domain")),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("all_rights_reserved",)),
)
