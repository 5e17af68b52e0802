"""Candidate span generation and feature extraction for the PII classifier.

The patterns use possessive quantifiers and are anchored at the start of a run, so they take linear
time and constant stack space on texts of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.llm.spans import find, let, total

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

# Context keywords that typically precede each kind of PII, or non-PII numbers ("other").
_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|write|contact|courriel|correo",
    "ip": "ip|host|client|login|logged|connected",
    "card": "card|visa|mastercard|amex|paid|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|reach|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "other": "order|invoice|isbn|serial|tracking|version|build|release|part|sku|ticket|item|total"
    "|price|date|page|pages|section|doi|timestamp|population",
}
_UNIT_PATTERN = r"%|€|\$|(?:eur|usd|km|kg|ms|bytes|units|people|times)\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return (F.size(octets) == 4) & F.forall(
        octets, lambda octet: octet.try_cast("double") <= 255
    )


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        return F.when(index % 2 == 1, doubled[digit.cast("int")]).otherwise(
            digit.cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        checksum = total(F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight))
        return F.length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    remainder = F.aggregate(F.split(rearranged, ""), F.lit(0), update_mod97)
    return value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,40}$") & (remainder == 1)


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` for candidate spans. Matches that pass ``certain`` skip the classifier."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT_PATTERN = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT | @ )"
_DOT_PATTERN = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z]{{2,}}+)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"[(0-9](?<![0-9+].)[0-9]{1,5}\)?(?:[ ./-]?[0-9]{2,8}+){1,5}(?![0-9])"
    ),
    CandidateGenerator(
        "ssn", r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}(?<!\w{3})[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidate spans, which may overlap, with ``kind``, ``generator`` and ``base``."""

    def annotate_matches(
        matches: Column, index: int, generator: CandidateGenerator
    ) -> Column:
        def annotate_span(span: Column) -> Column:
            return (
                span.withField("kind", F.lit(generator.kind))
                .withField("generator", F.lit(index))
                .withField("base", generator.certain(span["value"]))
            )

        return F.transform(matches[index], annotate_span)

    return let(
        find(text, [generator.pattern for generator in CANDIDATE_GENERATORS]),
        lambda matches: F.concat(
            *(
                annotate_matches(matches, *entry)
                for entry in enumerate(CANDIDATE_GENERATORS)
            )
        ),
    )


def extract_features(span: Column) -> Column:
    """Return a numeric feature array describing a candidate's format and surrounding text."""
    value = span["value"]
    before = F.lower(span["before"])
    after = F.lower(span["after"])
    has_keyword = {
        name: before.rlike(rf"\b(?:{words})\b[^\n]{{0,20}}$")
        for name, words in _CONTEXT_PATTERNS.items()
    }
    has_kind_keyword = F.coalesce(
        *(F.when(span["kind"] == kind, has_keyword[kind]) for kind in KINDS)
    )
    count_patterns = ("[0-9]", "[A-Za-z]", " ", r"\.", "-", "[/:]", r"[(\[]", "[0-9]++")
    format_patterns = (
        r"^\(?0",
        r"^[3-6]",
        r"^[0-9]{4}(?:[ .-][0-9]{4}){3}$",
        r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
        r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
        r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
        r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])",
        r"(?i)\bdot\b",
        r"(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk)$",
    )
    features = [
        *(span["generator"] == index for index in range(len(CANDIDATE_GENERATORS))),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in format_patterns),
        *(
            F.coalesce(validator(value), F.lit(False))
            for validator in (_is_card, _is_ip_address, _is_iban)
        ),
        has_kind_keyword,
        has_keyword["other"],
        before.rlike(r"[\w#/.,:+-]\z"),
        before.rlike(r"[0-9)] \z"),
        after.rlike(r"^(?:\w|[ ./,:-][0-9])"),
        after.rlike(f"^ ?(?:{_UNIT_PATTERN})"),
    ]
    return F.array(*(feature.cast("double") for feature in features))
