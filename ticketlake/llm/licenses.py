"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

A text is split into sentences. Those with a legal keyword are normalised and labelled with the
known licence sentence they match, or "unknown". Ordered rules then map the label sequence to
licences, so a licence with a clause added or missing is not mistaken for the original. Detection
uses only column expressions and needs no shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import sanitised_text
from ticketlake.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    LEGAL_KEYWORD_PATTERN,
    RULES,
    SENTENCES,
    NORMALISATION_RULES,
    LicenseRule,
)
from ticketlake.llm.spans import let

UNKNOWN = "unknown"
NO_NOTICE = "none"
BLOCKED_CATEGORIES = ("restricted", "proprietary")

# A single line break does not end a sentence, since licence headers are line-wrapped.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.)\s|\n[\s#*/;-]{0,40}?\n|:\s*+(?=[#*/\s]*+(?:1\.|redistrib))"
)


def find_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category`` and ``sentences`` for each row.

    ``sentences`` holds the labels of the legal sentences. Licences are listed once each, in order
    of appearance, by SPDX identifier where there is one. The category is that of the most
    restrictive licence. If no licence matches, it is "unknown" when there are legal sentences and
    "none" otherwise, including for null or empty text.
    """
    labels = let(
        F.lower(sanitised_text()),
        lambda text: _classify_sentences(text, sentence_patterns),
    )
    labelled_df = documents.select(
        F.col("doc_id").cast("long"), labels.alias("sentences")
    )
    matched_df = labelled_df.withColumn(
        "found", _match_rules(F.col("sentences"), rules)
    )
    return matched_df.select(
        "doc_id",
        F.array_distinct("found.license").alias("licenses"),
        _strictest_category(F.col("sentences"), F.col("found")).alias("category"),
        "sentences",
    )


def drop_blocked_licenses(
    documents: DataFrame,
    blocked_categories: Sequence[str] = BLOCKED_CATEGORIES,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Drop rows whose ``find_licenses`` category is in ``blocked_categories``, keeping all columns.

    Raises ValueError for a category that does not exist, since it would silently filter nothing.
    """
    if invalid_categories := set(blocked_categories) - {
        *CATEGORIES,
        UNKNOWN,
        NO_NOTICE,
    }:
        raise ValueError(
            f"no such licence category: {', '.join(sorted(invalid_categories))}"
        )
    labels = let(
        F.lower(sanitised_text()),
        lambda text: _classify_sentences(text, sentence_patterns),
    )
    category = let(
        labels,
        lambda doc_labels: _strictest_category(
            doc_labels, _match_rules(doc_labels, rules)
        ),
    )
    return documents.filter(~category.isin(list(blocked_categories)))


def _strictest_category(labels: Column, matches: Column) -> Column:
    strictest = F.try_element_at(
        F.lit(list(CATEGORIES)), F.array_max(matches["strictness"])
    )
    return F.coalesce(
        strictest, F.when(F.size(labels) > 0, UNKNOWN).otherwise(NO_NOTICE)
    )


def _classify_sentences(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    def label_sentence(normalised: Column) -> Column:
        candidate_labels = (
            F.regexp_replace(
                F.regexp_substr(normalised, F.lit(pattern)), pattern, label
            )
            for label, pattern in sentence_patterns.items()
        )
        matched_labels = F.transform(
            F.array_compact(F.array(*candidate_labels)),
            lambda x: F.translate(x, " ", "_"),
        )
        return let(
            F.when(~normalised.rlike(NEGATION_PATTERN), matched_labels),
            lambda labels: F.when(F.size(labels) > 0, labels).otherwise(
                F.lit([UNKNOWN])
            ),
        )

    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(LEGAL_KEYWORD_PATTERN),
    )
    return F.flatten(
        F.transform(
            legal_sentences,
            lambda sentence: let(_normalise_sentence(sentence), label_sentence),
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_rules(labels: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the ``license`` and ``strictness`` of each rule match, from left to right."""
    outcomes = {}
    for license_id, category, rule_labels in rules:
        strictness = F.lit(CATEGORIES.index(category) + 1).alias("strictness")
        outcome = F.struct(F.lit(license_id).alias("license"), strictness)
        outcomes.setdefault(" ".join(rule_labels), outcome)
    rules_pattern = rf"(?<!\S)(?:{'|'.join(map(re.escape, outcomes))})(?!\S)"
    outcome_map = F.map_from_arrays(F.lit(list(outcomes)), F.array(*outcomes.values()))
    matches = F.regexp_extract_all(F.array_join(labels, " "), F.lit(rules_pattern), 0)
    return F.transform(matches, lambda sequence: outcome_map[sequence])
