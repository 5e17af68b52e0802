"""Pattern- and entropy-based secret detection using only Spark's built-in functions.

Base rules match assignments to secret keywords, access key ids and long hexadecimal strings. In
addition, any run of token characters is flagged if one of its windows reaches the entropy threshold
of its character class, unless it matches the allow-list.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.corpus import sanitised_text
from ticketlake.llm.spans import find, let, tag_spans, mask_spans, sort_spans


class CharacterClass(NamedTuple):
    """Flags runs of ``alphabet`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
)

_WORD_PATTERN = r"[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])"
_SEPARATOR_PATTERN = r"[_+/-]++(?:[A-Za-z]?[0-9]*+(?=[_+/-]|$))?"

# Patterns for harmless high-entropy strings; a candidate containing a match is not flagged.
ALLOW_LIST = (
    r"^[0-9_+/-]++$",  # numbers and dates
    rf"^(?:{_WORD_PATTERN}|{_SEPARATOR_PATTERN})++[0-9]*+$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme|redacted|x{8}",  # placeholders
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # alphabets and keyboard rows
)

BASE_KINDS = ("assign", "access", "hex")

_SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"""(?i)({_SECRET_KEYWORD_PATTERN})["']? *+[:=] *+["']?([A-Z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_LONG_HEX_PATTERN = r"[0-9a-f]{32,}"


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` in code points, sorted by start, then kind.

    Each span has a ``kind`` and a ``base`` flag, set if a base rule matched it. Base spans are never
    suppressed, and spans of different kinds may overlap. Null or empty text has no spans.
    """
    spans = let(
        sanitised_text(), lambda text: _find_secret_spans(text, classes, allow_list)
    )
    kinds = F.lit([*BASE_KINDS, *(char_class.kind for char_class in classes)])
    sorted_spans = sort_spans(
        spans, lambda span: [span["start"], F.array_position(kinds, span["kind"])]
    )
    return documents.select(F.col("doc_id").cast("long"), sorted_spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each run of secrets in ``text`` with ``mask``, preserving rows, columns and nulls."""
    masked = let(
        sanitised_text(),
        lambda text: mask_spans(
            text, _find_secret_spans(text, classes, allow_list), mask
        ),
    )
    return documents.withColumn("text", F.coalesce(masked, "text"))


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    With character counts c, the entropy is log2(window) - sum(c log2 c) / window. Each step changes
    only two counts, so the sum is updated incrementally.
    """
    terms = F.lit([count * math.log2(max(count, 1)) for count in range(window + 1)])

    def update_count(state: Column, code: Column, delta: int) -> Column:
        count = F.element_at(state["counts"], code)
        counts = F.transform(
            state["counts"], lambda n, i: n + delta * (i == code - 1).cast("int")
        )
        return F.struct(
            counts.alias("counts"),
            (state["sum"] - terms[count] + terms[count + delta]).alias("sum"),
            state["least"].alias("least"),
        )

    def update_min(state: Column) -> Column:
        return state.withField("least", F.least(state["least"], state["sum"]))

    def slide_window(state: Column, step: Column) -> Column:
        after_removal = update_count(state, step["leaving"], -1)
        return let(
            let(after_removal, lambda acc: update_count(acc, step["entering"], 1)),
            update_min,
        )

    def compute_min_sum(codes: Column) -> Column:
        counts = F.array_repeat(F.lit(0), len(alphabet)).alias("counts")
        initial_state = F.struct(
            counts, F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least")
        )
        first_window = F.aggregate(
            F.slice(codes, 1, window),
            initial_state,
            lambda acc, code: update_count(acc, code, 1),
        )
        steps = F.transform(
            F.slice(codes, window + 1, F.size(codes)),
            lambda code, i: F.struct(codes[i].alias("leaving"), code.alias("entering")),
        )
        return F.aggregate(steps, let(first_window, update_min), slide_window)["least"]

    codes = F.transform(F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char))
    return math.log2(window) - let(codes, compute_min_sum) / window


def _find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def find_high_entropy_spans(runs: Column, char_class: CharacterClass) -> Column:
        kind, alphabet, window, min_bits = char_class
        candidates = F.filter(runs, lambda run: ~run.value.rlike(allow_pattern))
        high_entropy = F.filter(
            candidates,
            lambda run: max_window_entropy(run.value, alphabet, window) >= min_bits,
        )
        return tag_spans(high_entropy, kind, base=False)

    def tag_secrets(matches: Column) -> Column:
        return F.concat(
            tag_spans(F.filter(matches[0], has_min_value_length), "assign", base=True),
            tag_spans(matches[1], "access", base=True),
            tag_spans(matches[2], "hex", base=True),
            *(
                find_high_entropy_spans(matches[i], char_class)
                for i, char_class in enumerate(classes, 3)
            ),
        )

    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    run_patterns = (
        f"[{_character_ranges(char_class.alphabet)}]{{{char_class.window},}}"
        for char_class in classes
    )
    return let(
        find(
            text,
            [
                _ASSIGNMENT_PATTERN,
                _ACCESS_KEY_PATTERN,
                _LONG_HEX_PATTERN,
                *run_patterns,
            ],
        ),
        tag_secrets,
    )


def _character_ranges(alphabet: str) -> str:
    """Convert the alphabet to regex character ranges, which match far faster than a list."""
    codes = set(map(ord, alphabet))
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends)
    )
