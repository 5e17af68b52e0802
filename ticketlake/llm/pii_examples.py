"""Labelled training sentences for the default PII model. All values are synthetic.

In a format, "#" is a digit, "N" a digit from 2 to 9, "x" a hexadecimal digit and "~" a word.
"""

import json
import random
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Value formats and context prefixes for each kind of PII. None holds the hard negatives.
_FORMATS = {
    "email": "~ at ~ dot com|~.~ [at] ~ [dot] org|~(at)~.de|~## AT ~ DOT net|~ @ ~.fr|~ [at] ~.com",
    "ip": "2xxx:xxx:xxxx::xxxx:xxxx|fe80::xxx:xxxx:xxxx|2xxx:xxxx:xxxx:x:xxxx:xxx:xxxx:xxxx",
    "card": "4###############|5### #### #### ####|N###-####-####-####|4###.####.####.####"
    "|################|37## ###### #####",
    "phone": "(N##) N##-####|N##-N##-####|N##.N##.####|0N# #######|0N ## ## ## ##|0N##/######"
    "|0N## ### ####",
    "ssn": "###-##-####|N##-##-####",
    "iban": "DE## #### #### #### #### ##|FR#########################|GB## WEST #### #### #### ##",
    None: "20##-0N-1#|1#.0N.19##|0N/1#/20##|19##-20##|19## 20##|N## ### ###|N.###.###|N#|N##|N###"
    "|N#####|N#######|N########|1N########|1N###########|978-#-###-#####-#|N#.######|N##-N##"
    "|1#:N#:N#|N.#.N###.N##|N# N# N# N# N#|19## 19## 20## 20##|~ at ~.~|~ at ~.com|AB##########"
    "|N#####################|+N.##|+N# ###|N####-####",
}
_CONTEXT_PREFIXES = {
    "email": "Write to|E-mail:|Contact|Courriel :",
    "ip": "Login from|Client IP|Connected host",
    "card": "Card number|Paid with Visa|Kreditkarte:|Tarjeta",
    "phone": "Call|Phone:|Tel.|Reach me on|Telefon|Mobile",
    "ssn": "SSN|Social security number:",
    "iban": "IBAN|Transfer it to|Konto:",
    None: "Order|Invoice no.|ISBN|Serial number|Tracking id|Version|Part|Total:|Date|Pages|Ticket",
}
# Formats that can only be classified from the preceding context.
_AMBIGUOUS_FORMATS = {
    "phone": "N##N######|N## N## ###",
    "ssn": "N########|### ## ####",
    None: "################|N##-N##-####|###-##-####|N###-####-####-####",
}
_FILLER_WORDS = "the and of report morning maria lopez und heute jean pour river casa miller".split()

_LABELLED_SCHEMA = "array<struct<text: string, truth: array<struct<start: int, end: int, kind: string>>>>"


def generate_labelled_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows, each with a ``text`` and its ground-truth PII spans in ``truth``."""
    examples_json = json.dumps(list(_generate_examples(count, random.Random(seed))))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), _LABELLED_SCHEMA))
    )


def _generate_examples(count: int, rng: random.Random) -> Iterator[dict]:
    def sample_option(options: str) -> str:
        return rng.choice(options.split("|"))

    def sample_filler() -> str:
        return "".join(
            f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(5))
        )

    placeholders = {
        "#": "0123456789",
        "N": "23456789",
        "x": "0123456789abcdef",
        "~": _FILLER_WORDS,
    }
    for kind in rng.choices([*_FORMATS, *[None] * 5], k=count):
        ambiguous = kind in _AMBIGUOUS_FORMATS and rng.random() < 0.15
        template = sample_option(
            _AMBIGUOUS_FORMATS[kind] if ambiguous else _FORMATS[kind]
        )
        value = "".join(rng.choice(placeholders.get(char, char)) for char in template)
        if kind in ("card", "iban") and rng.random() < 0.6:
            value = _with_check_digits(kind, value)
        prefix = sample_filler() + (
            f"{sample_option(_CONTEXT_PREFIXES[kind])} "
            if ambiguous or rng.random() < 0.5
            else ""
        )
        suffix = (
            sample_option(" |. |, |\n|! " + "| 12/29 " * (kind == "card"))
            + sample_filler()
        )
        true_spans = (
            [{"start": len(prefix), "end": len(prefix + value), "kind": kind}]
            if kind
            else []
        )
        yield {"text": prefix + value + suffix, "truth": true_spans}


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        rearranged = value[4:].replace(" ", "") + value[:2] + "00"
        remainder = int("".join(str(int(char, 36)) for char in rearranged)) % 97
        return f"{value[:2]}{98 - remainder:02}{value[4:]}"
    digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
    checksum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value[:-1] + str(-checksum % 10)
