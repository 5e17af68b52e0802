"""Text statistics used by the quality rules, computed for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.arrays import GOLDEN_RATIO_64, run_start_mask, flatten_bytes, mix64

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this have are from or
    der die das und den von zu mit ist des sich nicht ein eine auf für im dem als auch
    de la le et les un une du en que est pour qui dans par sur au avec ne pas
    el y los del las se por con no una su para es al lo como
""".split()

# RE2 patterns for the word categories to count.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_plain_words": r"^[\p{Ps}\p{Pi}\"'¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[\p{Pe}\p{Pf}\"]?[.,;:!?]?$",
    "n_capital_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "n_noisy_words": r"[!?#*$%&|<>=~^_]{2}",
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    "n_doubled_words",
    *_WORD_PATTERNS,
)


def compute_signals(texts: pa.Array) -> pa.StructArray:
    """Compute each text's ``SIGNALS``, splitting words on ASCII whitespace and lines on "\\n".

    Blank lines are ignored. ``n_repeat_words`` counts words in any trigram that occurs more than
    once in the text; ``n_doubled_words`` counts words equal to the preceding word.
    """
    text_ids, word_ids, vocabulary = _dictionary_encode(
        pc.ascii_split_whitespace(texts)
    )

    def sum_per_text(
        values: np.ndarray | None, group_ids: np.ndarray = text_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)).astype(np.int64)

    def sum_word_values(values: pa.Array) -> np.ndarray:
        return sum_per_text(values.to_numpy(zero_copy_only=False)[word_ids])

    data, offsets = flatten_bytes(texts)
    line_text_ids, line_ids, _ = _dictionary_encode(pc.split_pattern(texts, "\n"))
    line_counts = sum_per_text(None, line_text_ids)
    signals = {
        "n_words": sum_per_text(None),
        "word_chars": sum_word_values(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_SYMBOLS[data]), offsets)),
        "n_dup_lines": line_counts
        - sum_per_text(None, np.unique(line_text_ids << 32 | line_ids) >> 32),
        "n_repeat_words": sum_per_text(_in_repeated_window(text_ids, word_ids)),
        "n_lines": line_counts,
        "n_stop_words": sum_word_values(pc.is_in(vocabulary, pa.array(STOP_WORDS))),
        "n_doubled_words": sum_per_text(
            ~run_start_mask(word_ids) & ~run_start_mask(text_ids)
        ),
    }
    for name, pattern in _WORD_PATTERNS.items():
        signals[name] = sum_word_values(pc.match_substring_regex(vocabulary, pattern))
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def _dictionary_encode(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and dictionary code of each non-blank part, plus the dictionary."""
    encoded = parts.values.dictionary_encode()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    text_ids = pc.list_parent_indices(parts).to_numpy()
    codes = encoded.indices.to_numpy()
    return text_ids[non_blank[codes]], codes[non_blank[codes]], encoded.dictionary


def _in_repeated_window(text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    hashes = mix64((text_ids << 32 | word_ids).view(np.uint64) + GOLDEN_RATIO_64)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_hashes = (
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )[starts]
    order = np.argsort(trigram_hashes)
    is_first = run_start_mask(trigram_hashes[order])
    repeat_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    in_repeat = np.zeros(len(word_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    return in_repeat
