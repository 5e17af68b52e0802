"""Column expressions for text spans. They run in the JVM and require no shuffle.

A span is a struct with zero-based offsets ``start`` (inclusive) and ``end`` (exclusive).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40
_PAGE_CHARS = 512
_SUM_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def find(text: Column, patterns: Sequence[str]) -> Column:
    """Return each pattern's leftmost non-overlapping matches as an array of spans in code points.

    Each span also has the matched ``value`` and the context ``before`` and ``after`` it, which
    stops at neighbouring matches of the same pattern.
    """

    def split_on_pattern(pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            return F.when(F.size(values) > 0, F.array(values, F.split(text, pattern)))

        return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    def build_spans(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        spans = F.transform(
            let(offset_deltas, _running_sum),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )
        return F.when(parts.isNotNull(), spans).otherwise(F.array())

    return F.transform(F.array(*map(split_on_pattern, patterns)), build_spans)


def tag_spans(spans: Column, kind: str, base: bool) -> Column:
    """Keep only each span's bounds, and add its ``kind`` and whether a ``base`` rule matched it."""
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.lit(base).alias("base"),
        ),
    )


def sort_spans(spans: Column, keys: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort the spans by their ``keys``."""
    keyed = F.transform(spans, lambda span: F.struct(*keys(span), span.alias("span")))
    return F.sort_array(keyed)["span"]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    def sort_bounds(input_spans: Column) -> Column:
        starts = F.sort_array(input_spans["start"])
        ends = F.sort_array(input_spans["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return let(let(spans, sort_bounds), merge_bounds)


def between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``extract(start, end)`` to the gaps before, between and after sorted, disjoint spans."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        extract,
    )


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each merged span in ``text`` with ``mask``, or return null if there are no spans."""

    def extract_substring(pages: Column, start: Column, end: Column) -> Column:
        # Locating a code point requires a linear scan, so scan only the pages covering the range.
        first_page, last_page = (
            F.floor(bound / _PAGE_CHARS).cast("int") for bound in (start, end)
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.substring(page_text, start % _PAGE_CHARS + 1, end - start)

    def apply_mask(merged: Column) -> Column:
        unmasked_parts = let(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0),
            lambda pages: between(
                merged, F.length(text), lambda a, b: extract_substring(pages, a, b)
            ),
        )
        return F.when(F.size(merged) > 0, F.array_join(unmasked_parts, mask))

    return let(merge_spans(spans), apply_mask)


def _running_sum(numbers: Column) -> Column:
    """Compute the cumulative sum in blocks, since each append copies the accumulator array."""

    def compute_prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = compute_prefix_sums(
            F.lit(0), F.transform(blocks, lambda block: total(block).cast("int"))
        )
        return F.zip_with(
            F.slice(offsets, 1, F.size(blocks)),
            blocks,
            lambda offset, block: F.slice(
                compute_prefix_sums(offset, block), 2, _SUM_BLOCK
            ),
        )

    block_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_SUM_BLOCK))
    return F.flatten(
        let(
            F.transform(block_starts, lambda i: F.slice(numbers, i, _SUM_BLOCK)),
            accumulate_blocks,
        )
    )
