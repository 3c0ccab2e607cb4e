"""Find, filter and replace text spans using built-in Spark expressions.

Spans are stored in an array column alongside the text, so no shuffle is needed. Offsets are in code points,
zero-based and end-exclusive. No step rescans the text from the start for each span, which would be quadratic.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of context characters captured on each side of a match.
_CONTEXT_CHARS = 32
_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive running sum or maximum of an array of non-negative integers.

    `aggregate` copies its accumulator array at every step, so long arrays are scanned in blocks.
    """

    def scan(values):
        def accumulate(acc, value):
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(values, F.array(F.lit(0)), accumulate)

    def scan_in_blocks(values):
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return let(
            F.transform(
                starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK))
            ),
            merge_blocks,
        )

    def merge_blocks(blocks):
        def apply_carries(carries):
            def apply_carry(block, index):
                return F.transform(
                    F.slice(block, 2, _SCAN_BLOCK),
                    lambda value: combine(carries[index], value),
                )

            return F.flatten(F.transform(blocks, apply_carry))

        return let(
            scan(F.transform(blocks, lambda block: F.element_at(block, -1))),
            apply_carries,
        )

    return let(numbers, scan_in_blocks)


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value, before, after) structs.

    Offsets are derived from the lengths of the matches and the gaps between them. The context in `before` and
    `after` is truncated at adjacent matches. The pattern must not match the empty string.
    """

    def locate_matches(values, gaps):
        def build_match_structs(ends):
            return F.transform(
                values,
                lambda value, index: F.struct(
                    (ends[index] - F.length(value)).alias("start"),
                    ends[index].alias("end"),
                    value.alias("value"),
                    F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                        "before"
                    ),
                    F.substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
                ),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            build_match_structs,
        )

    def locate_if_nonempty(values):
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_if_nonempty)


def with_previous_max_end(spans: Column) -> Column:
    """Sort spans by start, then longest first, and add `reach`: the maximum end offset of all preceding spans.

    The sort is stable for spans with the same start and end.
    """

    def with_sort_key(span, index):
        return F.struct(
            span["start"],
            (-span["end"]).alias("longest"),
            index.alias("number"),
            span.alias("span"),
        )

    def add_previous_max_end(sorted_spans):
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.transform(
                sorted_spans,
                lambda span, index: span.withField(
                    "reach", F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                ),
            ),
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"], add_previous_max_end
    )


def replace_spans(
    text: Column, spans: Column, build_placeholder: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `build_placeholder(span)`. Overlapping spans share the first one's placeholder."""

    def rewrite(utf32_bytes):
        def slice_text(start, end):
            # UTF-32 is fixed-width, so positions map directly to byte offsets. The space preserves a leading U+FEFF (BOM).
            padded_bytes = F.concat(
                F.lit(b"\0\0\0 "),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.substr(F.decode(padded_bytes, "UTF-32"), F.lit(2))

        def render_gap_and_placeholder(span):
            return F.when(
                span["start"] >= span["reach"],
                F.concat(
                    slice_text(span["reach"], span["start"]), build_placeholder(span)
                ),
            )

        suffix = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.concat(
            F.array_join(
                F.transform(with_previous_max_end(spans), render_gap_and_placeholder),
                "",
            ),
            suffix,
        )

    return F.when(F.size(spans) > 0, let(F.encode(text, "UTF-32"), rewrite)).otherwise(
        text
    )
