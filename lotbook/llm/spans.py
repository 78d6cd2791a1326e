"""Text spans, represented as half-open [start, end) intervals."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
