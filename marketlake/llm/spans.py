"""Marked ranges of code points in texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.words import in_slices

Span = tuple[str, int, int]

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def in_order(spans: list[Span], kinds: Sequence[str]) -> list[dict]:
    """Spans sorted by start, then by the place of their kind in ``kinds``."""
    rank = {k: n for n, k in enumerate(kinds)}
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], rank[x[0]], x[2]))]


def spans_of(text: Column, find: Callable[[str], list[Span]], kinds: Sequence[str]) -> Column:
    """Apply ``find`` to whole texts; null texts have no spans."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array([in_order(find(t.as_py() or ""), kinds) for t in part], SPANS_ARROW), texts)

    return found(text)


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of some kinds, in the same order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
