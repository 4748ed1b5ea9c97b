"""Text positions as columns: ``array<struct<kind:string,start:int,end:int>>``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


def spans_array(rows: list[list[Span]]) -> pa.Array:
    """Lists of ``(kind, start, end)`` as an Arrow array of type SPANS."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in rows], pa.list_(kind))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of these kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
