"""Digests of typed text spans, shared by the scans that report them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def span_digest(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Per document, the number of spans of each base kind, a digest of those, and all spans as text."""
    spans = F.col("spans")
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    own = F.filter(spans, lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *map(number, base), F.sha2(joined(own), 256).alias("base_sha256"), joined(spans).alias("spans"))
