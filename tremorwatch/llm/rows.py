"""Row identity and word patterns shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def row_key(*extra: str) -> Column:
    """64-bit identity of a document row, also where ``doc_id`` is null or repeated.

    Rows equal in ``doc_id`` and ``text`` share a key: they are copies and get equal results.
    """
    return F.xxhash64("doc_id", "text", *extra)


def with_defaults(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns of ``df``; a column it lacks is null."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n) for n in names])
