"""Secret scans over document histories, with a ledger of what was scanned.

Every version of a document is addressed by the SHA-256 of its content. The
ledger holds one row per content and rule version; a run scans only contents
that the current rules have not seen, each once however many documents hold
it, and joins the findings back to all of them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.llm.spans import SPANS, Span, spans_array

# Raise when a rule changes: contents are then scanned anew.
RULE_VERSION = 1
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")


def secret_spans(text: str | None) -> list[Span]:
    """``(kind, start, end)`` in characters, by start, then kind in the order of KINDS.

    ``assign``: a credential name, a colon or equals sign and a value of at least
    8 characters. ``access``: a cloud access key id. ``hex``: 32 or more
    hexadecimal digits in a row.
    """
    # One byte per character keeps the positions; characters outside Latin-1 match no rule.
    signs = (text or "").encode("latin-1", "replace")
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(signs.lower()) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(signs)]
    found += [("hex", *m.span()) for m in _HEX.finditer(signs)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(text: Column) -> Column:
    """Spans of secrets in each text; NULL and empty texts have none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return spans_array([secret_spans(text.as_py()) for text in texts])

    return spans(text)


def _ledger(docs: DataFrame, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None before the first scan."""
    try:
        return docs.sparkSession.read.schema(f"blob binary, spans {SPANS}, rules int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_history(docs: DataFrame, ledger: str, *, rules: int = RULE_VERSION) -> DataFrame:
    """``(doc_id, blob, spans)`` for every row of ``docs(doc_id, text)``, versions and repeats included.

    ``ledger`` is a folder on shared storage; a run appends the contents it
    scanned, in one atomic step per task commit, so a run that stops early is
    repeated without harm. A NULL text counts as empty. A NULL id is kept.
    """
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    versions = versions.withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths = versions.select("doc_id", "blob")
    # One document stands for each content, so texts move by document and a content
    # that fills a third of the table moves no text to one task.
    unseen = paths.groupBy("blob").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("holder"))
    known = _ledger(docs, ledger)
    if known is not None:
        unseen = unseen.join(known.filter(F.col("rules") == rules), "blob", "left_anti")
    holders = versions.withColumn("holder", F.coalesce("doc_id", F.lit(-1)))
    (
        holders.join(unseen.withColumnRenamed("blob", "unseen"), "holder")
        .filter("blob = unseen")
        .select("blob", find_secrets(F.col("text")).alias("spans"))
        .groupBy("blob")
        .agg(F.any_value("spans").alias("spans"))
        .withColumn("rules", F.lit(rules))
        .write.mode("append")
        .partitionBy("rules")
        .parquet(ledger)
    )
    findings = _ledger(docs, ledger).filter(F.col("rules") == rules).select("blob", "spans")
    return paths.join(findings, "blob").select("doc_id", "blob", "spans")
