"""Secret scans: pattern matches, judged by which owners have a value in which texts.

A value that several owners carry in texts of their own is a copied example. One that a
single owner has looks like a live credential, however often its texts are copied. Values
and texts are compared by hash over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Further formats: prefixed service tokens, signed web tokens and bearer credentials.
ISSUED = re.compile(
    r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{30,}"
    r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}|[Bb]earer\x20+[A-Za-z0-9+/_.=-]{20,})"
)
ISSUED_MARKS = ("gh", "xox", "AIza", "eyJ", "earer ")
KINDS = ("assign", "access", "hex", "issued")
SPAN = "struct<kind: int, at: int, until: int, value: string>"


def find_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, hash of the secret value) of every match, by start then kind."""
    if not text:
        return []
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(0, *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, *m.span(), m[0]) for m in HEX.finditer(text)]
    if any(w in text for w in ISSUED_MARKS):
        found += [(3, *m.span(), m[0]) for m in ISSUED.finditer(text)]
    found.sort(key=lambda x: (x[1], x[0]))
    return [(k, a, b, hashlib.sha256(v.encode()).hexdigest()) for k, a, b, v in found]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("at", pa.int32()), ("until", pa.int32()), ("value", pa.string())]))
    names = ("kind", "at", "until", "value")
    for batch in batches:
        spans = [[dict(zip(names, s)) for s in find_spans(t.as_py())] for t in batch.column("text")]
        yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "owner", "copy_of")}, "spans": pa.array(spans, kind)})


def scan_secrets(documents: DataFrame, owner: str = "source") -> DataFrame:
    """Spans of likely secrets in each row of documents (doc_id, text and an owner column).

    Each span has its kind, start and end in code points, the hash of its value, how many
    owners and different texts have the value, and `live`: whether it looks like a real
    credential, as one owner has every text that holds it. Other owners then have only
    copies of those texts. A null or empty text has no spans. A null owner counts as one
    owner.
    """
    found = documents.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.xxhash64("text").alias("copy_of"), "text"
    )
    # The scan is written once: both the corpus-wide counts and the result read it.
    scanned = found.mapInArrow(_scan, f"doc_id long, owner string, copy_of long, spans array<{SPAN}>").withColumn(
        "row", F.monotonically_increasing_id()
    ).checkpoint()
    spans = scanned.select("row", "owner", "copy_of", F.inline("spans"))
    held = spans.select("value", "owner", "copy_of").distinct()
    owners = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("own")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.max("own").alias("most")
    )
    texts = held.groupBy("value").agg(F.count_distinct("copy_of").alias("texts"))
    judged = spans.join(owners.join(texts, "value"), "value").withColumn("live", F.col("most") == F.col("texts"))
    per_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", "kind", "until", "value", "owners", "texts", "live"))).alias("found")
    )
    return scanned.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("found", F.expr("cast(array() as array<struct<at: int, kind: int, until: int, value: string, owners: bigint, texts: bigint, live: boolean>>)")).alias("found")
    )


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secret spans of every document as counts and text, with the number that look live."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def count(kind: int) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    def as_text(spans: F.Column) -> F.Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["at"].cast("string"), s["until"].cast("string"))), ","
        )

    return found.select(
        "doc_id", count(0), count(1), count(2),
        F.sha2(as_text(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        as_text(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )
