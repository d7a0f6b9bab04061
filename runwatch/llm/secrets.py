"""Credentials in texts, told apart by how many owners and repositories share them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.spans import Span, digest, joined
from runwatch.llm.tables import join_frequent, map_arrow, written

KINDS = ("assign", "access", "hex", "opaque")
SHARED_BY = 3
MIN_OPAQUE, MIN_ENTROPY = 20, 3.5

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")  # holds every match of the two above


def _opaque(value: str) -> bool:
    """Whether a run of characters looks random: letters in both cases, digits, and a high entropy."""
    if len(value) < MIN_OPAQUE or not re.search("[a-z]", value) or not re.search("[A-Z]", value) or len(re.findall("[0-9]", value)) < 3:
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= MIN_ENTROPY


def candidates(text: str) -> list[tuple[Span, str]]:
    """Spans that may be credentials, and the value of each."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(("assign", *m.span()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    taken = [s for s, _ in found]
    for run in _RUN.finditer(text):
        own = [(kind, run.start() + m.start(), run.start() + m.end()) for kind, p in (("access", _ACCESS), ("hex", _HEX)) for m in p.finditer(run[0])]
        if not own and _opaque(run[0]) and not any(a < run.end() and run.start() < b for _, a, b in taken):
            own = [("opaque", *run.span())]
        found += [(s, text[s[1] : s[2]]) for s in own]
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())])
    for batch in batches:
        out = []
        for text in batch["text"]:
            found = candidates(text.as_py() or "")
            base = [s for s, _ in found if s[0] != "opaque"]
            n = Counter(kind for kind, _, _ in base)
            out.append((n["assign"], n["access"], n["hex"], digest(joined(base, KINDS)), [
                {"kind": k, "start": a, "end": b, "value": int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "little", signed=True)}
                for (k, a, b), v in found]))
        columns = list(zip(*out)) or [()] * 5
        yield pa.record_batch(
            [batch["doc_id"], batch["owner"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()), pa.array(columns[4], pa.list_(span))],
            names=["doc_id", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", shared_by: int = SHARED_BY) -> DataFrame:
    """Credential spans of each text, and how widely each credential is copied.

    Every candidate's hash is counted over the corpus by distinct owners and
    repositories (columns of ``docs``).  A value that ``shared_by`` or more
    owners have is a copied example; one that fewer have looks live.  Random
    looking runs that no pattern names are reported (kind ``opaque``) only if
    they look live.  Null texts are empty; null owners count as one.

    Returns per row: doc_id, n_assign, n_access, n_hex, base_sha256 (of the
    spans that the patterns name), spans, n_live and n_examples (of the
    reported spans) and most_repositories (of any of them, 0 without spans).
    """
    scanned = map_arrow(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.xxhash64(F.col(repository)).alias("repository"), "text")
        .select("doc_id", F.struct("owner", "repository").alias("owner"), "text"), _scan,
        "doc_id long, owner struct<owner:string,repository:long>, n_assign long, n_access long, n_hex long, base_sha256 string, "
        "found array<struct<kind:string,start:long,end:long,value:long>>")
    scanned = written(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned")
    spans = scanned.select("row", "owner.*", F.explode("found").alias("span")).select("row", "owner", "repository", "span.*")
    # Distinct pairs first, so that a value in every document is summed in many tasks.
    spread = (
        spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n"))
        .groupBy("value", "owner").agg(F.sum("n").alias("n"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    live = F.col("owners") < shared_by
    by_start = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "end",
                        F.concat_ws(":", "kind", "start", "end").alias("text"))
    reported = (
        join_frequent(spans.select("row", "kind", "start", "end", "value"), written(spread, "spread"), "value").filter(live | (F.col("kind") != "opaque"))
        .groupBy("row").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(by_start)), lambda s: s["text"]), ",").alias("spans"),
            F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_examples"), F.max("repositories").alias("most_repositories"))
    )
    none = F.lit(0).cast("long")
    return scanned.drop("owner", "found").join(reported, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce("spans", F.lit("")).alias("spans"),
        *(F.coalesce(c, none).alias(c) for c in ("n_live", "n_examples", "most_repositories")))
