"""Near-duplicate documents by 64-bit SimHash fingerprints.

Distinct fingerprints carry their Hamming distances to reference fingerprints
(pivots).  By the triangle inequality two fingerprints within ``d`` bits differ
by at most ``d`` in every one of those distances, so candidate pairs that
differ more are discarded before the exact bit count.  Candidates share two of
five bit blocks, which every pair within three bits does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HUBS = 4  # drawn from each bucket
SEED = 42
# Offset and width of the five bit blocks of a fingerprint.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
PIVOTS = [int(xxhash.xxh64_intdigest(f"pivot {i}")) - (1 << 63) for i in range(16)]
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """SimHash of the lower-cased three-word shingles; 0 where there are no words."""
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _CHUNK):
        hashes = [
            xxhash.xxh64_intdigest(" ".join(words[i : i + SHINGLE_WORDS]).encode("utf-8", "replace"), SEED)
            for i in range(start, min(n, start + _CHUNK))
        ]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bits = np.array([fingerprint(t) for t in batch["text"]], dtype=np.int64)
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "digest": batch["digest"], "bits": bits})


def _blocks(prints: DataFrame) -> DataFrame:
    """Each distinct ``bits`` under its ten block pairs (``key``), with its distances ``near`` to the pivots."""
    keys = []
    for i, chosen in enumerate(combinations(BLOCKS, 2)):
        parts = [F.shiftrightunsigned("bits", at).bitwiseAND(F.lit((1 << width) - 1)) for at, width in chosen]
        keys.append(F.lit(i * (1 << 26)) + parts[0] * (1 << 13) + parts[1])
    near = F.array(*[F.bit_count(F.col("bits").bitwiseXOR(F.lit(p))).cast("byte") for p in PIVOTS])
    return prints.select("bits", near.alias("near"), F.explode(F.array(*keys)).alias("key"))


def _similar(a: Column, near_a: Column, b: Column, near_b: Column) -> Column:
    """Whether two fingerprints differ in at most MAX_BITS bits; pivot distances discard most that do not."""
    apart = F.array_max(F.zip_with(near_a, near_b, lambda x, y: F.abs(x - y)))
    return (apart <= MAX_BITS) & (F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)


def _hub_links(blocks: DataFrame) -> DataFrame:
    """Links between fingerprints and the few hubs drawn from each bucket: at most HUBS per member."""
    drawn = [F.min(F.struct(F.xxhash64("bits", F.lit(i)).alias("draw"), "bits", "near")) for i in range(HUBS)]
    hubs = blocks.groupBy("key").agg(F.count("*").alias("members"), F.array(*drawn).alias("hubs")).where("members > 1")

    def linked(hub: Column) -> Column:
        return (hub["bits"] != F.col("bits")) & _similar(F.col("bits"), F.col("near"), hub["bits"], hub["near"])

    found = F.array_distinct(F.transform(F.filter("hubs", linked), lambda hub: hub["bits"]))
    return blocks.join(hubs, "key").select(F.col("bits").alias("a"), F.explode(found).alias("b")).distinct()


def _group_links(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups that hold similar fingerprints; a bucket with one group only is not searched."""
    members = blocks.join(groups.select("bits", F.col("label.bits").alias("group")), "bits")
    mixed = members.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    members = members.join(mixed.select("key"), "key", "left_semi")
    a, b = members.alias("a"), members.alias("b")
    similar = _similar(F.col("a.bits"), F.col("a.near"), F.col("b.bits"), F.col("b.near"))
    both = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group") < F.col("b.group")) & similar)
    return both.select(F.col("a.group").alias("a"), F.col("b.group").alias("b")).distinct()


def linked_groups(nodes: DataFrame) -> DataFrame:
    """The smallest ``label`` that each of the distinct ``bits`` reaches over similar fingerprints.

    Hubs first join most of a bucket at a cost that grows with its members, not
    their pairs.  Then only fingerprints of different groups are compared, so
    no link between groups is lost.  A label's ``bits`` are those of its own node.
    """
    blocks = _blocks(nodes)
    groups = smallest_reachable(nodes, _hub_links(blocks))
    heads = groups.select(F.col("label.bits").alias("bits"), "label").distinct()
    joined = smallest_reachable(heads, _group_links(blocks, groups))
    joined = joined.select(F.col("bits").alias("head"), F.col("label").alias("smallest"))
    return groups.join(joined, F.col("label.bits") == F.col("head")).select("bits", F.col("smallest").alias("label"))


def smallest_reachable(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The smallest ``label`` that each node (``bits``) reaches over ``pairs``.

    A label is a struct that holds the ``bits`` of its own node.  In each round a
    node takes the smallest label of its neighbours and of its label's node, so
    labels travel twice as far from round to round.
    """
    none = F.lit(None).cast(nodes.schema["label"].dataType).alias("had")
    links = materialize(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = links.select("a", "b", none)
    labels = nodes
    while True:
        asked = links.unionByName(labels.select(F.col("bits").alias("a"), F.col("label.bits").alias("b"), F.col("label").alias("had")))
        found = asked.join(labels, asked["b"] == labels["bits"]).groupBy("a")
        step = found.agg(F.min("label").alias("label"), F.max("had").alias("had"))
        step = materialize(step.select(F.col("a").alias("bits"), "label", (F.col("label") != F.col("had")).alias("moved")))
        labels = step.select("bits", "label")
        if not step.agg(F.bool_or("moved")).first()[0]:
            return labels


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, text ``digest``, fingerprint ``bits`` and group ``label`` of every row.

    A label is the group's smallest id and, as rows may repeat an id or have
    none, the fingerprint it belongs to.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    prints = materialize(texts.mapInPandas(_fingerprints, "doc_id long, digest long, bits long"))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    label = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "bits")
    nodes = materialize(nodes.select("bits", label.alias("label")))
    return prints.join(linked_groups(nodes), "bits")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's ``fingerprint`` and the smallest ``doc_id`` of its group.

    Null, empty and white-space texts have fingerprint zero and link like any
    other.  Repeated rows stay repeated, extra columns are ignored, and an
    empty table gives no rows.  A group of null ids only has a null id.
    """
    return _grouped(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("label.doc_id").alias("component_id"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: the one with the smallest id."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest"))
    chosen = _grouped(docs).groupBy("label").agg(first.alias("first"))
    chosen = chosen.select(F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("doc.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
