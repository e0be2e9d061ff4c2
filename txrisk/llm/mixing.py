"""Mixing of sources to target weights by pivotal dependent rounding.

A source's target asks for a fractional number of copies of each document.
Whole copies are taken at once.  The fractions are rounded in pairs: words move
at random between two documents until one of them is taken wholly or not at
all, and the other goes on to the next pair.  That keeps a source's words
exactly and each document's expected share.  Groups of a few hundred documents
are rounded side by side, then what they left over, level by level, until one
document per source remains, which is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.session import materialize

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
SHARE = 1.5  # words of the mix for each word of the documents
MOST_COPIES = 2.0
GROUP_ROWS = 256
EQUAL_ROWS = 4096  # equal rows that are numbered together
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``rows``, ``source_size`` and ``target`` from documents' ``source`` and ``size``.

    A target above MOST_COPIES times its source's size stops there; the others
    share the excess by weight.  The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (turn + 1).cast("int"))
    most = MOST_COPIES * F.col("source_size")
    # Sources stop in the order of their limit per weight: a source stops if the
    # words left for it and all later ones would lift it above its limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = SHARE * F.sum("source_size").over(Window.partitionBy())
    ranked = sources.withColumn("weight", weight).withColumn("most", most)
    ranked = ranked.withColumn("level", (total - earlier) / later)
    stops = F.col("level") * F.col("weight") >= F.col("most")
    # Once one source does not stop, no later one does, and all share its level.
    free = F.min(F.when(~stops, F.struct(F.col("most") / F.col("weight"), "source", "level"))).over(Window.partitionBy())
    target = F.when(stops, F.col("most")).otherwise(free["level"] * F.col("weight"))
    return ranked.select("source", "rows", "source_size", target.alias("target"))


def _settled(doc: Column, full: Column) -> Column:
    taken = (doc["whole"] + full.cast("long")) * doc["size"]
    return F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), taken.alias("taken")))


def _carried(doc: Column, mass: Column) -> Column:
    return F.struct(*[doc[n].alias(n) for n in ("doc_id", "size", "whole")], mass.alias("mass"))


def _pivot(state: Column, b: Column) -> Column:
    """Round the carried document of ``state`` against ``b``: one settles, one is carried on.

    ``mass`` is the number of words wanted of a document beside its whole copies.
    """
    a = state["open"]
    both = a["mass"] + b["mass"]
    up = F.least(a["size"] - a["mass"], b["mass"])
    down = F.least(a["mass"], b["size"] - b["mass"])
    draw = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], a["mass"], F.lit(SEED)), F.lit(1 << 53)) / float(1 << 53)
    rises = draw * (up + down) < down
    fills = a["size"] <= both  # the rising document can be filled
    a_fills = b["size"] > both  # the falling ``a`` gives all to ``b``
    def step(settled: Column, opened: Column) -> Column:
        return F.struct(F.concat(state["done"], settled).alias("done"), opened.alias("open"))

    yes, no = F.lit(True), F.lit(False)
    rising = F.when(fills, step(_settled(a, yes), _carried(b, both - a["size"]))).otherwise(
        step(_settled(b, no), _carried(a, both))
    )
    falling = F.when(a_fills, step(_settled(a, no), _carried(b, both))).otherwise(
        step(_settled(b, yes), _carried(a, both - b["size"]))
    )
    return F.when(rises, rising).otherwise(falling)


def _round_groups(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of ``keys``: settled documents ``done`` and the carried one ``open``."""
    group = docs.groupBy(*keys).agg(F.array_sort(F.collect_list("doc")).alias("docs"))
    none = F.array().cast("array<struct<doc_id:bigint,size:bigint,taken:bigint>>")
    start = F.struct(none.alias("done"), F.element_at("docs", 1).alias("open"))
    rest = F.slice("docs", F.lit(2), F.size("docs"))
    return group.select(*keys, F.aggregate(rest, start, _pivot).alias("state")).select(*keys, "state.*")


def _numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` with a number ``nth`` that tells equal rows apart.

    Equal rows are counted and written out again in blocks, so however many
    there are, no task gathers them.
    """
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"), F.lit(EQUAL_ROWS).cast("long")))
    last = F.least(F.col("first") + EQUAL_ROWS - 1, F.col("count"))
    blocks = sizes.groupBy("doc_id", "source", "size").count().withColumn("first", first)
    return blocks.select("doc_id", "source", "size", F.explode(F.sequence("first", last)).alias("nth"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``taken`` words of every document, with its ``source``, ``size`` and source's ``target``.

    Null texts have size 0 and are never taken; null sources form one source,
    the last; repeated rows are separate documents; extra columns are ignored;
    an empty table gives no rows.  ``taken`` is a multiple of ``size`` except in
    at most one document per source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    sources = materialize(source_targets(sizes))
    sources = sources.withColumnRenamed("source", "name")
    same = F.col("source").eqNullSafe(F.col("name"))
    # The join is left to Spark, which broadcasts the sources where their size permits.
    rows = _numbered(sizes).join(sources, same).drop("name")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(copies + 1e-12)
    mass = F.greatest(copies - whole, F.lit(0.0)) * F.col("size")
    about = ["source", "rows", "source_size", "target"]
    level = rows.select(
        *about,
        F.pmod(F.xxhash64("doc_id", "size", "nth"), F.ceil(F.col("rows") / GROUP_ROWS)).alias("part"),
        F.struct("doc_id", "size", whole.alias("whole"), mass.alias("mass")).alias("doc"),
    )
    most = sources.agg(F.max("rows")).first()[0] or 0
    done = []
    while True:
        groups = materialize(_round_groups(level, [*about, "part"]))
        done.append(groups.select(*about, F.explode("done").alias("doc")).select(*about, "doc.*"))
        level = groups.select(*about, F.floor(F.col("part") / GROUP_ROWS).alias("part"), F.col("open").alias("doc"))
        most = -(-most // GROUP_ROWS)
        if most <= 1:
            break
    last = F.col("doc.whole") * F.col("doc.size") + F.round("doc.mass").cast("long")
    result = level.select(*about, "doc.doc_id", "doc.size", last.alias("taken"))
    for part in done:
        result = result.unionByName(part)
    return result.select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each whole and as often as it is taken, with the columns of ``docs``.

    The one document per source that ``mix_sources`` takes in part is rounded
    at random, by its share, to a whole number of copies.  Null and empty texts
    are never in the mix, null sources form one source, repeated rows are
    separate documents, and an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Rows with one id, source and size are told apart by a number.
    order = Window.partitionBy("doc_id", "source", "size")
    taken = mix_sources(docs).where("size > 0").withColumn("nth", F.row_number().over(order.orderBy("taken")))
    draw = F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(SEED)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(F.col("taken") / F.col("size") + draw).cast("int")
    keys = ("doc_id", "source", "size", "nth")
    taken = taken.withColumn("copies", copies).where("copies > 0")
    taken = taken.select(*[F.col(c).alias(f"mix_{c}") for c in keys], "copies")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("h"))
    rows = rows.withColumn("nth", F.row_number().over(order.orderBy("h")))
    both = rows.join(taken, [F.col(c).eqNullSafe(F.col(f"mix_{c}")) for c in keys])
    repeated = both.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def mix_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every stored document."""
    rows = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "source")
