"""Deal documents into shards of nearly equal bytes by sampled splitters.

Documents are ordered by a hash of their text. A sample in which a document
counts by its size gives the quantiles that cut this order into ranges, many
per shard. The ranges' true sizes are then counted, and overfull ones are
subdivided: by a second hash of the text, so that equal texts stay together,
or, where one text alone is too much for a range, by document. Neighbouring
pieces fill the shards in order.

Ranges, pieces and texts that fill a range alone are few by construction (at
most a fixed number per shard), so their tables can be broadcast. Everything is
built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tensio.operators.staging import stage

RANGES_PER_SHARD = 64
DRAWS_PER_RANGE = 16
STEP = 40


def _range_of(key: Column, cuts: list[float]) -> Column:
    """Number of ``cuts`` that are not above ``key``, found in two steps of about ``STEP`` comparisons."""
    blocks = [cuts[i:i + STEP] for i in range(0, len(cuts), STEP)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut <= key))

    if not blocks:
        return F.lit(0)
    block = F.greatest(below(F.array(*[F.lit(b[0]) for b in blocks])), F.lit(1))
    inside = F.element_at(F.array(*[F.array(*[F.lit(c) for c in b]) for b in blocks]), block)
    return (block - 1) * STEP + below(inside)


def shard(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps. Equal texts share
    a shard unless they fill a range alone or lie at its edge piece. Repeated
    rows and null ids are dealt like any others. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    # 53 bits, so that keys and quantiles are exact as doubles
    rows, _ = stage(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(text), 11).cast("double").alias("key")),
        "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    limit = total / ranges

    def parts(size: str) -> Column:
        return F.ceil(F.col(size) / limit).cast("int")

    heavy = rows.groupBy("key").agg(F.sum("size").alias("text_size")).filter(
        F.col("text_size") > limit).select("key", parts("text_size").alias("text_parts"))
    # a document is drawn size / (total / draws) times on average
    luck = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 20)) / (1 << 20)
    drawn = rows.withColumn("times", F.floor(F.col("size") * (ranges * DRAWS_PER_RANGE / total) + luck)).filter("times > 0")
    quantiles = F.percentile("key", [i / ranges for i in range(1, ranges)], F.col("times"))
    cuts = sorted(set(drawn.agg(quantiles).first()[0] or []))
    ranged = rows.join(F.broadcast(heavy), "key", "left").withColumn("range", _range_of(F.col("key"), cuts))
    sizes = ranged.filter("text_parts is null").groupBy("range").agg(F.sum("size").alias("range_size")).select(
        "range", parts("range_size").alias("range_parts"))
    # heavy texts are pieces of their own, after the rest of their range
    piece = F.struct(
        "range", F.when(F.col("text_parts").isNull(), -1.0).otherwise(F.col("key")).alias("text"),
        F.when(F.col("text_parts").isNull(), F.pmod(F.xxhash64("key", F.lit(1)), F.col("range_parts")))
        .otherwise(F.pmod(F.xxhash64("doc_id", "size", F.lit(2)), F.col("text_parts"))).alias("part"))
    pieced = ranged.join(F.broadcast(sizes), "range", "left").select(
        "doc_id", "size", "text_crc32", piece.alias("piece"))
    filled = pieced.groupBy("piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("count"))
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = filled.withColumn("before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))).withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor((F.col("before") + F.col("bytes") / 2) * (shards / total))).cast("int"))
    own = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("piece", "shard", F.coalesce(F.sum("count").over(own), F.lit(0)).alias("first"))
    inside = Window.partitionBy("piece").orderBy("doc_id", "text_crc32", "size")
    return pieced.withColumn("number", F.row_number().over(inside) - 1).join(F.broadcast(placed), "piece").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).cast("long").alias("slot"))
