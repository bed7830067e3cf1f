"""Stable shards by jump consistent hashing (Lamping and Veach, 2014).

The shard of a row depends on its key and the number of shards alone.  No
ring or table of ranges is kept, and appending a shard moves only the rows
that the new shard takes: 1 / (shards + 1) of them.  Everything here is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

# Multiplier of the generator that the published algorithm jumps with.
MULTIPLIER = 2862933555777941757
LOW = 0xFFFFFFFF


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """``key * MULTIPLIER + 1`` modulo 2**64 in two halves of 32 bits; no
    product leaves the range of a signed long."""
    m_high, m_mid, m_low = MULTIPLIER >> 32, MULTIPLIER >> 16 & 0xFFFF, MULTIPLIER & 0xFFFF
    first = low * m_low + 1
    second = low * m_mid + F.shiftright(first, 16)
    carry = F.shiftright(second, 16)
    cross = high * m_low + F.shiftleft((high * m_mid).bitwiseAND(F.lit(0xFFFF)), 16)
    return ((carry + cross + low * m_high).bitwiseAND(F.lit(LOW)),
            F.shiftleft(second.bitwiseAND(F.lit(0xFFFF)), 16).bitwiseOR(first.bitwiseAND(F.lit(0xFFFF))))


def jump_hash(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a 64-bit key.

    A key jumps from shard to shard until it leaves the range, about
    ln(shards) times and never more than ``shards`` times.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(F.lit(LOW)).alias("low"),
                     F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        ahead = (state["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftright(high, 1) + 1))
        moved = F.struct(high.alias("high"), low.alias("low"), state["next"].alias("at"),
                         F.floor(ahead).cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["at"].cast("int"))


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; rows with a null key share one shard."""
    return jump_hash(F.xxhash64(key), shards)


def with_slots(rows: DataFrame, shard: str, order: list[str], rows_per_task: int = 200_000) -> DataFrame:
    """``rows`` with ``slot``: their place in their shard, gapless from 0.

    A shard is numbered in parts of about ``rows_per_task`` rows: the parts'
    counts give where each part starts, so no task sorts a whole shard.
    Rows that are equal in ``order`` take their places in any order.
    """
    parts = 1 + rows.count() // rows_per_task
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(starts, [shard, "_part"])
            .withColumn("slot", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and place of every document.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes and 1; a null text has none),
    ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard if one
    more were appended.  Copies and repeated ids are rows like any other;
    rows with a null id share one shard; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"),
                         shard_of(F.col("doc_id"), shards).alias("shard"),
                         shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"])
