"""An index of the whole-number keys that a table holds, one bit for each.

The keys are held in bitmaps of 32,768 neighbouring numbers. Looking up a few keys reads the bitmaps near
them, never the table itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.keyed_tables import KeyedTable


def _bit(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` of a binary value is set."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (position % 8).cast("int")) == 1


class KeyIndex:
    """The index stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.bitmaps = KeyedTable(spark, path, "number long, bits binary", ["number"])

    def add(self, keys: DataFrame) -> None:
        """Add the keys of a table with one column; null ones are left out, and known ones change nothing."""
        key = F.col("key")
        new = keys.toDF("key").where("key is not null").groupBy(F.bitmap_bucket_number(key).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits"))
        touched = self.bitmaps.touched(new)
        if touched:
            both = self.bitmaps.read(touched).unionByName(new).groupBy("number").agg(F.bitmap_or_agg("bits").alias("bits"))
            self.bitmaps.replace(both, touched)

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with the column ``name``: whether the index has their ``key``; false for null."""
        numbered = rows.withColumn("__number", F.bitmap_bucket_number(key))
        near = self.bitmaps.read(self.bitmaps.touched(numbered.select(F.col("__number").alias("number"))))
        found = numbered.join(near.withColumnsRenamed({"number": "__number", "bits": "__bits"}), "__number", "left")
        known = F.coalesce(_bit(F.col("__bits"), F.bitmap_bit_position(key)), F.lit(False))
        return found.withColumn(name, known).drop("__number", "__bits")
