"""Which messages of a file-backed topic earlier micro-batches have read.

After a restart a topic folder can hold messages that were already consumed. Each micro-batch notes the offsets
it reads as bitmaps, one per stretch of 32,768 offsets of a topic partition, and leaves out what
earlier notes hold. Only stretches that both the batch and earlier notes touch are compared, a few at
the edge of a restart, so messages stay where they were read and no payload is shuffled or leaves the JVM.

The notes of ``FOLD`` batches are folded into one table, so a batch reads at most that many small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.catalog import path_exists

FOLD = 100
STRETCH = ["topic", "partition", "stretch"]
NOTE_SCHEMA = "topic string, partition int, stretch long, bits binary, repeated boolean"


def _earlier_notes(spark: SparkSession, notes: str, batch_id: int) -> DataFrame | None:
    """The notes of all batches before ``batch_id``; ``None`` if there are none."""
    base = batch_id // FOLD * FOLD
    folded = f"{notes}/before={base}"
    if base and not path_exists(spark, f"{folded}/_SUCCESS"):
        before = _earlier_notes(spark, notes, base - 1)
        last = spark.read.schema(NOTE_SCHEMA).parquet(f"{notes}/batch={base - 1}")
        whole = last if before is None else before.unionByName(last)
        whole = whole.groupBy(STRETCH).agg(F.bitmap_or_agg("bits").alias("bits"), F.lit(False).alias("repeated"))
        whole.write.mode("overwrite").parquet(folded)
    paths = [folded] * (base > 0) + [f"{notes}/batch={b}" for b in range(base, batch_id)]
    return spark.read.schema(NOTE_SCHEMA).parquet(*paths) if paths else None


def unread_messages(batch: DataFrame, notes: str, batch_id: int) -> DataFrame:
    """Messages of the micro-batch ``batch`` that no earlier one read, each ``(topic, partition, offset)`` once.

    ``notes`` is a folder for one checkpoint, whose batches are numbered from 0 without gaps. A batch that is
    repeated after a stop replaces its own note and gets the same messages.
    """
    spark = batch.sparkSession
    placed = batch.withColumns({"stretch": F.bitmap_bucket_number("offset"), "_bit": F.bitmap_bit_position("offset")})
    bits = F.bitmap_construct_agg("_bit")
    own = placed.groupBy(STRETCH).agg(bits.alias("bits"), (F.count("*") > F.bitmap_count(bits)).alias("repeated"))
    own.write.mode("overwrite").parquet(f"{notes}/batch={batch_id}")
    own = spark.read.schema(NOTE_SCHEMA).parquet(f"{notes}/batch={batch_id}")

    earlier = _earlier_notes(spark, notes, batch_id)
    if earlier is not None:
        # At most one bit for each message of the batch.
        seen = earlier.join(own.select(STRETCH), STRETCH, "left_semi").groupBy(STRETCH).agg(F.bitmap_or_agg("bits").alias("_seen"))
        byte = F.conv(F.hex(F.expr("substring(_seen, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
        read = F.expr("shiftright(_byte, int(_bit % 8)) & 1") == 1
        placed = placed.join(seen, STRETCH, "left").withColumn("_byte", byte)
        placed = placed.filter(F.col("_seen").isNull() | ~read)
    repeated = own.filter("repeated").select(*STRETCH, F.lit(True).alias("_repeated"))
    if not repeated.isEmpty():
        # Only stretches that hold an offset twice are shuffled.
        placed = placed.join(repeated, STRETCH, "left")
        once = placed.filter("_repeated").dropDuplicates(["topic", "partition", "offset"])
        placed = placed.filter("_repeated is null").unionByName(once)
    return placed.select(batch.columns)
