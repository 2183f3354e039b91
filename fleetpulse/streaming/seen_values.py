"""Which values of a stream were passed on before, without reading all of them again.

Passed-on values lie in a table dealt into parts by their hash.  Beside it are
Bloom filters, each over the values of one bucket of about a thousand: one set of
filters for every batch, and now and then one over all batches so far.  A batch
asks the filters first, and reads only the parts of the table in which one of
its values may be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import stage
from fleetpulse.sources.versioned import version_path, versions

PARTS = 256
BUCKET_VALUES = 1000
# Spark's bitmaps have 4096 bytes.  With six bits for each value, one strange value in 50,000 passes.
FILTER_BITS = 1 << 15
HASHES = 6


def _bit(i: Column | int) -> Column:
    """The place of a value's ``i``-th bit in its bucket's filter."""
    return F.pmod(F.xxhash64("_hash", F.lit(i) if isinstance(i, int) else i), F.lit(FILTER_BITS))


class SeenValues:
    """The rows under ``table``, one for each distinct ``value``; filters lie under ``filters``."""

    def __init__(self, spark: SparkSession, table: str, filters: str, merge_every: int = 20) -> None:
        self.spark, self.table, self.filters, self.merge_every = spark, table, filters, merge_every

    def add_new(self, rows: DataFrame, batch_id: int) -> None:
        """Store the ``rows`` (distinct by ``value``) that no batch before ``batch_id`` had; a repeated batch replaces its own."""
        rows = stage(rows.withColumn("_hash", F.xxhash64("value")).withColumn("_part", F.pmod("_hash", F.lit(PARTS)).cast("int")), "batch-values")
        likely = self._may_be_known(rows, batch_id)
        needed = [] if likely is None else [x[0] for x in likely.select("_part").distinct().collect()]
        if needed:
            stored = self.spark.read.schema("value string, _part int, batch_id bigint").parquet(self.table)
            known = stored.where((F.col("batch_id") < batch_id) & F.col("_part").isin(needed)).join(likely, "value", "left_semi")
            rows = rows.join(known.select("value"), "value", "left_anti")
        path = f"{self.table}/batch_id={batch_id}"
        # Sorted, so that the files' statistics tell a reader where a part is.
        rows.repartitionByRange("_part").sortWithinPartitions("_part").write.mode("overwrite").parquet(path)
        self._write_filters(self.spark.read.schema("_hash bigint").parquet(path), batch_id, batch_id)
        if len(self._sets(batch_id + 1)) > self.merge_every:
            every = self.spark.read.schema("_hash bigint, batch_id bigint").parquet(self.table).where(F.col("batch_id") <= batch_id)
            self._write_filters(every, 0, batch_id)

    def _sets(self, before: int) -> list[str]:
        """Filters that together cover all batches before ``before``."""
        whole = [v for v in versions(self.spark, f"{self.filters}/whole") if v < before]
        later = [v for v in versions(self.spark, f"{self.filters}/batch") if v < before and (not whole or v > whole[-1])]
        return [version_path(f"{self.filters}/whole", v) for v in whole[-1:]] + [version_path(f"{self.filters}/batch", v) for v in later]

    def _write_filters(self, hashes: DataFrame, first: int, last: int) -> None:
        buckets = hashes.count() // BUCKET_VALUES + 1
        bits = hashes.select(
            F.pmod("_hash", F.lit(buckets)).alias("bucket"), "_hash", F.explode(F.sequence(F.lit(1), F.lit(HASHES))).alias("i")
        )
        bits = bits.groupBy("bucket").agg(F.bitmap_construct_agg(_bit(F.col("i"))).alias("bits"))
        table = f"{self.filters}/{'batch' if first == last else 'whole'}"
        bits.withColumn("buckets", F.lit(buckets)).write.mode("overwrite").parquet(version_path(table, last))

    def _may_be_known(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """The rows that some filter doesn't rule out, or None if there is no filter yet."""
        paths = self._sets(batch_id)
        if not paths:
            return None
        stored = self.spark.read.schema("bucket bigint, bits binary, buckets bigint").parquet(*paths)
        stored = stored.withColumn("_set", F.regexp_extract(F.input_file_name(), r"/(\w+/v\d+)/[^/]*$", 1))
        # One size for each set of filters, of which there are few.
        sizes = [F.struct(F.lit(x[0]).alias("_set"), F.lit(x[1]).alias("buckets")) for x in stored.select("_set", "buckets").distinct().collect()]
        if not sizes:
            return None
        asked = rows.select("value", "_hash", "_part", F.explode(F.array(*sizes)).alias("s"))
        asked = asked.select("value", "_hash", "_part", "s._set", F.pmod("_hash", F.col("s.buckets")).alias("bucket"))
        found = asked.join(stored.select("_set", "bucket", "bits"), ["_set", "bucket"])
        for i in range(1, HASHES + 1):
            byte = F.conv(F.hex(F.substring("bits", (_bit(i) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            found = found.where(F.pmod(F.floor(byte / F.pow(F.lit(2), _bit(i) % 8)), F.lit(2)) == 1)
        return stage(found.select("value", "_part").distinct(), "likely-values")
