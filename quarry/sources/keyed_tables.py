"""Tables that are merged into by key, where a merge writes only the parts that it changes.

Rows lie in buckets by a hash of their key. Each change writes new files for its own buckets and then a
new manifest, the list of the files that count. Readers take the latest complete manifest, so a merge that
breaks off changes nothing and can be run again. Files that no longer count stay until the table's owner
clears them. One job may write at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


class KeyedTable:
    """The table at ``path``. The number of ``buckets`` is settled when the table is first written."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, list(keys)
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/manifests")
        self._store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        numbers = sorted(int(f.getPath().getName()) for f in self._store.listStatus(folder)) if self._store.exists(folder) else []
        complete = [n for n in numbers if self._store.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/manifests/{n}/_SUCCESS"))]
        rows = spark.read.parquet(f"{path}/manifests/{complete[-1]}").collect() if complete else []
        self._next = numbers[-1] + 1 if numbers else 0
        self.files = {(r.bucket, r.version) for r in rows}
        self.buckets = rows[0].buckets if rows else buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets, whose files alone are read."""
        wanted = None if buckets is None else set(buckets)
        paths = [f"{self.path}/rows/{version}/bucket={b}" for b, version in sorted(self.files) if wanted is None or b in wanted]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def append(self, rows: DataFrame) -> None:
        """Add rows. Existing files stay as they are."""
        self._write(rows, set())

    def replace(self, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Put ``rows`` in the place of everything in ``buckets``, which hold all their keys."""
        self._write(rows, set(buckets))

    def _write(self, rows: DataFrame, replaced: set[int]) -> None:
        version = uuid.uuid4().hex
        target = f"{self.path}/rows/{version}"
        rows.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket").parquet(target)
        written = self._store.listStatus(self.spark._jvm.org.apache.hadoop.fs.Path(target))
        names = [f.getPath().getName() for f in written]
        added = {(int(name.removeprefix("bucket=")), version) for name in names if name.startswith("bucket=")}
        self.files = {f for f in self.files if f[0] not in replaced} | added
        manifest = self.spark.createDataFrame([(b, v, self.buckets) for b, v in sorted(self.files)], "bucket int, version string, buckets int")
        manifest.coalesce(1).write.parquet(f"{self.path}/manifests/{self._next}")
        self._next += 1
