"""Publishing only what changed since the last publication.

A ``DocumentStore`` is a published dataset that remembers its versions. An update compares the new
documents with the published ones and writes a version with the added and changed documents and the list
of all changes; nothing else is rewritten. Readers see each document as of its last change.

    <path>/documents/version=<n>   documents written in version n
    <path>/changes/version=<n>     ids added, changed or removed in version n

The list is written last: a version without it does not count yet, and a repeated run writes it anew.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHANGE = "id long, change string"


def row_digest(rows: DataFrame) -> DataFrame:
    """``rows`` with a SHA-256 ``digest`` of all columns; equal rows, nulls included, have equal digests."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return rows.withColumn("digest", F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), options), 256))


def document_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``id`` and ``change`` (insert, update, delete) of every document that differs.

    A document is all rows with one id, repeats included, in any order. Rows are counted by digest on
    both sides at once, so no document's rows are gathered.
    """
    sides = [
        row_digest(side).select(F.col(key).cast("long").alias("id"), "digest", F.lit(n).alias("n"), F.lit(n > 0).alias("is_new"))
        for side, n in ((old, -1), (new, 1))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy("id", "digest").agg(
        F.sum("n").alias("n"), F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old")
    )
    documents = rows.groupBy("id").agg(F.max(F.col("n") != 0).alias("differs"), F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"))
    change = F.when(~F.col("in_old"), "insert").when(~F.col("in_new"), "delete").otherwise("update")
    return documents.where("differs").select("id", change.alias("change"))


@dataclass(frozen=True)
class DocumentStore:
    """A published dataset under ``path`` whose documents are told apart by the column ``key``."""

    spark: SparkSession
    path: str
    key: str

    def _folder(self, kind: str, version: int | None = None) -> str:
        folder = os.path.join(self.path, kind)
        return folder if version is None else os.path.join(folder, f"version={version}")

    def create(self, documents: DataFrame) -> None:
        """Publish a dataset for the first time. Fails if the path holds one."""
        documents.write.parquet(self._folder("documents", 0))
        self.spark.createDataFrame([], _CHANGE).write.parquet(self._folder("changes", 0))

    def exists(self) -> bool:
        """Whether a first publication was completed."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder("changes", 0), "_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def _changes(self) -> DataFrame:
        return self.spark.read.schema(f"{_CHANGE}, version int").parquet(self._folder("changes"))

    def version(self) -> int:
        """The last complete version."""
        return self._changes().agg(F.max("version")).first()[0] or 0

    def read(self) -> DataFrame:
        """The documents as last published."""
        current = self.version()
        rows = self.spark.read.parquet(self._folder("documents")).where(F.col("version") <= current)
        last = self._changes().groupBy(F.col("id").alias("changed_id")).agg(F.max("version").alias("changed_in"))
        rows = rows.join(last, F.col(self.key).cast("long").eqNullSafe(F.col("changed_id")), "left")
        return rows.where("changed_in is null or version = changed_in").drop("version", "changed_id", "changed_in")

    def update(self, documents: DataFrame) -> DataFrame:
        """Bring the dataset up to ``documents``; returns the changes made (``id``, ``change``)."""
        following = self.version() + 1
        listed = document_changes(self.read(), documents, self.key)
        # Kept in a folder of this version first, so that documents and list come from one comparison.
        listed.write.mode("overwrite").parquet(self._folder("compared", following))
        listed = self.spark.read.schema(_CHANGE).parquet(self._folder("compared", following))
        written = listed.where("change != 'delete'").select(F.col("id").alias("listed_id"))
        kept = documents.join(written, F.col(self.key).cast("long").eqNullSafe(F.col("listed_id")), "left_semi")
        kept.write.mode("overwrite").parquet(self._folder("documents", following))
        listed.write.mode("overwrite").parquet(self._folder("changes", following))
        return self.spark.read.schema(_CHANGE).parquet(self._folder("changes", following))
