"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct text.  A new
delivery is reduced to one row per digest, sort-merge anti-joined with the index to find the
texts not seen before, and those are appended.  The index itself is never shuffled, so a
delivery costs work in proportion to its own size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.session import scratch_path, table_name, written

#: The characters that don't count when texts are compared: space, and tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space, as 32 bytes; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return F.unhex(F.sha2(text, 256))


class DigestIndex:
    """Texts seen so far, each with the document that stands for it.

    ``name`` is a table of the session's catalog; it is created by the first delivery, under
    ``path`` if one is given.  ``buckets`` fixes its layout then: choose it so that one bucket
    fits a task when the index has grown, by default the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _append(self, groups: DataFrame) -> None:
        rows = groups.select("digest", "keep_id").repartition(self.buckets, "digest")
        out = rows.write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
        (out.option("path", self.path) if self.path else out).saveAsTable(self.name)

    def add(self, documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Append the delivery's new texts and say of each of its documents whether it stays.

        Returns (``id_col``, keep_id, group_size long, kept boolean, digest binary), one row per
        row of ``documents``.  Of equal texts in one delivery the longest original stays, then
        the smallest id, null ids last; a text that the index knew before is represented by
        the document recorded then.  group_size counts the delivery's rows with the text.  Rows
        that repeat both id and text are one document and share its decision.  Adding a
        delivery again gives the same answer.  Further columns are ignored.
        """
        marks = written(
            documents.select(
                F.col(id_col).alias("id"),
                text_digest(F.col(text_col)).alias("digest"),
                F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).alias("n_chars"),
            ),
            "text-digests",
        )
        # Partial aggregation leaves one row per task and text, however often a text repeats.
        groups = marks.groupBy("digest").agg(
            F.min_by("id", F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))).alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        if not self.spark.catalog.tableExists(self.name):
            self._append(groups.limit(0))
        known = self.spark.table(self.name)
        self._append(groups.join(known.select("digest").hint("merge"), "digest", "left_anti"))
        known = self.spark.table(self.name)
        decided = written(groups.drop("keep_id").join(known.hint("merge"), "digest"), "text-groups")
        # Both sides are plain tables here, so adaptive execution can split a text that fills a partition.
        return marks.join(decided.hint("merge"), "digest").select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "digest",
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared work folder, for a corpus that is deduplicated once."""
    path = scratch_path(spark, "digest-index")
    return DigestIndex(spark, table_name(path), path)
