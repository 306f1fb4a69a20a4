"""Turn a folder of documents into packed training sequences, stage by stage.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds ``documents`` and ``labels`` as Parquet tables.  Each stage works on what the
one before it kept and is written before the next begins, so a failed run loses one stage.  A
stage first drops what the one before it left in the work folder besides its result, so write
a stage's result before you call the next.  Stages tell rows apart by their place in the stored
files where ids are missing or repeated, and keep all columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import exact_dedup, queries, simhash_dedup, substring_dedup, toxicity
from smogline.session import broadcast_if_small, drop_scratch, noting_scratch, written
from smogline.sources.tables import table_path

#: Work folders of the stage that ran last.
_LEFT: list[str] = []


def _stage(function: Callable) -> Callable:
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        drop_scratch(spark, _LEFT)
        with noting_scratch(_LEFT):
            return function(spark, docs, data_dir)

    return run_stage


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.train(docs, labels.where(~queries.held_out(F.col("doc_id"))))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, model, id_col="row").where(F.col("score") < queries.TOXIC_FROM).select("row.*")


def _placed(docs: DataFrame) -> DataFrame:
    """Rows of stored documents with their place, an id that sorts by doc_id, nulls last, then by file and row.

    Places are known for tables read from files; anything else is stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = written(docs, "documents")
    file = F.xxhash64("_metadata.file_path").alias("file")
    return docs.select("*", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", file, "_metadata.row_index").alias("_place"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but for those whose place is in ``dropped``; a short list spares moving the texts."""
    key = ["_file", "_row"]
    gone = broadcast_if_small(dropped.select(F.col("id.file").alias("_file"), F.col("id.row_index").alias("_row")), 500_000)
    at = rows.withColumns({"_file": F.col("_place.file"), "_row": F.col("_place.row_index")})
    return at.join(gone, key, "left_anti").drop("_place", *key)


@_stage
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text, white space aside: the longest original, then the smallest id."""
    rows = _placed(docs)
    decided = exact_dedup.new_index(spark).add(rows, id_col="_place").withColumnRenamed("_place", "id")
    return _without(rows, decided.where("not kept"))


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    rows = _placed(docs)
    found = simhash_dedup.near_duplicates(rows, id_col="_place", shingle_words=3, max_bits=2).withColumnRenamed("_place", "id")
    return _without(rows, found.where("id <> component_id"))


@_stage
def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 13 words or more that one with a smaller id has too."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("rest")
    left = substring_dedup.remove_repeats(docs.select("doc_id", "text", rest), window=13, carried_col="rest")
    now = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*[now.get(c, F.col("rest")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each piece of each document with its token ids and its place in a training sequence of 1024 tokens.

    ``token_ids`` holds little-endian 16-bit ids; a sequence is its pieces' ids in the order of ``offset``.
    """
    return queries.pack_documents(docs, id_bytes=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    drop_scratch(spark, _LEFT)
    return docs
