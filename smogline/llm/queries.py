"""The corpus operators applied to whole tables with production parameters.

Each function takes a folder of Parquet tables (``documents``, ``labels``, ``pages``) and adds
to its operator's result only the columns that a report needs, such as digests of texts.
Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import (
    bpe, exact_dedup, hard_negatives, html_text, licences, packing, quality_classifier, quality_rules, simhash_dedup,
    substring_dedup, token_alignment, toxicity, warc,
)
from smogline.session import scratch_path
from smogline.sources.tables import table_path

#: Documents with such a remainder are held out when labels are learned.
FOLDS, HELD_OUT = 4, 2
#: From this score on a document counts as toxic.
TOXIC_FROM = 0.3


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(documents: DataFrame, *, id_bytes: int) -> DataFrame:
    """Documents in sequences of at most 1024 tokens, one row for each piece, with ``id_bytes`` for each token id."""
    pieces = packing.token_pieces(documents, _vocabulary("byte_bpe_50k.json"), capacity=1024, end_id=2, id_bytes=id_bytes)
    return packing.pack(pieces, capacity=1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all documents lies in training sequences."""
    placed = pack_documents(documents_of(spark, data_dir), id_bytes=0)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stands for its text, white space aside."""
    decided = exact_dedup.new_index(spark).add(documents_of(spark, data_dir))
    return decided.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


#: What ``exact_duplicates`` returns, as SQL over the same table.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, text_sha256
FROM texts
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and component of each document: 3-word shingles, 2 differing bits."""
    found = simhash_dedup.near_duplicates(documents_of(spark, data_dir), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page and its length."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return html_text.extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    return licences.scan(documents_of(spark, data_dir))


def _words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    return F.sha2(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones in runs of 13 words, and a digest of what is left."""
    left = substring_dedup.remove_repeats(documents_of(spark, data_dir), window=13)
    return left.select("doc_id", "n_words", "n_removed", _words_digest(F.col("text")).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = quality_rules.judge(documents_of(spark, data_dir))
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages say of each page when they are read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, r"x-page:(-?\d+)>", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned without the held-out ones."""
    documents, labels = documents_of(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score(documents, model)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    vocabulary = _vocabulary("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(documents_of(spark, data_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_held_out(doc_id: Column) -> Column:
    """Documents held out when quality labels are learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, voted by labelled ones that are not held out."""
    documents, labels = documents_of(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    model = quality_classifier.train(documents, labels.where(~quality_held_out(F.col("doc_id"))))
    predicted = (F.col("score") >= 0.5).cast("int")
    return quality_classifier.score(documents, model).select(
        "doc_id", quality_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted")
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    files = _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    return token_alignment.align(documents_of(spark, data_dir), *files, with_groups=False)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector, five for each of its five positives."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
