"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of the documents table; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.decontamination import mark_items
from gapwatch.llm.packing import pack
from gapwatch.llm.personal_data import mask_personal_data
from gapwatch.llm.quality_classifier import good_labels, score_documents, train
from gapwatch.llm.simhash import near_duplicate_groups
from gapwatch.llm.tables import read, saved
from gapwatch.llm.vocabulary import tokenizer_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained classifier scores as good."""
    scored = score_documents(docs, train(docs, good_labels(spark, folder)))
    return scored.where("quality >= 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    A document without an id stays if no other of its group has one.  Of several
    that share the smallest id, one stays.
    """
    # Rows are told apart by a number of their own, since ids can repeat or be missing.
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words_per_shingle=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    marked = mark_items(docs, read(spark, folder, "benchmark"))
    return marked.where(F.size("item_ids") == 0).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their personal data masked, and their length brought up to date."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in windows of 2048 tokens, with their token ids."""
    pieces = pack(docs, tokenizer_path("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the last one wrote."""
    docs = read(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = saved(docs, name.replace(" ", "-"))
    return docs
