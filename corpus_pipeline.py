"""From raw documents to packed training sequences.

Stages, in order: leave out toxic documents, keep one document of each group of near-duplicates, remove
passages that occur earlier, and pack what is left.  Every stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.columns import limit_batches, read_texts
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.toxicity import fit_toxicity, score_toxicity
from ledgerline.sources.sinks import new_location, write_parquet
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    limit_batches(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, fit_toxicity(docs, labels), score="toxicity").where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows count once.

    Different texts with the same id are different documents, and those without an id come last.
    """
    limit_batches(spark)
    named = docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("tag")))
    dropped = near_duplicate_groups(named, doc_id="_row").where(~F.col("kept")).select(F.col("doc_id").alias("_row")).distinct()
    return named.join(dropped, "_row", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go.

    A character that a passage's border cuts through is left out.
    """
    limit_batches(spark)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = remove_repeats(docs, whole_characters=True).where((F.col("n_removed") == 0) | (F.octet_length("kept") > 0))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096, as pieces of documents."""
    limit_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        path = new_location(spark, name)
        write_parquet(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
