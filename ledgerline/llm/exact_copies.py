"""Documents with equal texts, found with DataFrame functions only.

Every partition turns its texts into a sorted run of digests and keeps one entry per digest: the smallest id
and the number of rows.  Runs then merge in rounds, 64 at a time, until one is left, and every merge keeps the
smallest id again.  The answers go back down the same tree.  So even when a third of all documents are copies of one
text, no task reads more than one partition's rows or 64 entries of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import materialized


def one_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(one_spaced(text), "UTF-8"), 256))


def _merged(entries: DataFrame) -> DataFrame:
    """One entry per run and digest, with the first of the rows and their number."""
    return entries.groupBy("run", "digest").agg(F.min("first").alias("first"), F.sum("size").alias("size"))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in_bits: int = 6) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after :func:`one_spaced`; SHA-256 digests of whole texts decide.
    The row with the smallest id of a group is kept.  Null ids come last, and of repeated rows with the same id
    only one is kept.  Other columns of ``docs`` are not read.
    """
    row = F.monotonically_increasing_id()  # the partition's number stands above bit 33
    rows = materialized(
        docs.select(F.col(doc_id).alias("id"), _digest(F.col(text)).alias("digest"), row.alias("row"))
        .withColumn("run", F.shiftright("row", 33))
        .sortWithinPartitions("digest"),
        "digest-runs",
    )
    first = F.struct(F.isnull("id").alias("unnamed"), "id", "row")
    levels = [materialized(_merged(rows.select("run", "digest", first.alias("first"), F.lit(1).cast("long").alias("size"))), "merged-runs")]
    above = F.shiftright("run", fan_in_bits)
    last_run = rows.agg(F.max("run")).first()[0] or 0
    while last_run:
        levels.append(materialized(_merged(levels[-1].withColumn("run", above)), "merged-runs"))
        last_run >>= fan_in_bits
    answers = levels.pop()
    for level in reversed(levels):
        answers = level.select("run", "digest", above.alias("above")).join(answers.withColumnRenamed("run", "above"), ["above", "digest"]).drop("above")
    return rows.join(answers, ["run", "digest"]).select(
        F.col("id").alias(doc_id),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("first.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`copy_groups` keeps, with all their columns."""
    kept = copy_groups(docs, doc_id, text).where("kept").select(F.col(doc_id).alias("_kept_id"), F.unhex("text_sha256").alias("_kept_digest"))
    named = docs.withColumn("_digest", _digest(F.col(text))).dropDuplicates([doc_id, "_digest"])
    return named.join(kept, F.col(doc_id).eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi").drop("_digest")
