"""The operators of this package applied to the tables of a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import decode_tokens, encode_texts
from ledgerline.llm.columns import read_texts
from ledgerline.llm.exact_copies import copy_groups
from ledgerline.llm.html_text import extract_text
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.neighbours import nearest_vectors
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.ranked_search import rank_documents
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.toxicity import fit_toxicity, score_toxicity
from ledgerline.sources.tables import read_table

# What two of the queries return, in SQL for DuckDB over the input tables.
COPY_GROUPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
RANKED_DOCUMENTS_SQL = r"""
WITH found AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), wanted AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), totals AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM found
), lengths AS (SELECT doc_id, 25 + (75 * count(*) * any_value(n_docs)) // any_value(n_terms) AS m FROM found, totals GROUP BY doc_id
), counts AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY ALL
), weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, totals GROUP BY term
), scored AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def _fold(folds: int):
    """Number of the fold that a document belongs to."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    pieces = pack_documents(read_texts(spark, tables_dir), _tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text that the ids decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(read_texts(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    documents = read_texts(spark, tables_dir).select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def visible_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_texts(spark, tables_dir, "pages").select("page_id", "url", "html"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones outside of the held-out fifth."""
    documents = read_texts(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read_texts(spark, tables_dir), shingle_words=2)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, by a model of nine tenths of them."""
    return score_texts(read_texts(spark, tables_dir), learn_from=_fold(10) != 0)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), is_query=F.col("vec_id") % 20 == 0)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one with the same text, up to white space, that stays."""
    return copy_groups(read_table(spark, tables_dir, "documents"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
