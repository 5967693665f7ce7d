"""Jobs over the document, page and vector tables: ``job(spark, tables_dir) -> DataFrame``.

Each reads its whole tables, runs one operator of this package with production settings
and returns the operator's result, one row for each input row, piece or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchguard.llm import (
    filter_audit, host_reputation, html_text, license_scan, mixing, near_duplicates, ngram_classifier, packing,
    rule_forest, simhash_groups, token_counts, vector_codes, vector_search,
)
from matchguard.session import work_root
from matchguard.sources.tables import table_path

#: Folds of the labelled documents; fold 0 is held out from learning.
FOLDS = 5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target.

    The documents' sizes are counted once and kept as a narrow checkpoint.
    """
    work_root(spark)
    sizes = (read(spark, tables_dir, "documents")
             .select("doc_id", "source", mixing.word_count().alias("size")).checkpoint())
    return mixing.with_copies(sizes, mixing.source_rates(sizes)).select(
        "doc_id", "size", "source", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"), packing.tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_best_fit(digests)


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule counts of every document and whether rules and forest keep it."""
    docs = read(spark, tables_dir, "documents")
    forest = rule_forest.fit_rule_forest(docs, read(spark, tables_dir, "labels"))
    return rule_forest.judge_documents(docs, forest)


def fold(key: str = "doc_id"):
    """Fold of a document: the checksum of its id's digits, modulo ``FOLDS``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt without the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    weights = ngram_classifier.fit_quality_weights(docs, read(spark, tables_dir, "labels").where(fold() != 0))
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), ngram_classifier.quality_score(weights).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0)))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address rules or the host's reputation allow each page.

    A page's outcome is the quality of the labelled documents that its main text quotes.
    """
    pages = read(spark, tables_dir, "pages")
    outcomes = host_reputation.page_outcomes(html_text.extract_main_text(pages), read(spark, tables_dir, "documents"),
                                             read(spark, tables_dir, "labels"))
    judged = pages.join(outcomes, F.col("page_id") == F.col("outcome_id"), "left").select("page_id", "url", "good")
    work_root(spark)
    return host_reputation.judge_urls(judged.checkpoint())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read(spark, tables_dir, "pages"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit would keep of the corpus, in documents and tokens."""
    lengths = token_counts.encoded_lengths(read(spark, tables_dir, "documents"), packing.tokenizer_file())
    return token_counts.context_limits(lengths)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th one."""
    vectors = read(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it links to."""
    return simhash_groups.fingerprint_groups(read(spark, tables_dir, "documents"))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every vector, with the error it makes."""
    return vector_codes.compress_vectors(read(spark, tables_dir, "embeddings"))


def filter_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order of them."""
    return filter_audit.audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
