"""Ready jobs of the text operators: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They read ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels``
(``doc_id, quality, toxic``), ``pages`` (``page_id, url, html``) and ``embeddings``
(``vec_id, embedding``) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.centroids import cluster_vectors
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import pack_documents
from tickwise.llm.personal_data import KINDS, fit_spans, in_order, listed, with_spans
from tickwise.llm.quality import quality_report
from tickwise.llm.sentence_pieces import decoded_text, encode_documents
from tickwise.llm.source_mix import draw_copies
from tickwise.llm.toxicity import OPERATING_POINT, fit, score_documents
from tickwise.llm.warc import read_archives, write_archives
from tickwise.llm.whitening import whiten_vectors
from tickwise.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    draws = draw_copies(_table(spark, tables_dir, "documents"))
    return draws.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, with the one to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels, by id, is held out of the training.

    ``predicted`` compares the score with one value, ``toxic`` with the threshold of the document's language.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    network = fit(docs, labels)
    return score_documents(docs, network).select(
        "doc_id", held_out, "score", (F.col("score") >= OPERATING_POINT).cast("int").alias("predicted"), "toxic")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), with_ids=False)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, all spans, and a digest of those from fixed patterns."""
    docs = _table(spark, tables_dir, "documents")
    found = with_spans(docs, fit_spans(docs))
    count = lambda kind: F.size(F.filter("__base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("__base")), 256).alias("base_sha256"),
                        listed(in_order(F.concat("__base", "__added"))).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, whether it fails the basic rules, and whether all rules keep it."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_report(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new shared folder, and list the records read back from them."""
    folder = run_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the first four whitened principal components."""
    return whiten_vectors(_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def _numbers_digest(numbers: Column) -> Column:
    return F.sha2(F.array_join(numbers.cast("array<string>"), ","), 256)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number and digest of its SentencePiece ids, how far they reach in it, and its decoded text's digest."""
    pieces = encode_documents(_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), _numbers_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(decoded_text(F.col("ids")), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).alias("n_bytes"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every embedding of 64 components."""
    rows = cluster_vectors(_table(spark, tables_dir, "embeddings"))
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                       _numbers_digest(F.col("centroid")).alias("centroid_sha256"))
