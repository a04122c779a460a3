"""The training-text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row
for each document, page, vector or query with the figures a reviewer needs to
compare runs: counts, spans and digests in place of texts and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polltally.llm import (
    contamination,
    infilling,
    line_dedup,
    near_duplicates,
    quality,
    secret_scan,
    segment_sampling,
    substring_dedup,
    suffix_model,
    toxicity,
    vector_search,
    web_archive,
)
from polltally.session import new_run_dir
from polltally.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the digest
    of the ids of those benchmark items."""
    found = contamination.mark_contamination(_table(spark, data_dir, "documents", "doc_id", "text"),
                                             _table(spark, data_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def _fold(key: str, parts: int):
    """Fold 0 is held out. Rows without a key are in it, so nothing is learned from them."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the
    other fifth is held out to measure the scores."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    labels = _table(spark, data_dir, "labels", "doc_id", "toxic").where(_fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(documents, toxicity.train(documents, labels), out="score")
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings in each document: how many of each kind
    and where. The digest covers those found by form alone."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_strings(documents))
    found = secret_scan.find_secrets(documents, model).drop("text")
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["past"])), ",")
    return found.select(
        "doc_id", *[F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    best = vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and list the records from
    the merged capture index. Page ids stand for the order of capture, one a
    second."""
    pages = _table(spark, data_dir, "pages", "page_id", "url", "html").withColumn(
        "captured_at", F.timestamp_seconds(F.col("page_id") + 1_767_225_600))
    folder = new_run_dir(spark, "archives")
    run = web_archive.write_archives(pages, folder)
    index = web_archive.capture_index(web_archive.read_archives(spark, folder, run))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at")


def near_duplicates_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to; the one
    with the smallest id stays."""
    grouped = near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents", "doc_id", "text"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without later copies of line runs."""
    cut = line_dedup.delete_repeated_lines(_table(spark, data_dir, "documents", "doc_id", "text"))
    lines = F.flatten(F.transform("removed_runs", lambda r: F.sequence(r["first"], r["past"] - 1)))
    return cut.select("doc_id", F.size("removed_runs").cast("bigint").alias("n_runs"),
                      F.size(F.array_distinct(lines)).cast("bigint").alias("n_lines_removed"),
                      F.octet_length("text").cast("bigint").alias("n_bytes_kept"),
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is, by word frequency and by a suffix tree.
    Nine tenths of the documents are learned from; the others are held out."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    model = suffix_model.learn(documents.where(_fold("doc_id", 10) != 0))
    return suffix_model.score_texts(documents, model).select(
        "doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of each document with their probabilities, and
    whether their pieces join into the exact text again."""
    vocabulary = segment_sampling.Vocabulary.load()
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    drawn = segment_sampling.sample_segmentations(documents, vocabulary)
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = drawn.select("doc_id", digest.alias("text_hash"), F.posexplode("segmentations").alias("sample", "s")).select(
        "doc_id", "text_hash", (F.col("sample") + 1).alias("sample"), "s.*")
    joined = segment_sampling.join_pieces(rows, vocabulary)
    return joined.select("doc_id", "sample", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
                         "log_probability", "log_inclusion", (F.xxhash64("text") == F.col("text_hash")).alias("restored"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that an earlier one has in strings of 50 or more,
    and the digest of the rest."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    rest = substring_dedup.remove_repeated_strings(documents)
    return rest.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document is cut, the digest of the rearranged text and that of
    the text restored from it."""
    moved = infilling.move_middles(_table(spark, data_dir, "documents", "doc_id", "text")).select("doc_id", "infilling.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the plain rules and read like others of their language."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    return quality.rate_quality(documents, quality.learn(documents)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits")
