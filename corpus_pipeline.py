"""From raw documents to sampled subword sequences for training.

Five stages clean the documents and encode what is left. Each works on all that
the stage before kept, and its result is stored before the next one starts, so
a run can be followed stage by stage and a lost executor repeats one at most.

A stage takes ``(spark, docs, sf_dir)``: ``docs`` has the columns of the
``documents`` table, in which null texts count as empty, and ``sf_dir`` holds
the tables that a stage learns from or compares with. Columns that a stage does
not know pass through it unchanged, whatever their names. Documents without an id
are checked for toxic words and benchmark passages but never count as copies. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polltally.llm.contamination import mark_contamination
from polltally.llm.line_dedup import delete_repeated_lines
from polltally.llm.near_duplicates import group_near_duplicates
from polltally.llm.segment_sampling import Vocabulary, join_pieces, sample_segmentations
from polltally.llm.toxicity import score_toxicity, train
from polltally.session import new_run_dir
from polltally.sources.tables import table_path

#: Documents that score this much or more are toxic.
TOXIC = 0.5


def _framed(docs: DataFrame) -> DataFrame:
    """Id and text, with the whole row beside them under a name of its own."""
    return docs.select("doc_id", "text", F.struct("*").alias("__row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject toxic documents, as learned from the ``labels`` table."""
    model = train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(_framed(docs), model).where(F.col("toxicity") < TOXIC).select("__row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line runs that an earlier document has. A document of which nothing
    is left goes."""
    cut = delete_repeated_lines(_framed(docs))
    kept = cut.where((F.size("removed_runs") == 0) | (F.col("text") != ""))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    value = lambda c: F.when(F.size("removed_runs") > 0, changed[c]).otherwise(F.col("__row")[c]) if c in changed else F.col("__row")[c]
    return kept.select(*[value(c).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones. Of
    rows with one id and text one stays. Documents without an id all stay."""
    others = group_near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold passages of the ``benchmark`` table."""
    marked = mark_contamination(_framed(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return marked.where(~F.col("contaminated")).select("__row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of each text, and whether the first one decodes to
    the exact text."""
    vocabulary = Vocabulary.load()
    drawn = sample_segmentations(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id", "segmentations", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.element_at("segmentations", 1)["pieces"].alias("first"))
    return join_pieces(drawn, vocabulary, "first").select(
        "doc_id", "segmentations", (F.xxhash64("text") == F.col("text_hash")).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
