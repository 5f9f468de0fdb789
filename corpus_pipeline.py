"""From raw documents to packed token sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept; ``data_dir`` holds the labels that the toxicity model
learns from. All stages but the last return the columns of ``docs``. Between
stages, documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm import jobs, packing, secrets, simhash, suffixes, toxicity
from heliogrid.llm.batches import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = jobs.toxicity_model(spark, docs, data_dir)
    return toxicity.with_toxicity(docs, model, score="__toxicity").filter("__toxicity < 0.5").drop("__toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every near-identical group: that with the smallest id,
    nulls last, and of several texts under it the one with the smallest hash.
    Of rows that repeat both, any one stays."""
    scratch = Scratch(spark, "near-duplicates")
    groups = simhash.near_duplicates(docs, words_per_shingle=3, max_distance=2)
    texts = groups.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    texts = texts.withColumn("place", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    # Written apart, so that the join can split a large group over tasks.
    first = scratch.save(texts.groupBy("group").agg(F.min("place").alias("first")))
    texts = texts.join(first, "group").withColumn("stays", F.col("place").eqNullSafe(F.col("first")))
    # Most documents are alone in their group and pass without a shuffle.
    repeated = texts.filter("not stays or copies > 1").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text_hash"), "stays")
    repeated = scratch.save(repeated)
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__text_hash"))
    alone = hashed.join(repeated, same, "left_anti")
    one_of_copies = hashed.join(repeated.filter("stays"), same, "left_semi").dropDuplicates(["doc_id", "__hash"])
    return alone.unionByName(one_of_copies).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has. Documents of which nothing
    is left go; a character that is cut in two goes with the passage."""
    # The other columns travel as one, as their names may be those of the result.
    others = F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    left = suffixes.remove_repeats(docs.select("doc_id", "text", others.alias("__others")), length=50)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    left = left.withColumn("text", text).filter((F.size("removed") == 0) | (F.col("text") != ""))
    left = left.select("text", "__others.*")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials, plain or encoded, by a mask."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 1024 tokens or a smaller power of two."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    scratch = Scratch(spark, "pipeline")
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, data_dir))
        scratch.drop(scratch.made - 1)
    return STAGES[-1][1](spark, docs, data_dir)
