"""The operators applied to whole tables of a folder.

Every job takes ``(spark, data_dir)``; the folder holds ``<name>.parquet``.
The byte-level BPE file ``byte_bpe_50k.json`` is looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.llm import (
    bpe,
    metric_join,
    metric_search,
    packing,
    positional_index,
    secrets,
    sharding,
    simhash,
    suffixes,
    toxicity,
    url_filter,
    vector_codes,
    word_runs,
)
from heliogrid.llm.batches import Scratch
from heliogrid.operators.joins import broadcast_if_small
from heliogrid.sources.landed import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and the smallest
    id of its group, linked at two or fewer differing bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=3, max_distance=2)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = bpe.encode_texts(docs, tokenizer_path()).drop("text")
    return bpe.decode_ids(ids, tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def pack_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sequences of 1024 tokens or a smaller power of two."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), keep=["doc_id"])
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """Trained on labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(toxicity.sample_labelled(docs, labels))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, and whether it was kept out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document. Those found in
    the plain text are also digested apart from those in decoded layers."""
    found = secrets.with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    plain = F.filter("secrets", lambda s: s["depth"] == 0)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that also
    start in a document with a smaller id."""
    left = suffixes.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=50)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


# Which hosts and language sections of the corpus are left out.
PAGE_RULES = [
    url_filter.Rule("net", "/", blocks=True),
    url_filter.Rule("example.net", "/en/", blocks=False),
    url_filter.Rule("example.com", "/de/", blocks=True),
    url_filter.Rule("org", "/fr/", blocks=False),
]
SHARDS = [f"shard-{i:03}" for i in range(128)]


def filter_page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    judged = url_filter.judge_addresses(read_table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's slot and one of 128 shards, by its id."""
    return sharding.with_shards(read_table(spark, data_dir, "documents").select("doc_id"), SHARDS)


def search_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    return metric_search.highest_products(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links at a cosine of 0.9 or more, and its group's smallest id."""
    found = metric_join.near_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.9)
    return found.withColumnRenamed("component", "component_id")


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code of eight parts and its error, with the summed error of
    all vectors of its label."""
    scratch = Scratch(spark, "encoded-vectors")
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    codes = scratch.save(codes)
    # The smaller side of the join, as one label may have most of the vectors.
    labels = scratch.save(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return codes.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark
    items, and which items these are."""
    index = Scratch(spark, "benchmark-index").save(positional_index.index_documents(read_table(spark, data_dir, "documents")))
    found = positional_index.find_phrases(index, read_table(spark, data_dir, "benchmark"), length=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        F.col("key").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run of words, with digests of all runs
    and of the text without their repeats."""
    found = word_runs.collapse_runs(docs.select("doc_id", "text"), least=12).drop("text")
    # Ties go to the smallest start, then the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    found = found.withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
