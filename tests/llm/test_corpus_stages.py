"""Stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from heliogrid.session import job_dir


def test_one_row_of_each_near_identical_group_stays(spark):
    one, other, third = ("first ferry left for an island", "nobody spoke beyond grey cliffs", "the harbour was quiet when")
    rows = [
        (None, one), (None, one), (None, one.upper()),
        (3, other), (3, other), (3, other.upper()), (4, other), (None, other),
        (3, third), (5, third.title()), (6, "alone"), (None, "unnamed"),
    ]
    docs = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "doc_id long, text string, n int").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), r.text.lower()) for r in kept.collect())
    assert found == sorted([("None", one), ("3", other), ("3", third), ("6", "alone"), ("None", "unnamed")])


ODD = "doc_id long, text string, n_chars int, kept string, kept_text string, removed int, text_hash int"


def odd_documents(spark, rows):
    return spark.createDataFrame([(k, t, len(t or ""), "c", None, 7, i) for i, (k, t) in enumerate(rows)], ODD).repartition(3)


def test_repeated_passages_go_and_other_columns_stay(spark):
    passage = "the harbour was quiet when the first ferry left for an island"
    docs = odd_documents(spark, [(1, f"one {passage}"), (2, f"{passage} two"), (3, passage), (4, None), (5, ""), (None, passage)])
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert {k: r.text for k, r in rows.items()} == {1: f"one {passage}", 2: " two", 4: None, 5: "", None: passage}
    assert all((r.kept, r.kept_text, r.removed, r.n_chars) == ("c", None, 7, len(r.text or "")) for r in rows.values())


def test_credentials_are_masked_and_other_columns_stay(spark):
    # A made-up credential.
    docs = odd_documents(spark, [(1, "see password=hunter22 there"), (1, None), (None, "")])
    masked = corpus_pipeline.mask_credentials(spark, docs, "")
    assert masked.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in masked.collect()} == {(1, "see [secret] there", 18), (1, None, 0), (None, "", 0)}


def test_all_stages_in_a_row(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = job_dir(spark, "stages", fresh=True)
    # Insults in otherwise plain sentences, made up for the test.
    plain = [f"ferry {i} left the harbour {i * 7} for island {i * i}" for i in range(60)]
    rows = [(i, f"{t} you idiot" if i % 3 == 0 else t) for i, t in enumerate(plain)] + [(100, None), (101, "")]
    odd_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert {i for i in range(60) if i % 3} <= left and not left & {i for i in range(60) if i % 3 == 0}
    empty = job_dir(spark, "stages", fresh=True)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
