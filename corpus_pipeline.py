"""From raw documents to packed training sequences.

The stages run in order on what the one before kept: quality, language, near
duplicates, benchmark passages, packing. ``run`` writes every stage's result to
the shared working folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.llm import context_language, harmonic_packing, jobs, neighbour_quality, ngram_join, spaced_seeds
from lotdesk.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose labelled neighbours vote for quality; without any labels all stay."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    if model is None:
        return docs
    scored = neighbour_quality.score_quality(docs, model, "neighbour_quality_score")
    return scored.where(F.col("neighbour_quality_score") >= jobs.QUALITY_PASS).select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language of the corpus; texts without letters go, as does a mere guess."""
    model = jobs.language_model(docs)
    found = context_language.identify_languages(docs, model, ("context_language", "context_language_score"))
    return found.where((F.col("context_language") != "und") & (F.col("context_language_score") >= 0.5)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    classes = ngram_join.near_duplicates(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    found = spaced_seeds.benchmark_overlaps(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining documents into training sequences of 1024 tokens."""
    return harmonic_packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
