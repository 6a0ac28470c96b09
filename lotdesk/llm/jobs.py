"""The operators applied to whole tables of a data folder with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotdesk.llm import context_language, harmonic_packing, neighbour_quality, ngram_join, page_wrappers, repeated_passages, spaced_seeds, token_files, url_reputation, vector_range_join
from lotdesk.session import new_work_dir

QUALITY_SAMPLE = 4096  # labelled documents that the quality model holds
QUALITY_PASS = 0.7
URL_RULES = (
    url_reputation.UrlRule("org/", "allow"),
    url_reputation.UrlRule("example.org/es/", "block"),
    url_reputation.UrlRule("example.org/en/1", "block"),
    url_reputation.UrlRule("com/fr/", "allow"),
    url_reputation.UrlRule("com/de/", "block"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by explicit rules, else by its host's reputation.

    A page counts as good when the label with its id has quality 1.
    """
    outcomes = table(spark, sf_dir, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_reputation.judge_urls(table(spark, sf_dir, "pages"), outcomes, URL_RULES)


def tokenizer(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as equal-length token sequences and read them back, one row per document."""
    folder = new_work_dir(spark, "token_files")
    index = token_files.write_token_files(table(spark, sf_dir, "documents"), folder, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_documents(folder, index)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens, one row per piece."""
    pieces = harmonic_packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long")
    )


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 checksum of its key written as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def quality_model(documents: DataFrame, labels: DataFrame) -> neighbour_quality.NeighbourModel | None:
    """Learn quality from labelled documents outside the held-out fold."""
    usable = labels.where(fold("doc_id", 4) != 2).where("quality is not null").select("doc_id", "quality")
    # Only about this many labels are joined, so the texts of all other documents stay where they are.
    share = min(1.0, QUALITY_SAMPLE / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return neighbour_quality.fit(labelled.select(F.col("doc_id").alias("key"), "text", F.col("quality").alias("label")), sample=2 * QUALITY_SAMPLE)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by its labelled neighbours; a quarter of all ids is held out from learning."""
    documents = table(spark, sf_dir, "documents")
    scored = neighbour_quality.score_quality(documents.select("doc_id", "text"), quality_model(documents, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_PASS).cast("int").alias("predicted"))


def language_model(documents: DataFrame) -> context_language.LanguageModel | None:
    """Learn languages from documents outside the held-out fold."""
    usable = documents.where(fold("doc_id", 3) != 1)
    return context_language.fit(usable.select(F.col("doc_id").alias("key"), "text", "lang"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by code length; a third of all ids is held out from learning."""
    documents = table(spark, sf_dir, "documents")
    found = context_language.identify_languages(documents.select("doc_id", "text"), language_model(documents))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings within cosine 0.95 and keep the first of each connected group."""
    return vector_range_join.linked_vectors(table(spark, sf_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near copies of every document: five-word n-grams, Jaccard similarity 0.8 or more."""
    return ngram_join.near_duplicates(table(spark, sf_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with substitutions allowed."""
    return spaced_seeds.benchmark_overlaps(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def first_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document once passages of 13 words or more are left to the first document that has them."""
    kept = repeated_passages.remove_repeats(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page by its host's wrapper."""
    return page_wrappers.extract_articles(table(spark, sf_dir, "pages"))
