"""From raw documents to token ids of a training mixture, in four stages.

``run`` writes each stage's result as Parquet in the shared work folder and reads
it back for the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import byte_bpe, jaccard_join, jobs, language_id, mixture
from riskforge.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language, which have no letters; short and mixed ones stay."""
    told = language_id.predict(docs, language_id.fit(docs))
    return told.where(F.col("lang_pred") != language_id.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and rows without an id."""
    groups = jaccard_join.linked_groups(docs, percent=80, size=5)
    kept = groups.where("component_id = doc_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Nine tenths of the words, taken once each, as close to the wanted mixture as they allow."""
    mixed = mixture.mix_sources(docs, jobs.mixture_levels(), jobs.MIXTURE_WEIGHTS, share=0.9, max_epochs=1)
    return mixed.select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), jobs.vocabulary("byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
