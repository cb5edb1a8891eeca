"""Jobs of the corpus operators: each takes (spark, root) and runs over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.llm import bloom_lm, byte_bpe, cap_filters, decontamination, divergence, jaccard_join, language_id, license_scan, mixture, ranked_search, rotated_codes, token_files
from riskforge.session import run_dir


def vocabulary(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _uri(spark: SparkSession, job: str) -> str:
    """A fresh folder of ``job`` as a URI, in the shared work folder."""
    path = run_dir(spark, job)
    return path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    definition = vocabulary("byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(documents, definition).drop("text"), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as packed token files in document order, and check what is read back."""
    folder = _uri(spark, "token_files")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    token_files.write_token_files(documents, vocabulary("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        F.expr("length(tokens) div 4").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, and the vector that stands for each group."""
    return cap_filters.near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.93)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return rotated_codes.nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of 80 % or more common five-word shingles."""
    return jaccard_join.linked_groups(spark.read.parquet(f"{root}/documents.parquet"), percent=80, size=5)


def _held_out(parts: int) -> Column:
    """One document in ``parts``, chosen by its id alone, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four in five of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", _held_out(5).alias("held_out"))
    model = language_id.fit(documents.where("not held_out"))
    return language_id.predict(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    phrases = F.filter("matches", lambda m: m["exact"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return license_scan.scan(documents).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).cast("long").alias("first_word"),
        F.array_max(phrases["start"]).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, learned from nine in ten of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", _held_out(10).alias("held_out"))
    model = bloom_lm.fit(documents.where("not held_out"))
    scored = bloom_lm.score(documents, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


# Wanted shares of the training mixture: long texts before short ones, then languages; sources count alike.
MIXTURE_WEIGHTS = {"form": {"long": 0.7, "short": 0.3}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def mixture_levels() -> dict[str, Column]:
    form = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def training_mixture(spark: SparkSession, root: str) -> DataFrame:
    """A training set as large as the corpus, in the wanted mixture of forms, languages and sources."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mixture.mix_sources(documents, mixture_levels(), MIXTURE_WEIGHTS, share=1.0, max_epochs=4)
    return mixed.select("doc_id", mixture_levels()["form"].alias("form"), "lang", "source", "n_tokens", "epoch")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage of ten words or more of a benchmark item."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = decontamination.find_passages(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each of them."""
    return divergence.audit(spark.read.parquet(f"{root}/documents.parquet"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return ranked_search.search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), k=10)
