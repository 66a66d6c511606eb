"""Predefined jobs that take ``(spark, input_dir)`` and apply each corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, crc32, expr, lit

from fraudmart.llm.frames import materialise
from fraudmart.llm.language_id import fit_language_model, identify_language
from fraudmart.llm.line_dedup import remove_repeated_lines
from fraudmart.llm.lm_scoring import fit_attention_model, log10_probability
from fraudmart.llm.mixing import mix_sources
from fraudmart.llm.near_dedup import find_near_duplicates
from fraudmart.llm.neighbours import build_index, search_index
from fraudmart.llm.pieces import encode_pieces
from fraudmart.llm.quality import document_statistics, fit_quality_model, quality_score
from fraudmart.llm.subwords import SubwordTokenizer
from fraudmart.llm.suffix_dedup import remove_repeated_substrings
from fraudmart.llm.top_k import exact_top_k, quantise
from fraudmart.llm.unigrams import score_by_unigrams


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def rotating_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign cyclic weights of 1, 2, 3, 1, 2, ... to the sources in order."""
    return {source: i % 3 + 1 for i, source in enumerate(sources)}


def tokenise_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's piece ids and token count, with the round-trip and library parity flags."""
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens")
    return encode_pieces(docs, model_path).select(
        "doc_id", n_tokens, "round_trip", "parity", "ids"
    )


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality, training on the labels of four of five folds."""
    docs = read_table(spark, input_dir, "documents")
    statistics = document_statistics(docs["text"]).alias("statistics")
    features = materialise(
        docs.select("doc_id", _in_fold(0, 5).alias("held_out"), statistics),
        "statistics",
    )
    labels = read_table(spark, input_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(features.where("NOT held_out").join(labels, "doc_id"))
    scored = features.select(
        "doc_id",
        "held_out",
        quality_score(features["statistics"], model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def language_model_scores(
    spark: SparkSession, input_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Score every document with an attention model and a unigram model, both trained on six of seven folds."""
    docs = read_table(spark, input_dir, "documents").select(
        "doc_id", _in_fold(2, 7).alias("held_out"), "text"
    )
    baseline = score_by_unigrams(docs, training=~col("held_out")).drop("text")
    tokenizer = SubwordTokenizer(ranks_path)
    encoded = materialise(
        docs.select(
            "doc_id", "held_out", tokenizer.encode(spark, docs["text"]).alias("ids")
        ),
        "subwords",
    )
    model = fit_attention_model(encoded.where("NOT held_out"), tokenizer)
    n_subwords = expr(f"length(ids) DIV {tokenizer.dtype.itemsize} AS n_subwords")
    scores = encoded.select(
        "doc_id", log10_probability(encoded["ids"], model).alias("score"), n_subwords
    )
    return baseline.join(scores.dropDuplicates(["doc_id"]), "doc_id", "left")


def top_inner_products(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` inner-product matches for every twentieth embedding, after quantising to steps of 1/64."""
    vectors = read_table(spark, input_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantise(vectors["embedding"], 64).alias("weights")
    )
    return exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, k)


def repeated_substrings(
    spark: SparkSession, input_dir: str, window: int = 200
) -> DataFrame:
    """Remove all repeated substrings of ``window`` bytes, and return removal counts and a hash of the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, input_dir, "documents"), window
    )
    return deduplicated.selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )


def piece_round_trips(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids, and check that they decode to the original text."""
    return tokenise_documents(read_table(spark, input_dir, "documents"), model_path)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix the sources using cyclic weights, and return the number of words used from each document."""
    return mix_sources(
        read_table(spark, input_dir, "documents"), rotating_weights
    ).usage()


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, training on four of five folds."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def distinct_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from every document the lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_table(spark, input_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.85, shingle_words: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents, and mark the first of each cluster as ``kept``."""
    clustered = find_near_duplicates(
        read_table(spark, input_dir, "documents"), threshold, shingle_words
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_neighbours(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """Index all embeddings, and find the approximate ``k`` nearest neighbours of every hundredth one."""
    vectors = read_table(spark, input_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 100 = 0"), k)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
