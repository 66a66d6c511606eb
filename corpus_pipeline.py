"""Corpus preprocessing pipeline: language filtering, line and document deduplication, mixing and tokenisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct

from fraudmart.llm.frames import quoted_col, unused_column_name, materialise
from fraudmart.llm.language_id import UNDETERMINED, fit_language_model, predict_language
from fraudmart.llm.line_dedup import remove_repeated_lines
from fraudmart.llm.mixing import mix_sources
from fraudmart.llm.near_dedup import find_near_duplicates
from fraudmart.llm.queries import read_table, rotating_weights, tokenise_documents

MIN_LANGUAGE_SCORE = 0.5
# The predicted language must fit the text at least as well as a baseline mixture of all languages and random n-grams.
MIN_LANGUAGE_FIT = 0.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language learnt from the ``lang`` column."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    temp_name = unused_column_name(docs)
    prediction = col(temp_name)
    scored_df = docs.withColumn(
        temp_name, predict_language(spark, col("text"), model, MIN_LANGUAGE_FIT)
    )
    return scored_df.where(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= MIN_LANGUAGE_SCORE)
    ).drop(temp_name)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop any documents left blank as a result."""
    deduped_df = remove_repeated_lines(_pack_passthrough_columns(docs))
    return _recompute_n_chars(
        _unpack_passthrough_columns(
            deduped_df.where((col("n_removed") == 0) | col("text").rlike(r"\S")), docs
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return _unpack_passthrough_columns(
        find_near_duplicates(_pack_passthrough_columns(docs)).where("kept"), docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once per epoch that uses any of its words."""
    return _recompute_n_chars(mix_sources(docs, rotating_weights).documents())


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into SentencePiece ids, and check that they decode to the original text."""
    return tokenise_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack all non-text columns into a struct so operators cannot overwrite them."""
    passthrough_cols = (quoted_col(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unpack_passthrough_columns(
    packed_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    return packed_df.select(
        *(
            "text" if name == "text" else col("others")[name].alias(name)
            for name in original_df.columns
        )
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
