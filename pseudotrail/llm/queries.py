"""Each operator applied to a whole table of a corpus folder, with production settings.

A corpus folder holds one Parquet table per name: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudotrail.llm import (
    importance,
    lexical_search,
    licence_rules,
    ngram_join,
    pieces,
    quality_rules,
    repeated_passages,
    surrogates,
    token_store,
    toxicity,
    vector_search,
)
from pseudotrail.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *(F.col(f"quality.measures.{name}") for name in names), "quality.base_failed", "quality.kept",
        *(F.col(f"quality.measures.{rule.measure}") for rule in quality_rules.STYLE_RULES))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words or more that occur elsewhere, as counts and a digest."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licence_rules.scan(docs).select("doc_id", "licence_scan.sentences", "licence_scan.licences")


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and describe each document as read back from the files."""
    path = work_dir(spark, "token_store")
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_store.read_tokens(spark, path).mapInArrow(
        token_store.digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def resample_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Weight every document by its likeness to documents labelled good, and draw 85% of all."""
    good = _table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    return importance.resample(_table(spark, folder, "documents"), good)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a quarter of the labels is kept from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def join_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies, and number of similar texts, of every document."""
    return ngram_join.similar_texts(_table(spark, folder, "documents"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and secrets replaced, and the surrogates put in."""
    docs = surrogates.anonymise(_table(spark, folder, "documents").select("doc_id", "text"), surrogates.run_key())
    return docs.select("doc_id", "text", F.col("entities.kind").alias("kinds"),
                       F.col("entities.surrogate").alias("surrogates"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text that decoding them gives."""
    model = pieces.Pieces.read(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    docs = _table(spark, folder, "documents")
    coded = pieces.decode(pieces.encode(docs, model), model)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "decoded")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
