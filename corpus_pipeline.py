"""From raw documents to training input: five stages, each writing what the next one reads.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last keep the columns
of ``docs``. ``folder`` holds the other tables a stage needs.

Rows with a null id or text: a null text fails the quality rules, so it leaves in the first stage; rows
with a null or repeated id are judged each by its own text, and stay unless they are copies or leaks. An
empty table passes all stages, and other columns may have any name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pseudotrail.llm import decontamination, ngram_join, pieces, quality_rules, surrogates
from pseudotrail.session import work_dir


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front of it if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = _free_name(docs, "quality")
    return quality_rules.judge(docs, into=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number for each row, stored so that it stays the same however often it is read.

    Also returns the name of the column that holds it.
    """
    row, path = _free_name(docs, "row"), f"{work_dir(spark, 'row_keys')}/docs"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document, by id, of each group of copies and near copies; null ids come last."""
    rows, row = _with_row_keys(spark, docs)
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("place"), "text")
    firsts = ngram_join.similar_texts(ranked, id="place").where("place.row = class_id.row").select(F.col("place.row").alias(row))
    return rows.join(firsts, row, "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    rows, row = _with_row_keys(spark, docs)
    leaks = decontamination.find_items(rows, benchmark, id=row).where("contaminated").select(row)
    return rows.join(leaks, row, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = surrogates.anonymise(docs, surrogates.run_key(), entities=None)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document that is left."""
    model = pieces.Pieces.read(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return pieces.encode(docs, model)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
