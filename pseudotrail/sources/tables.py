"""Declared schemas of the cohort tables and a loader that reads them without inference.

A cohort folder holds one Parquet table (file or folder) per name below. Readers always pass the
schema, so a drifting file fails loudly instead of silently changing column types, and Parquet
column pruning and filter pushdown apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAJECTORIES = T.StructType([
    T.StructField("trajectory", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("gene_list", T.StringType()),
])

CELLS = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("chemo", T.StringType()),
    T.StructField("io", T.StringType()),
    T.StructField("tki", T.StringType()),
    T.StructField("assay", T.StringType()),
    T.StructField("fate_probs", T.ArrayType(T.DoubleType())),
    T.StructField("loaded_at", T.TimestampType()),
])

UMI_COUNTS = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("gene", T.StringType()),
    T.StructField("value", T.LongType()),
])

FATE_STATES = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("state_names", T.ArrayType(T.StringType())),
])

CLINICAL = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("patient_no", T.LongType()),
    T.StructField("age_at_collection", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("smoking", T.StringType()),
    T.StructField("egfr", T.StringType()),
    T.StructField("comment", T.StringType()),
])

GENE_ANNOTATION = T.StructType([
    T.StructField("gene_name", T.StringType()),
    T.StructField("gene_type", T.StringType()),
])

GENE_SETS = T.StructType([
    T.StructField("library", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("genes", T.ArrayType(T.StringType())),
])

LIST_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FITTED_CURVES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("trajectory", T.StringType()),
    T.StructField("gene", T.StringType()),
    T.StructField("gcv", T.DoubleType()),
    T.StructField("mi", T.DoubleType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("batches", T.LongType()),
    T.StructField("curve", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "trajectories": TRAJECTORIES,
    "cells": CELLS,
    "umi_counts": UMI_COUNTS,
    "fate_states": FATE_STATES,
    "clinical": CLINICAL,
    "gene_annotation": GENE_ANNOTATION,
    "gene_sets": GENE_SETS,
    "list_lines": LIST_LINES,
    "fitted_curves": FITTED_CURVES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one cohort table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Cohort:
    """The cohort tables of one folder, read lazily, plus the derived tables every job shares.

    Derived tables are memoised per instance, so one job that needs, for example, the trajectory
    cells in three branches plans them once and Spark can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.memo(f"table:{name}", lambda: read_table(self.spark, self.root, name))

    def memo(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def trajectories(self) -> DataFrame:
        return self.table("trajectories")

    @property
    def cells(self) -> DataFrame:
        return self.table("cells")

    @property
    def umi_counts(self) -> DataFrame:
        return self.table("umi_counts")

    @property
    def fate_states(self) -> DataFrame:
        return self.table("fate_states")

    @property
    def clinical(self) -> DataFrame:
        return self.table("clinical")

    @property
    def gene_annotation(self) -> DataFrame:
        return self.table("gene_annotation")

    @property
    def gene_sets(self) -> DataFrame:
        return self.table("gene_sets")

    @property
    def list_lines(self) -> DataFrame:
        return self.table("list_lines")
