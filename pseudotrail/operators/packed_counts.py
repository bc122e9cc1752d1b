"""Counts packed by cell, so that one row for each cell is shuffled, de-duplicated and joined instead of one for each count.

Count tables are mostly stored cell by cell. Rows that follow each other in a task and belong to one cell become
one row, with numbers in place of gene names. Where a table has another order, rows hold fewer counts and more is
shuffled; results are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pseudotrail.session import cut_lineage

PACKED = "subject string, cell_id string, genes array<int>, counts array<long>"
SUMS = "subject string, cell_type string, gene_no int, value long, n_cells long, squares decimal(38,0)"


@dataclass(frozen=True)
class PackedCounts:
    """Counts of typed cells, each gene once. Columns of ``rows``: those of ``PACKED``, cell_type; of ``numbers``: gene_no, gene."""

    rows: DataFrame
    numbers: DataFrame


def gene_numbers(genes: DataFrame) -> DataFrame:
    """The table's genes, numbered by name; no more than the genome has. Columns: gene_no, gene."""
    names = genes.select("gene").distinct().agg(F.sort_array(F.collect_list("gene")).alias("names"))
    return F.broadcast(cut_lineage(names.select(F.posexplode("names").alias("gene_no", "gene"))))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        first = np.ones(len(batch), bool)
        first[1:] = pc.or_(*(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("subject", "cell_id")))
        starts, cell = np.flatnonzero(first), np.cumsum(first) - 1
        genes, counts = batch["gene_no"].to_numpy(), batch["value"].to_numpy()
        once = np.unique(cell << 32 | genes, return_index=True)[1]
        order = once[np.lexsort((counts[once], cell[once]))]     # equal counts side by side compress well
        bounds = pa.array(np.append(0, np.cumsum(np.bincount(cell[once]))), pa.int32())
        lists = (pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (genes, counts))
        yield pa.record_batch([*(batch[key].take(pa.array(starts)) for key in ("subject", "cell_id")), *lists],
                              ["subject", "cell_id", "genes", "counts"])


def pack_counts(umi_counts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Counts of the numbered genes in rows of one cell each. A row has no gene twice, but a cell can have several rows."""
    return umi_counts.join(numbers, "gene").select("subject", "cell_id", "gene_no", "value").mapInArrow(_pack, PACKED)


def _distinct_genes(pairs: Column) -> Column:
    """Each gene once with its count, from pairs that may repeat."""
    return F.transform(F.array(F.sort_array(pairs)), lambda rows: F.filter(
        rows, lambda row, at: (at == 0) | (row["gene_no"] != F.get(rows, at - 1)["gene_no"])))[0]


def whole_cells(packed: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Each row of ``cells`` that has counts, with arrays of them, each gene once. Columns: those of ``cells``, genes, counts.

    ``keys`` name the cell in both tables. Where these are dealt alike, nothing is shuffled.
    """
    whole = packed.groupBy(*keys).agg(F.count("*").alias("n"), *(F.flatten(F.collect_list(packed[name])).alias(to) for name, to in (
        ("genes", "gene_no"), ("counts", "value"))))
    once = _distinct_genes(F.arrays_zip("gene_no", "value"))
    rows = cells.groupBy(*keys).agg(F.collect_list(F.struct(*cells.columns)).alias("rows"))
    found = whole.join(rows.hint("shuffle_hash"), keys).select("rows", *(
        F.when(F.col("n") == 1, F.col(name)).otherwise(once[name]).alias(to) for name, to in (("gene_no", "genes"), ("value", "counts"))))
    return found.select(F.explode("rows").alias("row"), "genes", "counts").select("row.*", "genes", "counts")


def join_cells(packed: DataFrame, cells: DataFrame, keys: list[str], numbers: DataFrame) -> DataFrame:
    """Each count of a cell once for every row that ``cells`` has of it. Columns: those of ``cells``, gene, value."""
    pairs = F.arrays_zip(F.col("genes").alias("gene_no"), F.col("counts").alias("value"))
    return (whole_cells(packed, cells, keys).select(*cells.columns, F.explode(pairs).alias("count"))
            .select(*cells.columns, "count.*").join(numbers, "gene_no").drop("gene_no"))


def _sum_squares(counts: np.ndarray, group: np.ndarray, n: int) -> pa.Array:
    """Exact sums of squares by group, also where they exceed 64 bits."""
    if np.bincount(group, counts.astype(float) ** 2, n).max() < 2.0**62:
        sums = np.zeros(n, np.int64)
        np.add.at(sums, group, counts * counts)
        return pa.array(sums).cast(pa.decimal128(38, 0))
    sums = np.zeros(n, object)
    np.add.at(sums, group, counts.astype(object) ** 2)
    return pa.array([Decimal(x) for x in sums], pa.decimal128(38, 0))


def _sum_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        genes, counts = (batch[name].flatten().to_numpy() for name in ("genes", "counts"))
        if not len(genes):
            continue
        subjects, types = (batch[name].dictionary_encode() for name in ("subject", "cell_type"))
        sample = subjects.indices.to_numpy().astype(np.int64) * len(types.dictionary) + types.indices.to_numpy()
        keys, group = np.unique(np.repeat(sample, pc.list_value_length(batch["genes"]).to_numpy()) << 32 | genes, return_inverse=True)
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, group, counts)
        subject, cell_type = np.divmod(keys >> 32, len(types.dictionary))
        yield pa.RecordBatch.from_arrays(
            [subjects.dictionary.take(pa.array(subject)), types.dictionary.take(pa.array(cell_type)),
             pa.array((keys & 0xFFFFFFFF).astype(np.int32)), pa.array(sums), pa.array(np.bincount(group)),
             _sum_squares(counts, group, len(keys))],
            ["subject", "cell_type", "gene_no", "value", "n_cells", "squares"])


def type_sums(counts: PackedCounts, squares: bool = False) -> DataFrame:
    """Sum of counts and number of cells by subject, cell type and gene; with ``squares`` also the exact sum of squares.

    Each task sums up whole batches of cells, so single counts are never rows.
    """
    names = ["value", "n_cells", *(["squares"] if squares else [])]
    parts = counts.rows.select("subject", "cell_type", "genes", "counts").mapInArrow(_sum_batch, SUMS)
    sums = parts.groupBy("subject", "cell_type", "gene_no").agg(*(F.sum(name).alias(name) for name in names))
    return sums.join(counts.numbers, "gene_no").select(
        "subject", "cell_type", "gene", *(F.col(name).cast("decimal(38,0)") if name == "squares" else name for name in names))
