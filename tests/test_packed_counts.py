"""Counts packed by cell give each count once, whatever the order of the rows."""

import random

from pyspark.sql import functions as F

from pseudotrail import session
from pseudotrail.operators import cohort, packed_counts
from pseudotrail.plans import derived
from pseudotrail.sources.tables import UMI_COUNTS, Cohort

# Counts made up for the test, half of them stored twice.
COUNTS = [(f"PT{s}", f"c{c}", f"G{g}", s + c * g) for s in range(3) for c in range(5) for g in range(c, 9)]
STORED = COUNTS + COUNTS[::2]


def test_counts_are_joined_once_in_any_order(spark):
    cells = spark.createDataFrame([(f"PT{s}", f"c{c}", kind) for s in range(2) for c in range(6) for kind in "xy"],
                                  "subject string, cell_id string, kind string")
    expected = sorted((*row, kind) for row in COUNTS if row[0] != "PT2" and row[3] > 0 for kind in "xy")
    for rows in (STORED, sorted(STORED), random.Random(1).sample(STORED, len(STORED))):
        found = cohort.placed_entries(spark.createDataFrame(rows, UMI_COUNTS).repartition(3), cells)
        assert sorted(map(tuple, found.select("subject", "cell_id", "gene", "value", "kind").collect())) == expected


def test_a_cell_is_packed_into_one_row(spark):
    counts = spark.createDataFrame(COUNTS, UMI_COUNTS).coalesce(1)
    packed = packed_counts.pack_counts(counts, packed_counts.gene_numbers(counts))
    assert packed.count() == 15
    assert sum(len(row.genes) for row in packed.collect()) == len(COUNTS)


def test_short_rows_are_handed_over_without_a_byte_limit(spark):
    before = spark.conf.get(session.BATCH_BYTES)
    limits = spark.range(1).select(F.lit(1).alias("n")).mapInArrow(lambda batches: batches, "n int")
    seen = []

    class Watched:
        """A table that notes the limit at the time it is planned."""
        sparkSession = spark

        def select(self, *names):
            seen.append(spark.conf.get(session.BATCH_BYTES))
            return limits.select(*names)

    assert session.cut_lineage(Watched(), dealt=True).count() == 1
    assert seen == [str(2**31 - 1)] and spark.conf.get(session.BATCH_BYTES) == before


def test_cells_are_unpacked_without_python(spark):
    """Rows of whole cells can be long, so they must not go to Python in batches limited by rows only."""
    packed = spark.createDataFrame([("PT1", "a", [3, 1], [5, 6]), ("PT1", "a", [1, 2], [6, 7]), ("PT1", "b", [2], [1])], packed_counts.PACKED)
    numbers = spark.createDataFrame([(n, f"G{n}") for n in range(4)], "gene_no int, gene string")
    cells = spark.createDataFrame([("PT1", "a"), ("PT1", "b")], "subject string, cell_id string")
    found = packed_counts.join_cells(packed, cells, ["subject", "cell_id"], numbers)
    assert sorted(map(tuple, found.select("cell_id", "gene", "value").collect())) == [("a", "G1", 6), ("a", "G2", 7), ("a", "G3", 5), ("b", "G2", 1)]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_tables_of_usable_genes_read_the_counts_once(spark, sf001, monkeypatch):
    packed = []
    monkeypatch.setattr(cohort, "pack_counts", lambda *args: packed.append(args) or packed_counts.pack_counts(*args))
    c = Cohort(spark, sf001)
    assert derived.bulk(c).count() and derived.gene_sums(c).count()
    reads = len(packed)
    assert cohort.placed_entries(derived.usable_counts(c), derived.tcells(c)).count()
    assert (reads, len(packed)) == (1, 1)


def test_sums_by_type_are_exact_beyond_64_bits(spark):
    large = 5_000_000_000
    rows = spark.createDataFrame([("PT1", "a", [1, 2], [large, 3], "T"), ("PT1", "b", [1], [1], "T"), ("PT1", "c", [2], [4], "U")],
                                 packed_counts.PACKED + ", cell_type string")
    numbers = spark.createDataFrame([(1, "G1"), (2, "G2")], "gene_no int, gene string")
    found = packed_counts.type_sums(packed_counts.PackedCounts(rows, numbers), squares=True)
    assert sorted((r.cell_type, r.gene, r.value, r.n_cells, int(r.squares)) for r in found.collect()) == [
        ("T", "G1", large + 1, 2, large**2 + 1), ("T", "G2", 3, 1, 9), ("U", "G2", 4, 1, 16)]
