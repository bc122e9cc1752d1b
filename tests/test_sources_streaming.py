"""Sources, sinks and streams: round trips, replays and restarts against SQL statements."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq

from pseudotrail.plans import jobs
from pseudotrail.sources.tables import Cohort
from pseudotrail.streaming import daily_loads as dl
from tests.compare import assert_same, duck


def _split_copy(src: str, dest: str, parts: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def test_daily_loads(spark, odd):
    assert assert_same(jobs.daily_cell_loads(spark, odd), duck(odd, dl.DAILY_CELL_LOADS_SQL)) > 0


def test_streams_read_tables_in_part_files(spark, sf001, tmp_path):
    for name in ("cells", "umi_counts"):
        (tmp_path / f"{name}.parquet").mkdir()
        _split_copy(f"{sf001}/{name}.parquet", str(tmp_path / f"{name}.parquet"), 2)
    cells = Cohort(spark, sf001).table("cells")
    cells.write.parquet(str(tmp_path / "other"))
    assert jobs.daily_cell_loads(spark, str(tmp_path)).agg({"n_cells": "sum"}).first()[0] == cells.distinct().count()
    assert_same(jobs.streaming_pseudobulk(spark, str(tmp_path)), jobs.streaming_pseudobulk(spark, sf001).toPandas())
