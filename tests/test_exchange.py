"""Sheets and wide files come back as they were written. All values are made up for these tests."""

from __future__ import annotations

import pytest
from pseudotrail.sources.sheets import read_sheet, write_sheet

ODD = [None, "", " edge ", "a,b\tc", 'say "no"', '"', "line\nbreak", "old\r\nbreak\r", "back\\slash\\n", "é ü", "subject", "0", ",", "\\"]


def test_sheets_keep_odd_texts(spark, tmp_path):
    rows = [(k, text, other) for k, (text, other) in enumerate(zip(ODD, reversed(ODD)))]
    table = spark.createDataFrame(rows, "id long, text string, other string")
    write_sheet(table, str(tmp_path / "sheet"))
    assert sorted(map(tuple, read_sheet(spark, str(tmp_path / "sheet"), table.schema).collect())) == rows
