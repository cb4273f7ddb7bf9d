"""Jobs that write tables: their returned rows agree with the queries they combine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from marketlens.plans import reports

from conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_data_quality_report_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        reports.data_quality_report(spark, str(tmp_path), str(tmp_path / "out"))


def test_load_raw_tables_keeps_every_row(spark, odd_dir, tmp_path):
    out = reports.load_raw_tables(spark, odd_dir, str(tmp_path / "typed"))
    rows = out.collect()
    assert len(rows) == 7
    assert all(r.rows_read == r.rows_written for r in rows)
    again = reports.load_raw_tables(spark, odd_dir, str(tmp_path / "typed"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
