"""Parsing and routing of the equi-join input lines."""

from __future__ import annotations

import pytest

from conftest import assert_same, data, rows_of
from joinwright.plans import inputs as I
from joinwright.sources.versioned import VersionedTable

CASES = [
    ("csv_file_routing", I.CSV_FILE_ROUTING_SQL),
    ("input_csv_validation", I.INPUT_CSV_VALIDATION_SQL),
    ("student_csv_scan", I.STUDENT_CSV_SCAN_SQL),
    ("score_csv_scan", I.SCORE_CSV_SCAN_SQL),
    ("input_reconciliation", I.INPUT_RECONCILIATION_SQL),
    ("csv_recovery", I.CSV_RECOVERY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(I, name)(spark, data(folder)), sql, data(folder), ["csv_lines"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("name", ["student", "score"])
def test_scans_set_malformed_lines_aside(spark, scratch, name):
    getattr(I, f"{name}_csv_scan")(spark, data("sf0.001"), f"{scratch}/aside")
    aside = {tuple(r) for r in spark.read.parquet(f"{scratch}/aside").collect()}
    bad = I.input_csv_validation(spark, data("sf0.001"))
    assert aside == {tuple(r) for r in bad.collect() if r["file_name"] == f"{name}.csv"} and aside


def test_recovery_keeps_repaired_and_malformed_lines(spark, scratch):
    folder = data("sf0.01")
    gained = I.csv_recovery(spark, folder, f"{scratch}/job")
    assert gained.count() > 0
    assert_same(gained, I.CSV_RECOVERY_SQL, folder, ["csv_lines"])
    assert rows_of(I.csv_recovery(spark, folder, f"{scratch}/job")) == rows_of(gained)
    tables = [VersionedTable(spark, f"{scratch}/job/{name}") for name in ("repaired", "quarantine")]
    assert [t.versions() for t in tables] == [[1], [1]]
    assert sum(t.read().count() for t in tables) == I.input_csv_validation(spark, folder).count()
