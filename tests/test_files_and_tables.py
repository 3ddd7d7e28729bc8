import os

import pytest

from quire.session import run_dir
from quire.sinks.cells import create_cell_table, drop_cell_table, truncate_cell_table


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def folder(spark):
    root = _local(run_dir(spark, "files"))
    os.makedirs(f"{root}/sub", exist_ok=True)
    for name, data in [("a.txt", b"x\n"), ("b.txt", b"hello\nworld\n"), ("empty.txt", b""),
                       ("_SUCCESS", b""), (".hidden", b"secret-looking text made up for the test\n"),
                       ("sub/c.txt", b"deeper\n")]:
        with open(f"{root}/{name}", "wb") as fh:
            fh.write(data)
    return root


def test_truncate_and_drop_twice(spark):
    db = "quire_table_tests"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{run_dir(spark, 'db')}'")
    assert create_cell_table(spark, "cells_t", ["fn"], database=db) is True
    assert create_cell_table(spark, "cells_t", ["fn"], database=db) is False
    spark.sql(f"INSERT INTO {db}.cells_t VALUES ('r', 'fn', 'q', TIMESTAMP'2026-03-01 00:00:00', X'41')")
    assert tuple(truncate_cell_table(spark, f"{db}.cells_t").first()) == (f"{db}.cells_t", True, 0)
    assert spark.table(f"{db}.cells_t").columns == ["row_key", "family", "qualifier", "ts", "value"]
    assert tuple(drop_cell_table(spark, f"{db}.cells_t").first()) == (f"{db}.cells_t", True, False)
    assert tuple(drop_cell_table(spark, f"{db}.cells_t").first()) == (f"{db}.cells_t", False, False)
    assert tuple(truncate_cell_table(spark, f"{db}.cells_t").first()) == (f"{db}.cells_t", False, None)
