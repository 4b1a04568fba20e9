"""File sources: CSV modules bound by header name, zipped archives, largest CSV."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sondeo.sources import archives, census_files, csv_modules

SCHEMA = StructType([StructField("a", StringType()), StructField("b", StringType()),
                     StructField("c", StringType()), StructField("anio", IntegerType())])


def _write(path: str, text: str, bom: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write((b"\xef\xbb\xbf" if bom else b"") + text.encode())


def test_headers_bind_by_name_and_missing_file_is_skipped(spark):
    folder = tempfile.mkdtemp(prefix="csvmod-")
    _write(f"{folder}/mod_2018.csv", " A ,B\n1,x\n2,y\n", bom=True)
    _write(f"{folder}/mod_2024.csv", "b,a,EXTRA\nz,3,q\n")
    with pytest.warns(UserWarning):
        df = csv_modules.scan_module(spark, folder, "mod", (2018, 2020, 2024), SCHEMA)
    rows = sorted((r.a, r.b, r.c, r.anio) for r in df.collect())
    assert rows == [("1", "x", None, 2018), ("2", "y", None, 2018), ("3", "z", None, 2024)]


def test_stack_waves_fills_missing_columns(spark):
    p1 = spark.createDataFrame([("1", "x", 2018)], "a string, b string, anio int")
    p2 = spark.createDataFrame([(2024, "q", "2")], "anio int, c string, a string")
    out = sorted(tuple(r) for r in csv_modules.stack_waves([p1, p2], SCHEMA).collect())
    assert out == [("1", "x", None, 2018), ("2", None, "q", 2024)]


def _zip(path: str, members: list[tuple[str, str]]) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


@pytest.mark.parametrize("most_bytes", [archives.MOST_BYTES_IN_MEMORY, 300, 0])
def test_zip_archives_take_last_csv_member(spark, most_bytes):
    folder = tempfile.mkdtemp(prefix="zips of é ")
    # Archive contents are made up for the test.
    _zip(f"{folder}/mod_2018_0.zip", [("notes.txt", "x"), ("codes.csv", "k,v\n1,2\n"),
                                      ("MOD.CSV", "a,b\n1, x\n,y\n")])
    _zip(f"{folder}/mod_2024_1.zip", [("data.csv", "B,A\nz,3\n"), ("doc.pdf", "%PDF")])
    _zip(f"{folder}/empty_2024.zip", [("readme.txt", "nothing")])
    df = archives.read_zip_modules(spark, folder, ["a", "b", "c"], most_bytes)
    rows = sorted((r.a or "", r.b, r.c, r.anio) for r in df.collect())
    assert rows == [("", "y", None, 2018), ("1", " x", None, 2018), ("3", "z", None, 2024)]


def test_largest_csv_any_case_and_depth(spark):
    folder = tempfile.mkdtemp(prefix="census-")
    _write(f"{folder}/deep/er/data.CSV", "ID_VIV,Ent\n1,09\n2,15\n3,01\n")
    _write(f"{folder}/dict.csv", "x\n1\n")
    _write(f"{folder}/other.txt", "not a csv " * 100)
    assert census_files.largest_csv(spark, folder).endswith("deep/er/data.CSV")
    schema = StructType([StructField("id_viv", StringType()), StructField("ent", StringType())])
    got = sorted(tuple(r) for r in census_files.read_largest_csv(spark, folder, schema).collect())
    assert got == [("1", "09"), ("2", "15"), ("3", "01")]


def test_no_csv_warns_and_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="nocsv-")
    _write(f"{folder}/readme.txt", "x")
    schema = StructType([StructField("id_viv", StringType())])
    with pytest.warns(UserWarning):
        df = census_files.read_largest_csv(spark, folder, schema)
    assert df.count() == 0
