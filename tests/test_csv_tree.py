"""CSV exports are found by name and read by their own headers. All files are made up for the tests."""

from __future__ import annotations

import pytest

from sensorframe.sources import csv_tree


def lay(root, files):
    for path, content in files.items():
        place = root / path
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_bytes(content.encode())


FILES = {
    # The second candidate exists twice, below the third; another CSV comes earlier in the alphabet.
    "1/b/Occupancy_Estimation.CSV": " Light ,date,Note\t,Temperature\r\n5.5,2025-01-01 00:00:00,\"a, \"\"b\"\"\r\nc\",20\r\n,,x,\r\n,,x,\r\n",
    "1/c/occupancy_estimation.csv": "date\nlater path\n",
    "1/a/occupancy.csv": "date\nthird name\n",
    "1/a/0.csv": "date\nother name\n",
    # No known name: the first path in code-point order, where capitals come first.
    "2/deep/er/x.csv": "date\nx\n",
    "2/Zone [1] {a}/y z.csv": "﻿date, Occupancy,Temperature,Temperature\n\" y \",1,warm,7\n\"\",1.0,-1e1,7\ndate,Occupancy,3,7\n",
    "3/readme.txt": "no CSV here",
    "4/occupancy.csv": "date,Temperature\n",
    "5/occupancy.csv": "",
}


def test_exports_are_found_and_read(spark, tmp_path):
    lay(tmp_path, FILES)
    with pytest.warns(UserWarning, match="in 1 folders.*: 2$"):
        got = csv_tree.read_exports(spark, str(tmp_path), csv_tree.SENSOR_FILES, csv_tree.SENSOR_COLUMNS)
    assert got.columns == ["folder", "path", *csv_tree.SENSOR_COLUMNS]
    rows = sorted((r.folder, r.path, r.date, r.Temperature, r.Light, r.Occupancy) for r in got.collect() if r.date)
    first, other = "b/Occupancy_Estimation.CSV", "Zone [1] {a}/y z.csv"
    assert rows == [("1", first, "2025-01-01 00:00:00", 20.0, 5.5, None), ("2", other, " y ", None, None, 1), ("2", other, "date", 3.0, None, None)]
    empty = sorted((r.folder, r.Temperature, r.Occupancy) for r in got.collect() if r.date is None)
    assert empty == [("1", None, None), ("1", None, None), ("2", -10.0, 1)]


def test_a_root_without_csv_files_has_no_rows(spark, tmp_path):
    lay(tmp_path, {"3/readme.txt": "no CSV here"})
    assert csv_tree.read_exports(spark, str(tmp_path), csv_tree.SURVEY_FILES, csv_tree.SURVEY_COLUMNS).count() == 0
