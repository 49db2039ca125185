"""Landed text parsing, quality rules and column profiles."""

from __future__ import annotations

import pytest
from wearline.sources import text


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_every_non_blank_line_lands_once(spark):
    good = "1 2 " + " ".join(["0.5"] * 3) + " " + " ".join(["1e-3"] * 21)
    rows = [
        ("landing/d/train_b1.txt", 1, good + "  \r"),
        ("landing/d/train_b1.txt", 2, "\t" + good),
        ("landing/d/train_b1.txt", 3, "   "),
        ("landing/d/train_b1.txt", 4, good.replace("0.5", "NaN", 1)),
        ("landing/d/train_b1.txt", 5, "1 2 3"),
        ("landing/d/test_b1.txt", 1, good.replace("1 2", "-1 2", 1)),
        ("landing/d/test_b1.txt", 2, good.replace("1 2", "1 0", 1)),
        ("landing/d/RUL_b1.txt", 1, "17\r"),
    ]
    typed, quarantine = text.parse_telemetry_lines(_lines(spark, rows))
    assert sorted((r.source_file, r.line_no) for r in typed.collect()) == [("landing/d/train_b1.txt", 1), ("landing/d/train_b1.txt", 2)]
    assert sorted(r.line_no for r in quarantine.collect()) == [1, 2, 4, 5]
    first = typed.filter("line_no = 1").first()
    assert first.unit == 1 and first.cycle == 2 and first.sensor_21 == 0.001
    rul = text.parse_rul_lines(_lines(spark, rows)).collect()
    assert [(r.test_file, r.unit, r.rul) for r in rul] == [("landing/d/test_b1.txt", 1, 17)]


def test_read_text_lines_numbers_lines(spark, tmp_path):
    path = tmp_path / "train_b9.txt"
    path.write_text("a\n\nb\n")
    rows = text.read_text_lines(spark, str(path)).collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a"), (2, ""), (3, "b")]
