"""Telemetry sources and CSV files on small files that the tests write."""

from __future__ import annotations

import json

import pytest

from wearline.sources.patients import PATIENT_SCHEMA, read_patient_csv
from wearline.sources.telemetry import STORED_COLUMNS, SourceConfig, read_telemetry


def test_both_sources_give_the_same_rows(spark, tmp_path):
    rows = [[1, 1, *(i / 7 for i in range(24))], [1, 1, *(i / 7 for i in range(24))], [-1, 0, None, 1e-300, *(None for _ in range(22))]]
    text = "\n".join(" ".join("NaN" if v is None else repr(v) for v in r) + "  " for r in rows)
    (tmp_path / "train.txt").write_text(f" \r\n{text}\r\n\n")
    documents = [json.dumps({"_id": str(i)} | {c: v for c, v in zip(STORED_COLUMNS, r) if v is not None or i}) for i, r in enumerate(rows)]
    (tmp_path / "docs.json").write_text("\n".join(documents))
    cfg = {"csv_path": str(tmp_path / "train.txt"), "documents_path": str(tmp_path / "docs.json")}
    loads = [read_telemetry(spark, SourceConfig(**cfg, active_source=s)) for s in ("csv", "documents")]
    assert loads[0].dtypes == loads[1].dtypes and loads[0].columns == list(STORED_COLUMNS)
    assert [sorted(map(str, load.collect())) for load in loads] == 2 * [sorted(str(load) for load in spark.createDataFrame(rows, loads[0].schema).collect())]
    assert read_telemetry(spark, SourceConfig(**cfg), unit=1).count() == 2
    with pytest.raises(ValueError, match="unknown telemetry source 'mongo'"):
        read_telemetry(spark, SourceConfig(active_source="mongo"))


def test_headers_decide_where_columns_stand(spark, tmp_path):
    names = PATIENT_SCHEMA.fieldNames()
    row = dict(zip(names, [7, *(x / 4 for x in range(12)), 1])) | {"platelets": ""}
    for i, order in enumerate((names, names[::-1], [*names[3:], "note", *names[:3]])):
        heads = ["DEATH_EVENT" if n == "death_event" else n for n in order]
        (tmp_path / f"{i}.csv").write_text("\n".join([",".join(heads), *2 * [",".join(str(row.get(n, "x")) for n in order)]]) + "\n")
    got = read_patient_csv(spark, str(tmp_path)).collect()
    want = tuple(None if row[n] == "" else row[n] for n in names)
    assert [tuple(r) for r in got] == 6 * [want]
    (tmp_path / "short.csv").write_text("patient_id,age\n1,2\n")
    with pytest.raises(ValueError, match="short.csv has no column anaemia"):
        read_patient_csv(spark, str(tmp_path))
