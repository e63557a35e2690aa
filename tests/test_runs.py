"""Whole runs: what a second run leaves of the first, and runs over uploaded files."""

import os
import shutil
from dataclasses import replace

import pytest

from catalign.plans.standardize import Inputs, Options, run_standardization, standardize, standardize_files
from catalign.sinks import writers
from catalign.sinks.workbooks import write_workbooks
from catalign.sources.delimited import read_csv_records
from catalign.sources.snapshots import read_latest, read_published
from catalign.sources.tables import read_table
from catalign.sources.workbooks import read_workbook_records

REFERENCE = ("occupation_sheet", "gazetteer_sheet", "text_vectors", "schooling_rules", "place_aliases")
COLUMNS = ["ID", "archivo", "ocupacion", "nivel_escolaridad", "municipio", "edad", "genero"]


@pytest.fixture(scope="module")
def given(spark, sf0001):
    records = read_table(spark, sf0001, "seeker_records").orderBy("archivo", "fila", "ID").limit(90)
    return Inputs(spark.createDataFrame(records.toPandas(), records.schema), *(read_table(spark, sf0001, n) for n in REFERENCE))


def rows(df, columns=None):
    return sorted(map(repr, df.select(*sorted(columns or df.columns)).collect()))


def test_runs_replace_each_other_as_a_whole(spark, given, tmp_path):
    base = str(tmp_path / "out")
    run_standardization(spark, given, base, Options(fuzzy=False), stamp="20250101_000000", name="primero", fmt="csv")
    first = read_latest(spark, base)
    half = replace(given, records=given.records.where("fila % 2 = 0"))
    n = half.records.count()
    assert 0 < n < 90
    for stamp in ("20250102_000000", "20250103_000000"):
        table = run_standardization(spark, half, base, Options(fuzzy=False), stamp=stamp)
        latest = read_latest(spark, base)
        assert latest.metrics.first().fecha_ejecucion == stamp and latest.metrics.first().registros_salida == n
        assert latest.audit.count() == latest.table.count() == n == table.count()
        published = read_published(spark, f"{base}/resultados_finales")
        assert published.columns == latest.table.columns and rows(published) == rows(writers.analysis_projection(table))
        if stamp < "20250103":  # who has the first run open can still read it
            assert first.table.count() == 90 and first.metrics.first().fecha_ejecucion == "20250101_000000"
    assert sorted(f for f in os.listdir(base) if f[0] not in "._") == ["resultados_finales", "version_a", "version_b"]
    assert not os.path.exists(f"{base}/version_a/primero") and not os.path.exists(f"{base}/version_b/primero")


def test_a_failed_run_leaves_the_last_one(spark, given, tmp_path):
    base = str(tmp_path / "out")
    run_standardization(spark, given, base, Options(fuzzy=False))
    broken = replace(given, vectors=given.vectors.drop("vector"))
    with pytest.raises(Exception, match="vector"):
        run_standardization(spark, broken, base, Options(fuzzy=False))
    assert read_latest(spark, base).table.count() == 90


def upload(spark, records, folder, parts):
    """Spread records over CSV files and workbooks; ``parts`` has a condition and an extension for each."""
    os.makedirs(folder)
    for i, (condition, extension) in enumerate(parts):
        part, made = records.where(condition).coalesce(1), f"{folder}-{i}"
        if extension.lower() == ".csv":
            writers.write_csv(part, made, "x")
            source = [f"{made}/x/{f}" for f in os.listdir(f"{made}/x") if f.endswith(".csv")]
        else:
            source = [f"{made}/{r.archivo}" for r in write_workbooks(part, made).collect()]
        for k, f in enumerate(source):
            shutil.copy(f, f"{folder}/{i}-{k}{extension}")


def test_files_standardize_alike_however_rows_are_spread(spark, given, tmp_path):
    records = given.records.select(*COLUMNS)
    upload(spark, records, str(tmp_path / "a"), [("true", ".CSV")])
    upload(spark, records, str(tmp_path / "b"), [("hash(ID) % 3 = 0", ".csv"), ("hash(ID) % 3 <> 0", ".xlsx")])
    one = standardize_files(spark, str(tmp_path / "a"), given, str(tmp_path / "out_a"), name="uno", fmt="csv")
    two = standardize_files(spark, str(tmp_path / "b"), given, str(tmp_path / "out_b"), name="dos", fmt="xlsx")
    assert one.count() == 90 and rows(one) == rows(two, one.columns)
    assert rows(one) == rows(standardize(replace(given, records=records)), one.columns)
    latest = {k: read_latest(spark, str(tmp_path / f"out_{k}")) for k in "ab"}
    folders = {k: os.path.dirname(v.table_path) for k, v in latest.items()}
    assert read_csv_records(spark, f"{folders['a']}/uno").count() == 90
    assert read_workbook_records(spark, f"{folders['b']}/dos").count() == 90
    metrics = latest["b"].metrics.first().asDict()
    stages = [metrics[f"t_{s}_seg"] for s in ("extract", "cuoc", "divipola", "educacion", "load")]
    assert min(stages) > 0 and sum(stages) <= metrics["t_total_seg"] + 0.1
    assert metrics["t_transform_seg"] == pytest.approx(sum(stages[1:4]), abs=0.02)


def test_unsupported_input_fails_before_anything_is_written(spark, given, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("ID,municipio\n1,CALI\n")
    with pytest.raises(ValueError, match="doc"):
        standardize_files(spark, str(tmp_path / "in"), given, str(tmp_path / "out"), fmt="doc")
    (tmp_path / "in" / "b.txt").write_text("x")
    with pytest.raises(ValueError, match="b.txt"):
        standardize_files(spark, str(tmp_path / "in"), given, str(tmp_path / "out"))
    assert os.listdir(tmp_path) == ["in"]
