"""Arrays in any layout, against Python's JSON parser. All documents are made up for the test."""

from __future__ import annotations

import json

import pytest

from ledgerline.sources import json_arrays
from ledgerline.sources.json_arrays import read_json_arrays

TRICKY = [{"a": "x}y"}, {}, {"b": {"c": [{"d": "]}{["}, {}]}}, {"e": 'say "hi" \\'}, {"f": "\\\" }, {"}, {"g": [[], {}, "}"]},
          {"}": "{"}, {"h": "é\n漢 \\\\\" , ["}]


@pytest.fixture
def small_blocks(spark):
    """Files are split into blocks of a few hundred bytes."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def store(root, name: str, text: str) -> None:
    (root / f"source_file={name}").mkdir(parents=True)
    (root / f"source_file={name}" / "part.json").write_text(text, encoding="utf-8")


def test_any_layout_gives_the_same_elements(spark, tmp_path, small_blocks):
    docs = [doc | {"n": i} if i % 3 else doc for i in range(40) for doc in TRICKY]
    store(tmp_path, "compact", json.dumps(docs, separators=(",", ":")))
    store(tmp_path, "indented", json.dumps(docs, indent=4, ensure_ascii=False) + "\n")
    store(tmp_path, "lines", "[\n" + ",\r\n".join(map(json.dumps, docs)) + "\n]")
    store(tmp_path, "empty", " [ ]\n")
    store(tmp_path, "single", "[{}]")
    found = read_json_arrays(spark, str(tmp_path))
    rows = sorted(found.select("source_file", "position", "element").collect())
    for name in ("compact", "indented", "lines"):
        own = [r for r in rows if r["source_file"] == name]
        assert [r["position"] for r in own] == list(range(len(docs)))
        assert [json.loads(r["element"]) for r in own] == docs
    assert [r[:] for r in rows if r["source_file"] in ("empty", "single")] == [("single", 0, "{}")]


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path, small_blocks):
    store(tmp_path, "compact", json.dumps([{"n": i} for i in range(1000)]))
    lines = spark.read.option("lineSep", "}").text(str(tmp_path))
    assert lines.rdd.getNumPartitions() > 30
    assert read_json_arrays(spark, str(tmp_path)).count() == 1000


@pytest.mark.parametrize("text", ["{}", '[{"a":1}', '[{"a":1}] {}', '[{"a":1}][]', '[{"a":"x}]', "[{}]]", "[{}}]"])
def test_files_that_are_no_array_stop_the_load(spark, tmp_path, text):
    store(tmp_path, "good", "[{}]")
    store(tmp_path, "bad", text)
    with pytest.raises(ValueError, match="not one whole JSON array"):
        read_json_arrays(spark, str(tmp_path))


@pytest.mark.parametrize("text", ['[1, {"a":1}]', '[{"a":1} {"b":1}]'])
def test_other_elements_stop_the_load(spark, tmp_path, text):
    store(tmp_path, "bad", text)
    with pytest.raises(Exception, match="isn't an object"):
        read_json_arrays(spark, str(tmp_path)).collect()


def test_a_large_block_is_sorted_in_short_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "RUN_BITS", 3)
    docs = TRICKY * 30
    store(tmp_path, "compact", json.dumps(docs))
    pieces = json_arrays._pieces(json_arrays._lines(spark, str(tmp_path)))
    assert max(r["count"] for r in pieces.groupBy(*json_arrays.RUN).count().collect()) == 8
    found = read_json_arrays(spark, str(tmp_path)).orderBy("position").collect()
    assert [json.loads(r.element) for r in found] == docs
