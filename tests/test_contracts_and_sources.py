"""Table contracts and loads of JSON program files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from ledgerline.contracts import WAREHOUSE, conform_schema, create_table
from ledgerline.plans.program_loading import append_program_files, read_program_archives
from tests.fixtures import PROGRAMS


def test_create_table_is_empty_and_typed(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="contract-"), "order")
    df = create_table(spark, WAREHOUSE["order"], folder)
    assert df.count() == 0
    assert dict(df.dtypes) == {"order_id": "bigint", "customer_id": "bigint", "order_date": "date",
                               "total_amount": "decimal(10,2)"}


def test_conform_schema_rounds_and_keeps_dates(spark):
    raw = spark.createDataFrame([(1, 2, dt.datetime(2024, 5, 1, 23, 59), 2.675)],
                                "order_id long, customer_id long, order_date timestamp_ntz, total_amount double")
    row = conform_schema(raw, WAREHOUSE["order"]).first()
    assert row.order_date == dt.date(2024, 5, 1) and str(row.total_amount) == "2.68"


def test_program_files_append_once_with_continuing_numbers(spark, tmp_path):
    """The programs are made up for the test."""
    files, table = tmp_path / "files", str(tmp_path / "programs")

    def arrive(name: str, *lines: str) -> None:
        folder = files / f"source_file={name}"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text("\n".join(lines), encoding="utf-8")

    arrive("b.json", '[{"id":"b0","season":"2001-02 and on","works":[1,2]},', '{"id":7,"concerts":{}}]')
    arrive("empty.json", "[]")
    assert [r.ID for r in append_program_files(spark, str(files), table).orderBy("program_no").collect()] == ["b0", "7"]
    arrive("a.json", "[", *(f'{{"id":"a{i}"}},' for i in range(50)), '{"id":"last]"}', "]")
    append_program_files(spark, str(files), table)
    rows = append_program_files(spark, str(files), table).orderBy("program_no").collect()
    assert [r.program_no for r in rows] == list(range(1, 54))
    assert [r.file_pos for r in rows] == [0, 1, *range(51)]
    assert [r.ID for r in rows] == ["b0", "7", *(f"a{i}" for i in range(50)), "last]"]
    assert (rows[0].Season, rows[0].works, rows[0].concerts, rows[1].concerts) == ("2001-02 ", 2, 0, 0)


def test_archives_in_any_layout_give_the_same_programs(spark, tmp_path):
    for name, layout in {"compact": {"separators": (",", ":")}, "indented": {"indent": 2}}.items():
        (tmp_path / f"source_file={name}").mkdir()
        (tmp_path / f"source_file={name}" / "part.json").write_text(json.dumps(PROGRAMS, **layout), encoding="utf-8")
    rows = read_program_archives(spark, str(tmp_path)).orderBy("source_file", "position").collect()
    assert [r[1:] for r in rows[:len(PROGRAMS)]] == [r[1:] for r in rows[len(PROGRAMS):]]
    for row, program in zip(rows, PROGRAMS):
        works = program.get("works", [])
        assert (row.id, row.season, row.concerts, row.works) == (program.get("id"), program.get("season"), len(program.get("concerts", [])), len(works))
        assert row.soloists == sum(len(work.get("soloists", [])) for work in works)
