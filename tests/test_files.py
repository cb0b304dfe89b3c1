import json
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from cupel import MissingDataError
from cupel.config import Source
from cupel.sources import files
from cupel.sources.files import read_records, read_source, write_csv, write_json_arrays
from tests.support import make_df, sort_rows, collect_sorted

COLUMNS = "id long, one string, other string"


def make_edge_case_rows():
    # Build synthetic strings from fragments that commonly break text formats.
    fragments = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\t",
        "#",
        "é",
        "\ufeff",
        "\0",
        "'",
        "😀",
        "null",
    ]
    rng = Random(1)

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(5)))
        )

    return [(row_id, generate_text(), generate_text()) for row_id in range(3000)]


def test_csv_round_trip_preserves_text_but_reads_empty_strings_as_null(spark, tmp_path):
    rows = make_edge_case_rows()
    path = str(tmp_path / "out")
    write_csv(make_df(spark, COLUMNS, rows), path)
    expected = [
        (row_id, first_text or None, second_text or None)
        for row_id, first_text, second_text in rows
    ]
    assert (
        collect_sorted(read_source(spark, Source(path, "csv", COLUMNS, multiline=True)))
        == expected
    )


def test_single_line_csv_round_trip_has_no_corrupt_records(spark, tmp_path):
    rows = [
        row
        for row in make_edge_case_rows()
        if not set("\r\n") & set(f"{row[1]}{row[2]}")
    ]
    path = str(tmp_path / "out")
    write_csv(make_df(spark, COLUMNS, rows), path)
    expected = [
        (row_id, first_text or None, second_text or None, None)
        for row_id, first_text, second_text in rows
    ]
    assert (
        collect_sorted(
            read_records(spark, Source(path, "csv", COLUMNS)),
            "id",
            "one",
            "other",
            "raw_line",
        )
        == expected
    )


def test_json_arrays_preserve_text_and_respect_row_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_JSON_ARRAY", 100)
    rows = make_edge_case_rows()
    output_dir = tmp_path / "out"
    write_json_arrays(make_df(spark, COLUMNS, rows), str(output_dir))
    assert (
        collect_sorted(read_source(spark, Source(str(output_dir), "json", COLUMNS)))
        == rows
    )
    assert (
        max(len(json.loads(file.read_text())) for file in output_dir.glob("part-*"))
        == 100
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"id": 7, "price": 12345678.90}\n{"id": 8}\n',
        '\n[\n {"id": 7, "price": 12345678.90},\n {"id": 8}\n]',
        '[{"id": 7, "price": 12345678.90}, {"id": 8}]',
    ],
)
def test_detects_json_layout_and_preserves_numbers_as_strings(spark, tmp_path, text):
    (tmp_path / "in.json").write_text(text)
    assert collect_sorted(
        read_source(spark, Source(str(tmp_path / "in.json"), "json"))
    ) == [("7", "12345678.90"), ("8", None)]


@pytest.mark.parametrize(
    ("infer", "expected"), [(False, [("007", "1.50")]), (True, [(7, 1.5)])]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_values_are_strings_unless_schema_is_inferred(
    spark, tmp_path, infer, expected, line_end
):
    (tmp_path / "in.csv").write_bytes(f"id;price{line_end}007;1.50{line_end}".encode())
    source = Source(
        str(tmp_path / "*.csv"), "csv", infer_schema=infer, options={"sep": ";"}
    )
    assert collect_sorted(read_source(spark, source)) == sort_rows(expected)


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,price\n1,5\n")
    (tmp_path / "b.csv").write_text("price,id\n6,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_source(spark, Source(str(tmp_path), "csv")).collect()


@pytest.mark.parametrize("name", ["absent.csv", "*.csv", "absent/*.csv"])
def test_missing_source_raises_missing_data_error(spark, tmp_path, name):
    with pytest.raises(MissingDataError, match="Source path not found"):
        read_source(spark, Source(str(tmp_path / name), "csv"))
