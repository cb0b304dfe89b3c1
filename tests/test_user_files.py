"""Test common source file edge cases from Bronze to Silver, using synthetic data."""

import csv
import io
import json
from datetime import date, datetime
from random import Random

import pytest

from cupel import ConfigError, run
from cupel.config import Source
from cupel.plans.silver import read_outcomes
from cupel.sources.files import read_source
from tests.support import dataset, make_df, collect_sorted, settings


@pytest.fixture
def refine(lake, tmp_path):
    """Provide a function that ingests each text as a Bronze batch, then builds and returns Silver."""

    def ingest_batches(file_format, *texts, **overrides):
        source = {"path": str(tmp_path / "in"), "format": file_format}
        config = dataset(
            source=source,
            primary_key=["id"],
            incremental={"enabled": True},
            **overrides,
        )
        for text in texts:
            (tmp_path / "in").write_text(text)
            run(lake, "bronze", mode="user", config=[config])
        run(lake, "silver", mode="user", config=[config])
        return lake.table("silver", "things").read()

    return ingest_batches


def test_blank_duplicate_and_reserved_headers_preserve_values(refine):
    silver_df = refine(
        "csv", ",id,note,note,source_file,failed_rule\n0,a,x,y,mine,none\n"
    )
    columns = [
        "_c0",
        "id",
        "note2",
        "note3",
        "original_source_file",
        "original_failed_rule",
    ]
    assert collect_sorted(silver_df, *columns) == [("0", "a", "x", "y", "mine", "none")]


def test_handles_empty_batches_and_column_name_case_changes(refine):
    silver_df = refine("csv", "id,Note\na,x\n", "", "id,note\nb,y\n")
    assert collect_sorted(silver_df, "id", "Note") == [("a", "x"), ("b", "y")]


def test_handles_nested_schema_evolution(refine):
    silver_df = refine(
        "json",
        '{"id": "a", "device": {"kind": "till"}, "lines": [{"sku": "p"}], "extra": {"x": 1}}\n{"id": "b"}',
        '{"id": "c", "device": {"tags": ["new"]}, "lines": [{"sku": "q", "units": 2}], "extra": "plain"}',
    )
    assert collect_sorted(silver_df, "id", "device", "lines", "extra") == [
        (
            "a",
            {"kind": "till", "tags": None},
            [{"sku": "p", "units": None}],
            '{"x":"1"}',
        ),
        ("b", None, None, None),
        ("c", {"kind": None, "tags": ["new"]}, [{"sku": "q", "units": "2"}], "plain"),
    ]


@pytest.mark.parametrize(
    ("texts", "fields", "message"),
    [
        (['{"id": "a"}', '{"other": "b"}'], {}, "lacks configured columns: id"),
        (['[{"id": "a"},'], {}, "in is not a well-formed JSON array"),
        (["nonsense"], {}, "is well-formed JSON"),
        (
            ['{"id": "a", "device": {"kind": "till"}}'],
            {"type_casts": {"device": "int"}},
            "impossible cast",
        ),
    ],
)
def test_rejects_files_incompatible_with_config(refine, texts, fields, message):
    with pytest.raises(ConfigError, match=message):
        refine("json", *texts, **fields)


@pytest.fixture
def load(lake, tmp_path):
    """Provide a function that adds files to one source directory, loads it to Silver and returns the config."""

    def ingest_files(file_format, texts, source=None, **overrides):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, text in texts.items():
            (tmp_path / "in" / name).write_text(text)
        config = dataset(
            source={
                "path": str(tmp_path / "in"),
                "format": file_format,
                **(source or {}),
            },
            **overrides,
        )
        run(lake, mode="user", config=[config], run_id=max(texts, default="none"))
        return config

    return ingest_files


def json_texts(array_size, line_count):
    array_json = json.dumps([{"id": f"a{i}"} for i in range(array_size)], indent=2)
    return {
        "my array.json": array_json,
        "lines [1].json": "".join(
            f'{{"id": "l{i}", "x": 1}}\n' for i in range(line_count)
        ),
    }


@pytest.mark.parametrize("sizes", [(200, 100), (10, 290)])
def test_json_arrays_and_json_lines_load_together_regardless_of_size(lake, load, sizes):
    load("json", json_texts(*sizes), primary_key=["id"])
    assert collect_sorted(
        read_outcomes(lake, "things").groupBy("zone", "x").count()
    ) == [
        ("silver", None, sizes[0]),
        ("silver", "1", sizes[1]),
    ]


@pytest.mark.parametrize(("multiline", "named"), [(True, "lines"), (False, "array")])
def test_rejects_file_not_matching_configured_json_layout(load, multiline, named):
    with pytest.raises(
        ConfigError, match=f"{named}.* does not have the configured JSON layout"
    ):
        load("json", json_texts(2, 2), {"multiline": multiline})


@pytest.mark.parametrize(
    "broken",
    ['[{"id": "a0"}, {"id', '[{"id": "a0"}]\n[{"id": "a1"}]', '[{"id": "a0"}, 7]'],
)
def test_malformed_json_array_fails_load_and_leaves_tables_unchanged(
    lake, load, broken
):
    load("json", json_texts(100, 0), {"schema": "id string"})
    with pytest.raises(ConfigError, match="z.json is not a well-formed JSON array"):
        load("json", {"z.json": broken}, {"schema": "id string"})
    assert [attempt.status for attempt in lake.runs.attempts("z.json")] == ["FAILED"]
    assert [
        lake.table(zone, "things").read().count() for zone in ("bronze", "silver")
    ] == [100, 100]


def test_malformed_csv_lines_are_quarantined_verbatim_without_losing_valid_rows(
    spark, lake, load
):
    malformed_lines = {
        10: '10,"open,5',
        20: "21,Smith, John,5",
        30: "30,short  ",
        40: '40,name,"open',
    }
    lines = [malformed_lines.get(i, f'{i},"a ""b"", c",5" disk') for i in range(1000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        config = load(
            "csv", {"big.csv": "\n".join(["id,name,note", *lines])}, primary_key=["id"]
        )
        assert read_source(spark, config.source).rdd.getNumPartitions() > 4
    silver_df = lake.table("silver", "things").read()
    assert collect_sorted(silver_df.groupBy("name", "note").count()) == [
        ('a "b", c', '5" disk', 996)
    ]
    quarantined_rows = collect_sorted(
        lake.table("quarantine", "things").read(), "raw_line", "failed_rule"
    )
    assert quarantined_rows == [
        (line, "malformed_record") for line in malformed_lines.values()
    ]


@pytest.mark.parametrize(
    "rest", ["3,plain\n4,plain", '3,"quoted"\n4,plain', '3,""\n4,"two\nlines"']
)
def test_unclosed_quote_fails_multiline_load_and_leaves_table_unchanged(
    lake, load, rest
):
    load("csv", {"a.csv": 'id,note\n0,"two\nlines"\n1,5" disk\n'}, {"multiline": True})
    with pytest.raises(ConfigError, match="stray quote .*z.csv"):
        load("csv", {"z.csv": f'id,note\n2,"open\n{rest}\n'}, {"multiline": True})
    assert collect_sorted(lake.table("bronze", "things").read(), "id", "note") == [
        ("0", "two\nlines"),
        ("1", '5" disk'),
    ]


def test_valid_quoting_is_accepted_across_file_split_boundaries(spark, tmp_path):
    rng, buffer = Random(5), io.StringIO()
    rows = [
        (str(i), *("".join(rng.choices('a,"\n', k=rng.randint(1, 6))) for _ in "ab"))
        for i in range(2000)
    ]
    csv.writer(buffer, lineterminator="\n").writerows([("id", "a", "b"), *rows])
    (tmp_path / "in.csv").write_text(buffer.getvalue())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_source(spark, Source(str(tmp_path / "in.csv"), "csv", multiline=True))
    assert set(collect_sorted(df)) == set(rows)


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        (
            {"a.json": '{"id": "a"}\n{"id": "b"}{"id": "c"}\n'},
            "a.json has several JSON records on one line",
        ),
        (
            {"a.json": '{"id": "a"}, {"id": "b"}\n'},
            "a.json has several JSON records on one line",
        ),
        ({"a.json": '{"id": "a"}\n{"ID": "b"}\n'}, "both ID and id"),
        (
            {"a.json": '{"l": [{"sku": 1}]}', "b.json": '[{"l": [{"SKU": 2}]}]'},
            "both l.SKU and l.sku",
        ),
    ],
)
def test_rejects_json_when_spark_would_silently_drop_data(load, texts, message):
    with pytest.raises(ConfigError, match=message):
        load("json", texts)


def test_adjacent_objects_within_record_or_array_are_not_flagged_as_concatenated_json(
    lake, load
):
    lines = [
        '{"id": "a", "l": [{"n": 1}, {"n": 2}]}',
        '{"id": "} {"},',
        '{"id": "cut", "l": [{"n": 1}, {',
    ]
    load(
        "json",
        {
            "lines.json": "\n".join(lines),
            "array.json": '[\n{"id": "b"}, {"id": "c"}\n]',
        },
    )
    assert set(collect_sorted(lake.table("silver", "things").read(), "id")) == {
        ("a",),
        ("b",),
        ("c",),
        ("} {",),
    }
    assert collect_sorted(lake.table("quarantine", "things").read(), "raw_line") == [
        (lines[2],)
    ]


@pytest.mark.parametrize("padded", ["01.csv", "02.csv"])
@pytest.mark.parametrize("split_bytes", ["512", "128MB"])
def test_deduplication_is_independent_of_file_and_split_sizes(
    spark, lake, load, padded, split_bytes
):
    texts = {"01.csv": "id,note\nk,first\n", "02.csv": "id,note\nk,second\n"}
    texts[padded] += "".join(f"{i},filler\nj,{i}\n" for i in range(300))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        load("csv", texts, primary_key=["id"])
    deduplicated_df = lake.table("silver", "things").read().filter("id IN ('j', 'k')")
    assert collect_sorted(deduplicated_df, "id", "note") == [("j", "0"), ("k", "first")]


def test_parquet_schemas_are_merged_across_files(spark, lake, load, tmp_path):
    make_df(spark, "id int, early string", [(1, "x")]).write.parquet(f"{tmp_path}/in")
    make_df(spark, "id int, late string", [(2, "y")]).write.parquet(
        f"{tmp_path}/in", "append"
    )
    load("parquet", {})
    assert collect_sorted(
        lake.table("silver", "things").read(), "id", "early", "late"
    ) == [(1, "x", None), (2, None, "y")]


@pytest.mark.parametrize(
    ("fields", "expected"),
    [
        (
            {},
            [
                datetime(2024, 1, 5, 10, 30),
                datetime(2024, 3, 10, 2, 3, 7),
                datetime(2024, 1, 5, 9),
                None,
                None,
            ],
        ),
        ({"strict_casts": True}, [None, None, datetime(2024, 1, 5, 9), None, None]),
        (
            {"time_formats": {"at": "dd.MM.yyyy HH:mm"}},
            [None, None, None, datetime(2024, 1, 5, 10, 30), None],
        ),
    ],
)
def test_timestamps_parse_as_utc_with_default_strict_or_custom_format(
    refine, fields, expected
):
    timestamps = [
        "2024-01-05 10:30",
        "2024-3-10 2:3:7",
        "2024-01-05T10:00:00+01:00",
        "05.01.2024 10:30",
        "12:30:00",
    ]
    lines = "".join(f"{i},{text},{text}\n" for i, text in enumerate(timestamps))
    silver_df = refine(
        "csv",
        "id,at,day\n" + lines,
        type_casts={"at": "timestamp", "day": "date"},
        **fields,
    )
    assert [
        timestamp for _, timestamp in collect_sorted(silver_df, "id", "at")
    ] == expected
    assert collect_sorted(silver_df, "id", "day")[1] == ("1", date(2024, 3, 10))
