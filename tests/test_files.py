"""Tests for file sources, file targets and transformation steps."""

import csv
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id, when

from loadbay import ConfigError, Job, LoadError
from loadbay.jobs.quality import quarantine_multiline_records
from loadbay.operators.lines import number_records, read_lines, scan_lines
from loadbay.operators.shaping import MAX_SINGLE_TASK_ROWS, keep_equal, keep_first
from loadbay.plans.run_log import RunLog
from loadbay.sources import files
from tests.comparing import to_multiset

EDGE_CASE_SCHEMA = (
    "a string, b string, x double, cost decimal(12,2), at timestamp_ntz, day date"
)
NESTED_SCHEMA = "id int, guest struct<name: string>, tags array<string>, photo binary"
NESTED_ROWS = [
    (1, None, None, None),
    (2, {"name": None}, [], b""),
    (3, {"name": 'a "b"\n'}, ["x", None, ""], bytes(range(256))),
]


def make_edge_case_rows():
    rng = random.Random(2)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "é",
        "🚕",
        "\0",
        "#",
        "NULL",
        "\\N",
    ]

    def make_random_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(4)))] * 5]
        )

    numbers = [None, 0.1 + 0.2, 1e300, float("nan"), float("inf"), float("-inf")]
    timestamps = [None, datetime(2021, 3, 14, 2, 30, 0, 1), datetime(1, 1, 1)]
    dates = [None, date(1582, 10, 10), date(9999, 12, 31)]
    return [(None,) * 6] + [
        (
            make_random_text(),
            make_random_text(),
            rng.choice(numbers),
            Decimal("-0.10"),
            *map(rng.choice, (timestamps, dates)),
        )
        for _ in range(1500)
    ]


def data_files(endpoint):
    return sorted(Path(endpoint["filePath"]).rglob("part-*"))


def make_text_file(box, tmp_path, text, file_type, **settings):
    path = tmp_path / f"delivery.{file_type}"
    path.write_text(text)
    return box.files("", file_type, filePath=str(path), **settings)


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize("file_type", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(box, given, file_type, single_file):
    rows = make_edge_case_rows()
    target = box.files("out", file_type, singleFile=single_file)
    assert to_multiset(box.copy(given(rows, EDGE_CASE_SCHEMA), target)) == to_multiset(
        rows
    )


@pytest.mark.parametrize("file_type", ["csv", "json", "orc"])
def test_nested_and_binary_values_round_trip(box, given, file_type):
    result_df = box.copy(given(NESTED_ROWS, NESTED_SCHEMA), box.files("out", file_type))
    assert to_multiset(result_df) == to_multiset(NESTED_ROWS)


def test_single_column_csv_preserves_null_and_blank_rows(box, given):
    rows = [(None,), ("",), (" ",), ("a",)]
    assert to_multiset(
        box.copy(given(rows, "a string"), box.files("out", "csv"))
    ) == to_multiset(rows)


def test_csv_export_defaults_to_single_standard_file(box, given):
    source = given([(n, 'a,"b"\nc') for n in range(9)], "id int, note string")
    single_file_target = box.files("one", "csv")
    multi_file_target = box.files("several", "csv", singleFile="false")
    assert (
        box.run(source, single_file_target).written
        == box.run(source, multi_file_target).written
        == 9
    )
    assert len(data_files(multi_file_target)) > 1
    (file,) = data_files(single_file_target)
    header, *records = csv.reader(file.open(newline=""))
    assert header == ["id", "note"]
    assert sorted(records) == [[str(n), 'a,"b"\nc'] for n in range(9)]


def test_existing_path_is_not_overwritten(box, given):
    source = given([(1,)], "id int")
    target = box.files("out")
    box.run(source, target)
    files_before = data_files(target)
    with pytest.raises(LoadError, match="already exists"):
        box.run(source, target)
    assert data_files(target) == files_before


@pytest.mark.parametrize(
    ("source_settings", "target_settings", "error"),
    [
        ({"filePath": "/no/such/path"}, {}, AnalysisException),
        ({}, {"fileType": "papyrus"}, ConfigError),
        ({}, {"fileType": "text"}, AnalysisException),
        ({}, {"steps": [{"step": "select", "columns": "id, size"}]}, ConfigError),
        (
            {},
            {"steps": [{"step": "filter", "column": "size", "equals": 1}]},
            ConfigError,
        ),
    ],
)
def test_invalid_job_writes_nothing(
    box, given, source_settings, target_settings, error
):
    target = box.files("out", **target_settings)
    with pytest.raises(error):
        box.run(given([(1, "a")], "id int, name string") | source_settings, target)
    assert not Path(target["filePath"]).exists()


def test_single_string_column_exports_as_plain_text(box, given):
    target = box.files("out", "text", singleFile=True)
    box.run(given([("a, b",)], "line string"), target)
    assert data_files(target)[0].read_text() == "a, b\n"


def test_zero_limit_writes_header_only(box, given):
    target = box.files("out", "csv", steps=[{"step": "limit", "rows": "0"}])
    assert box.run(given([(1, "a")], "id int, name string"), target).written == 0
    assert [file.read_text() for file in data_files(target)] == ["id,name\n"]


@pytest.mark.parametrize("count", [MAX_SINGLE_TASK_ROWS + 1, 30_000, 40_000, 2**40])
def test_large_limit_is_exact_and_stays_distributed(spark, as_if_large, count):
    amount = when(col("id") % 5 > 0, col("id") * 7919 % 1000)
    df = spark.range(40_000, numPartitions=4).select(
        col("id").alias("_id"), amount.alias("n")
    )
    expected = sorted(
        df.collect(), key=lambda row: (row.n is None, -(row.n or 0), row["_id"])
    )
    top_df = keep_first(df, count, ["n desc", "_id"])
    assert to_multiset(top_df) == to_multiset(expected[:count])
    assert len(top_df.inputFiles()) > 1
    unordered_rows = to_multiset(keep_first(df, count))
    assert unordered_rows.total() == min(
        count, 40_000
    ) and unordered_rows <= to_multiset(expected)
    assert keep_first(df.filter("n < 0"), count).collect() == []


def test_steps_accept_case_insensitive_dotted_and_wildcard_columns(box, given):
    rows = [(1, 0.5, "x"), (1, 0.5, "y"), (1, None, "x"), (1, 0.9, "x"), (2, 1.0, "x")]
    steps = [
        {"step": "filter", "column": "ID", "equals": 1},
        {"step": "select", "columns": ["Alcohol.Level", "id"]},
        {"step": "distinct", "columns": "*"},
        {"step": "limit", "rows": 2, "orderBy": ["alcohol.level"]},
    ]
    source = given(rows, "id int, `alcohol.level` double, note string")
    result_df = box.copy(source, box.files("out", "csv", steps=steps))
    assert result_df.columns == ["alcohol.level", "id"]
    assert to_multiset(result_df) == to_multiset([(0.5, 1), (0.9, 1)])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, box, given, capsys):
    steps = [
        {"step": "filter", "column": "kind", "equals": "cash"},
        {"step": "select", "columns": "id"},
    ]
    source = given([(1, "cash", "x")], "id int, kind string, note string")
    job = Job.from_file(spark, box.config(source, box.files("out", steps=steps)))
    df = job.source.read(spark)
    for step in job.steps:
        df = step.apply(df)
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(kind,cash)" in plan
        and "ReadSchema: struct<id:int,kind:string>" in plan
    )


def test_partition_directories_can_be_read_individually(spark, box, given):
    rows = [("007", 1), ("a/b=c", 2), (None, 3), ("007", 4)]
    target = box.files("out", partitionBy="code")
    assert to_multiset(
        box.copy(given(rows, "code string, id int"), target)
    ) == to_multiset(rows)
    assert to_multiset(
        spark.read.parquet(target["filePath"] + "/code=007")
    ) == to_multiset([(1,), (4,)])


def test_empty_partition_value_is_rejected_instead_of_nulled(box, given):
    with pytest.raises(Exception, match="cannot name a folder"):
        box.run(
            given([("", 1)], "code string, id int"),
            box.files("out", partitionBy="code"),
        )


def test_csv_types_are_inferred_from_all_records(box, tmp_path):
    text = 'zip,at,speed,note\n00470,10:30:00,50," a ""b"""\n  \n1,,n/a\n2,,,"",extra\n'
    result_df = box.copy(make_text_file(box, tmp_path, text, "csv"), box.files("out"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "int",
        "string",
        "string",
        "string",
    ]
    expected = [
        (470, "10:30:00", "50", ' a "b"'),
        (1, None, "n/a", None),
        (2, None, None, None),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_infers_types_only_for_selected_columns(box, tmp_path, monkeypatch):
    original_infer = files.with_inferred_types
    inferred_dfs = []
    monkeypatch.setattr(
        files,
        "with_inferred_types",
        lambda *args: inferred_dfs.append(original_infer(*args)) or inferred_dfs[-1],
    )
    source = make_text_file(box, tmp_path, "a,b.c,d\n1,2.5,true\n", "csv")
    result_df = box.copy(
        source, box.files("out", steps=[{"step": "select", "columns": ["D", "b.c"]}])
    )
    assert result_df.dtypes == [("d", "boolean"), ("b.c", "double")]
    assert dict(inferred_dfs[0].dtypes)["a"] == "string"


def test_csv_export_without_string_columns_is_splittable(box, given, session_settings):
    rows = [row[2:] for row in make_edge_case_rows() if row[2] == row[2]]
    source = given(rows, EDGE_CASE_SCHEMA.removeprefix("a string, b string, "))
    session_settings({"spark.sql.files.maxPartitionBytes": "16k"})
    result_df = box.copy(source, box.files("out", "csv"))
    assert to_multiset(result_df) == to_multiset(rows)
    assert (
        result_df.select(spark_partition_id()).distinct().count()
        > len(result_df.inputFiles())
        == 1
    )


@pytest.mark.parametrize("with_quarantine", [False, True])
def test_well_formed_csv_records_are_parsed_exactly(box, tmp_path, with_quarantine):
    rng = random.Random(9)

    def encode_field(value):
        must_quote = "," in value or value.startswith('"')
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else value
        )

    records = [
        ["".join(rng.choices('"",\\ \t#\'é\0', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(5000)
    ]
    text = "a,b,c\n" + "".join(
        ",".join(map(encode_field, record)) + "\n" for record in records
    )
    source = make_text_file(
        box, tmp_path, text, "csv", schema="a string, b string, c string"
    )
    if with_quarantine:
        source["quarantine"] = box.files("quarantine")
    expected = [[value or None for value in record] for record in records]
    assert to_multiset(box.copy(source, box.files("out"))) == to_multiset(expected)


def test_inference_handles_partitions_irregular_headers_and_crlf(box, tmp_path):
    (tmp_path / "year=2019").mkdir()
    (tmp_path / "year=2019" / "part.csv").write_bytes(b"a,a,,b.c\r\n1,x,true,2.5\r\n")
    result_df = box.copy(
        box.files("", "csv", filePath=str(tmp_path)), box.files("out", "csv")
    )
    assert result_df.first().asDict() == {
        "a0": 1,
        "a1": "x",
        "_c2": True,
        "b.c": 2.5,
        "year": 2019,
    }


@pytest.mark.parametrize(
    ("file_type", "settings"),
    [
        ("xml", {}),
        ("csv", {"partitionBy": "id"}),
        ("csv", {"options": {"compression": "gzip", "sep": ";"}}),
    ],
)
def test_additional_formats_and_options_round_trip(box, given, file_type, settings):
    rows = [(1, " a;<b> "), (2, None)]
    target = box.files("out", file_type, **settings)
    assert to_multiset(
        box.copy(given(rows, "id int, note string"), target)
    ) == to_multiset(rows)


def test_files_with_different_headers_load_as_one_table(box, tmp_path):
    (tmp_path / "old.csv").write_text("id,name\n1,a\n")
    (tmp_path / "new.csv").write_text("extra,NAME,id\nx,b,2\n")
    schema = "id int, name string"
    source = box.files("", "csv", filePath=str(tmp_path), schema=schema, byHeader=True)
    assert to_multiset(
        box.copy(source, box.files("out")).drop("file_name")
    ) == to_multiset([(1, "a"), (2, "b")])


def test_spark_dialect_uses_native_csv_reader(box, tmp_path):
    settings = {"dialect": "spark", "options": {"sep": ";"}}
    result_df = box.copy(
        make_text_file(box, tmp_path, "a;b\n1e3;x\n", "csv", **settings),
        box.files("out"),
    )
    assert to_multiset(result_df) == to_multiset([(1000.0, "x")])


def test_multiline_json_array_is_read_as_rows(box, tmp_path):
    text = '[\n  {"b": "x"},\n  {"a": 1}\n]'
    source = make_text_file(box, tmp_path, text, "json", options={"multiLine": True})
    assert to_multiset(box.copy(source, box.files("out"))) == to_multiset(
        [(None, "x"), (1, None)]
    )


def test_non_object_json_lines_are_counted(box, tmp_path):
    # The malformed lines are synthetic.
    text = '{"n": 1, "p": {"c": "x"}}\n\n{"n": "one"}\n{"n": 1\n503\n'
    settings = {"schema": "n int, code string", "jsonPaths": {"code": "p.c"}}
    target = box.files("out")
    report = box.run(make_text_file(box, tmp_path, text, "json", **settings), target)
    assert report.counts() == {"written": 2, "not_object": 2}
    assert to_multiset(box.read(target)) == to_multiset([(1, "x"), (None, None)])


@pytest.mark.parametrize("step", [{"step": "limit", "rows": 0}, {"step": "distinct"}])
def test_load_completes_when_metrics_stage_is_optimized_away(box, tmp_path, step):
    source = make_text_file(box, tmp_path, "503\n", "json", schema="n int")
    assert box.run(source, box.files("out", "csv", steps=[step])).written == 0


def test_malformed_records_are_quarantined_with_line_numbers(box, tmp_path):
    # The malformed lines are synthetic.
    text = "a,b\n1,2\n3\n\n4,5,6\nx,y\n,\n"
    quarantine = box.files("quarantine")
    target = box.files("out")
    source = make_text_file(
        box, tmp_path, text, "csv", schema="a int, b int", quarantine=quarantine
    )
    report = box.run(source, target)
    assert report.rejected == {
        "too_few_fields": 1,
        "too_many_fields": 1,
        "bad_value": 1,
    }
    assert to_multiset(box.read(target)) == to_multiset([(1, 2), (None, None)])
    assert sorted(box.read(quarantine).drop("file_name").collect()) == [
        (3, "too_few_fields", None, "3"),
        (5, "too_many_fields", None, "4,5,6"),
        (6, "bad_value", "a", "x,y"),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path, session_settings):
    for name, count in [("long.txt", 900), ("short.txt", 3)]:
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, count + 1))
        )
    session_settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 903
    assert all(
        line.raw_line == f"{Path(line.file_name).name} {line.line_no}" for line in lines
    )


def test_query_inputs_do_not_leak_into_session_catalog(spark, box, given):
    inputs = {"numbers": given([(1,), (22,)], "n int")}
    query = "WITH t AS (SELECT n FROM numbers WHERE string(n) RLIKE '^.{2}$') SELECT * FROM t;"
    source = {"connectionType": "fileSystem", "query": query, "inputs": inputs}
    assert to_multiset(box.copy(source, box.files("out"))) == to_multiset([(22,)])
    assert not spark.catalog.tableExists("numbers")


def test_doubles_round_trip_through_csv_with_default_config(box, given):
    rng = random.Random(1)
    numbers = [
        12345678.50,
        0.0005,
        1e7,
        -1e-7,
        1.7976931348623157e308,
        5e-324,
        0.0,
        None,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(500)]
    rows = list(enumerate(numbers))
    export = box.files("export", "csv")
    box.run(given(rows, "id int, damage double"), export)
    (file,) = data_files(export)
    assert file.suffix == ".csv" and {"0,12345678.5", "1,0.0005"} < set(
        file.read_text().split()
    )
    for name, schema_settings in [
        ("inferred", {}),
        ("declared", {"schema": "id int, damage double"}),
    ]:
        assert box.run(export | schema_settings, box.files(name)).warnings == {}
        assert to_multiset(box.read(box.files(name))) == to_multiset(rows)


@pytest.mark.parametrize("streamed", [False, True])
def test_reports_unclosed_quotes_nulled_values_and_header_mismatches(
    spark, box, tmp_path, streamed
):
    # The data quality issues are synthetic.
    (tmp_path / "a.csv").write_text(
        'note,n\n"two\nlines",1\n"fine,",2\n5" pipe,x\n\t\n  \n'
    )
    (tmp_path / "b.csv").write_text("n,note\n3,swapped\n")
    source = box.files("", "csv", filePath=str(tmp_path), schema="note string, n int")
    target = box.files("out", mode="append", runLog=box.run_log)
    (box.run_stream if streamed else box.run)(source, target)
    counts = RunLog(spark, box.run_log).read().first().counts
    assert counts == {
        "written": 6,
        "open_quote": 1,
        "nulled_value": 2,
        "other_header": 1,
    }
    assert ("\t", None) in to_multiset(box.read(target))


@pytest.mark.parametrize(
    "settings",
    [{"fileType": "papyrus"}, {"partitionBy": "x"}, {"mode": "appendNew", "key": "x"}],
)
def test_invalid_target_fails_before_quarantine_is_written(box, tmp_path, settings):
    quarantine = box.files("quarantine")
    source = make_text_file(
        box, tmp_path, "n\n1\none\n", "csv", schema="n int", quarantine=quarantine
    )
    with pytest.raises(ConfigError):
        box.run(source, box.files("out") | settings)
    assert box.run(source, box.files("out")).counts() == {"written": 1, "bad_value": 1}


def test_filter_value_must_cast_losslessly_to_column_type(frame):
    df = frame(
        [(Decimal("1.01"), date(2018, 1, 1), 5)],
        "cost decimal(4,2), day date, n tinyint",
    )
    for column, value in [("cost", "1.010"), ("day", "2018-01-01"), ("n", "5")]:
        assert keep_equal(df, column, value).count() == 1
    for column, value in [
        ("cost", "1.005"),
        ("cost", "100"),
        ("day", "2018"),
        ("n", "261"),
    ]:
        with pytest.raises(ConfigError, match="cannot hold"):
            keep_equal(df, column, value)


def test_multiline_records_are_reassembled_across_file_splits(
    spark, tmp_path, session_settings
):
    rng = random.Random(3)

    def make_random_field():
        tokens = ['""', ",", "\n", "\n", "\r\n", "é"]
        text = "".join(rng.choices(tokens, k=rng.choice([0, 3, 90])))
        return rng.choice([f'"{text}"', "plain", '5" pipe'])

    records = [",".join(make_random_field() for _ in range(3)) for _ in range(150)]
    (tmp_path / "a.csv").write_text(
        "".join(r + rng.choice(["\n", "\r\n"]) for r in records)
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "100"})
    result_df = number_records(
        scan_lines(spark.read.option("lineSep", "\n"), str(tmp_path))
    )
    start_lines = accumulate((record.count("\n") + 1 for record in records), initial=1)
    assert to_multiset(result_df.drop("file_name")) == to_multiset(
        zip(start_lines, records)
    )


def test_edge_case_documents_round_trip_through_target_or_quarantine(
    spark, given, tmp_path
):
    char_counts = [None, 9999, -9999, 10_000]
    langs = ["en", "", None]
    rows = [
        (n, a, langs[n % 3], b, char_counts[n % 4])
        for n, (a, b, *_) in enumerate(make_edge_case_rows())
    ]
    given(
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
        "documents",
    )
    expected = [
        (n, "quarantined" if n % 4 == 3 else "loaded", *rest) for n, *rest in rows
    ]
    assert to_multiset(
        quarantine_multiline_records(spark, str(tmp_path))
    ) == to_multiset(expected)
