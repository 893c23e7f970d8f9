"""Tests for schema discovery and data profiling. All malformed input is synthetic."""

import json
import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql.functions import col, lit

from loadbay.operators import catalog, csv_layouts, json_fields, sketches
from loadbay.operators.lines import LINE_SCHEMA
from tests.comparing import to_multiset, is_approx_quantile

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def make_lines_df(frame, **files):
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return frame([row for row in rows if row[2] is not None], LINE_SCHEMA)


def walk_json_fields(value, path=None):
    if path is not None:
        yield path, JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json_fields(child, key if path is None else f"{path}.{key}")
    elif isinstance(value, list):
        for child in value:
            yield from walk_json_fields(child, path + "[]")


def make_random_json(rng, depth):
    leaves = [None, True, 1, 2.5, "", '{"x": 1}']
    if not depth or rng.random() < 0.3:
        return rng.choice(leaves)
    children = [make_random_json(rng, depth - 1) for _ in range(rng.randrange(3))]
    keys = rng.sample(["a", "A", "a.a", "", 'é"'], 2)
    return rng.choice([children, dict(zip(keys, children))])


def test_discovers_fields_at_any_depth(frame):
    rng = random.Random(7)
    docs = [json.dumps({"a": make_random_json(rng, 7)}) for _ in range(150)]
    docs += ["{}", '{"k": 1, "k": "last"}', '{"d":' * 11 + "[[1e999]]" + "}" * 11]
    counts = Counter(
        field for doc in docs for field in set(walk_json_fields(json.loads(doc)))
    )
    non_null_type_counts = Counter(
        path for path, json_type in counts if json_type != "null"
    )
    fields_df = json_fields.discover_fields(
        make_lines_df(frame, feed=[*docs, "[1]", '{"cut": '])
    )
    assert to_multiset(fields_df) == to_multiset(
        (*field, n, non_null_type_counts[field[0]] > 1) for field, n in counts.items()
    )


def test_sample_reaches_requested_size_when_few_lines_are_objects(frame):
    lines_df = make_lines_df(
        frame, early=['{"a": null}'] * 300, junk=["503"] * 6000, late=["{}"] * 300
    )
    sample_df = json_fields.sample_documents(lines_df, size=200)
    assert sample_df.distinct().count() == 200
    ((field_name, sample_size, share),) = json_fields.profile_top_level_fields(
        sample_df
    ).collect()
    assert (field_name, sample_size) == ("a", 200) and abs(share - 0.5) < 0.1
    assert json_fields.sample_documents(lines_df, size=2000).count() == 600


def test_reads_each_file_by_header_and_detects_drift(frame):
    lines_df = make_lines_df(
        frame,
        plain=["id,seat", "1,01", " ", "x"],
        drifted=['" SEAT",,id,seat,extra', "02,,2,99,z"],
        headless=[None, "3,03"],
    )
    assert to_multiset(
        csv_layouts.read_by_header(lines_df, "id int, seat string, age int")
    ) == to_multiset(
        [
            ("plain", 1, "01", None),
            ("plain", None, None, None),
            ("drifted", 2, "02", None),
            ("headless", None, None, None),
        ]
    )
    assert to_multiset(
        csv_layouts.detect_header_drift(lines_df, ["id", "seat", "age"])
    ) == to_multiset(
        [
            ("plain", "age", "missing", 3, None),
            ("drifted", "age", "missing", 3, None),
            ("drifted", "id", "moved", 1, 3),
            ("drifted", "seat", "moved", 2, 1),
            ("drifted", "extra", "added", None, 5),
        ]
    )


def test_config_validation_reports_first_error(frame):
    source = {
        "type": "source",
        "connectionType": "FILESYSTEM",
        "filePath": "",
        "fileType": "CSV",
    }
    target = source | {"type": "target", "fileType": 1.5}
    expected_statuses = {
        json.dumps([target, {"type": "Source"}, source], indent=1): "ok",
        json.dumps([source, target]) + " x": "bad_json",
        json.dumps([source, target, None]): "bad_json",
        json.dumps([source, target, "{}"]): "bad_json",
        json.dumps(source): "bad_json",
        "[]": "source_count",
        json.dumps([source, target, target]): "target_count",
        json.dumps([source | {"connectionType": "AwsPostgreSQL"}, target]): "bad_kind",
        json.dumps([source, target | {"connectionType": None}]): "bad_kind",
        json.dumps(
            [source | {"fileType": "xml"}, target | {"filePath": None}]
        ): "missing_key",
        json.dumps([source | {"fileType": "csv "}, target]): "bad_file_type",
    }
    configs_df = frame(enumerate(expected_statuses), "job_id int, config_text string")
    assert dict(catalog.check_configs(configs_df).collect()) == dict(
        enumerate(expected_statuses.values())
    )
    endpoints_df = catalog.list_endpoints(configs_df.filter("job_id < 6")).select(
        "entry_no", "file_type"
    )
    assert to_multiset(endpoints_df) == to_multiset([(1, "1.5"), (2, None), (3, "CSV")])


def make_skewed_df(spark):
    """Return 60,000 skewed rows in three batches, and their sorted non-null values by batch.

    One value fills a third of the rows, about 10% are null, and two more values cover
    about 1% and 0.4%.
    """
    value_expr = """CASE WHEN id % 3 = 0 THEN 5 WHEN id % 7 = 0 THEN NULL WHEN id < 1060 THEN -1
                    WHEN id < 1480 THEN -2 ELSE id * id % 40009 END"""
    df = spark.range(60_000).selectExpr(
        "string(id DIV 20000) AS batch", f"{value_expr} AS v"
    )
    values_by_batch = defaultdict(list)
    for batch, v in df.filter("v IS NOT NULL").orderBy("v").collect():
        values_by_batch[batch].append(v)
        values_by_batch["all"].append(v)
    return df.withColumn("nothing", lit(None).cast("long")), values_by_batch


def test_distinct_estimates_are_within_five_percent(spark):
    df, values_by_batch = make_skewed_df(spark)
    estimates = sketches.estimate_distinct(df, ["v", "nothing"], col("batch")).collect()
    assert len(estimates) == 8
    for column, batch, non_null_count, estimate in estimates:
        values = values_by_batch[batch] if column == "v" else []
        assert non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_quantile_estimates_are_within_rank_tolerance(spark):
    df, values_by_batch = make_skewed_df(spark)
    quantiles_df = sketches.estimate_quantiles(
        df, ["v", "nothing"], [5, 50, 99], batch=col("batch")
    )
    assert quantiles_df.count() == 9
    for batch, _, percentile, non_null_count, estimate in quantiles_df.collect():
        assert non_null_count == len(values_by_batch[batch])
        assert is_approx_quantile(values_by_batch[batch], estimate, percentile / 100)


def test_finds_all_frequent_values_and_excludes_rare_values(spark):
    df, values_by_batch = make_skewed_df(spark)
    exact_counts = Counter(values_by_batch["all"])
    assert exact_counts[-1] >= 600 and exact_counts[-2] < 300
    estimates = sketches.find_frequent_values(
        df, ["v", "nothing"], min_share=0.01
    ).collect()
    assert sorted(row.key_value for row in estimates) == [-1, 5]
    assert all(
        abs(row.estimated_rows - exact_counts[row.key_value]) <= 150
        for row in estimates
    )


def test_ranges_are_balanced_and_count_every_row(spark):
    df, values = make_skewed_df(spark)
    values = values["all"]
    ranges = sorted(sketches.compute_balanced_ranges(df, "v", 16).collect())
    assert all(
        is_approx_quantile(values, row.upper_bound, row.range_no / 16)
        for row in ranges[:-1]
    )
    assert [row.lower_bound for row in ranges] == [None] + [
        row.upper_bound for row in ranges[:-1]
    ]
    offsets = [
        len(values) - 60_000,
        *(bisect_right(values, r.upper_bound) for r in ranges[:-1]),
    ]
    assert [row.row_count for row in ranges] == [
        b - a for a, b in pairwise([*offsets, len(values)])
    ]
    all_null_ranges_df = sketches.compute_balanced_ranges(df, "nothing", 2)
    assert to_multiset(all_null_ranges_df) == to_multiset(
        [(1, None, None, 60_000), (2, None, None, 0)]
    )
