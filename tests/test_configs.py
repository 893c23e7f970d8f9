"""Tests for config parsing and validation. All usernames and passwords are dummy values."""

import json
import traceback
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from loadbay import ConfigError, Job, LoadError, execute, run_job
from loadbay.operators import catalog
from loadbay.targets.databases import build_timestamp_precision_statements

EXAMPLES = Path(__file__).parent.parent / "examples"
PASSWORD = "made/up:p@ss word"

FILES = {"connectionType": "fileSystem", "filePath": "/nowhere", "fileType": "csv"}
LOGIN = {"userName": "lo@der", "password": PASSWORD, "dataBaseName": "demo"}
TABLE = {"schemaName": "Sales", "tableName": "NewOrders"}
POSTGRES = {"connectionType": "postgresql", **LOGIN, **TABLE}
CLOUD = POSTGRES | {"connectionType": "AwsPostgreSQL"}
MYSQL = POSTGRES | {"connectionType": "MYSQL"}
MONGO = {
    "connectionType": "mongodb",
    **LOGIN,
    "serverDetails": "docs.invalid",
    "collection": "c",
}


def entries(source=FILES, target=FILES):
    return [{"type": "source", **source}, {"type": "target", **target}]


def job(source=FILES, target=FILES):
    return Job.from_entries(entries(source, target))


def test_example_configs_parse_and_pass_catalog_validation(spark):
    paths = sorted(EXAMPLES.glob("*.json"))
    assert [Job.from_file(spark, path).name for path in paths] == [
        path.stem for path in paths
    ]
    verdicts = catalog.check_configs(
        catalog.read_catalog(spark, str(EXAMPLES))
    ).collect()
    assert [row.verdict for row in verdicts] == ["ok"] * len(paths)


def test_unknown_keys_are_reported_and_ignored(spark):
    target = FILES | {
        "singlefile": False,
        "steps": [{"step": "limit", "rows": 1, "order": "a"}],
    }
    assert job(target=target).ignored_keys == [
        "target.singlefile",
        "target.steps[0].order",
    ]
    assert not any(
        Job.from_file(spark, path).ignored_keys for path in EXAMPLES.glob("*.json")
    )


def test_parsing_ignores_entry_order_and_type_name_case(spark):
    uppercase = FILES | {"connectionType": "FILESYSTEM", "fileType": "CSV"}
    assert Job.from_entries(entries(uppercase, uppercase)[::-1]) == job()


def test_unknown_entry_types_are_ignored(spark):
    assert Job.from_entries([{"type": "note"}, *entries(), {}]) == job()


def test_list_endpoints_preserves_number_formatting(frame):
    config_text = (
        r'[{"type": "1\\", "tableName": 1.50, "collection": -1e2, "fileType": [2]}]'
    )
    endpoint = catalog.list_endpoints(
        frame([(1, config_text)], "job_id int, config_text string")
    ).first()
    assert {"1\\", "1.50", "-1e2", "[2]"} < set(endpoint)


@pytest.mark.parametrize(
    ("config", "message"),
    [
        ({"type": "source"}, "array of objects"),
        (entries()[:1], "one of type target"),
        ([*entries(), {"type": "source", **FILES}], "one of type target"),
        (
            entries(source=FILES | {"connectionType": "ftp"}),
            "connectionType must be one of",
        ),
        (
            entries(target=FILES | {"connectionType": "ftp"}),
            "connectionType must be one of",
        ),
        (entries(source=CLOUD), "connectionType must be one of"),
        (entries(source=FILES | {"fileType": "xml"}), "fileType must be one of"),
        (entries(source=FILES | {"schema": "a nonsense"}), "notation"),
        (
            entries(source=FILES | {"quarantine": FILES}),
            "needs CSV or JSON records and a schema",
        ),
        (entries(source=POSTGRES | {"schemaName": None}), "schemaName is missing"),
        (entries(source=POSTGRES | {"passwordEnv": "NO_SUCH_VARIABLE"}), "is not set"),
        (entries(target=FILES | {"fileType": "noop"}), "no file format"),
        (entries(target=FILES | {"mode": "upsert"}), "fileType must be one of parquet"),
        (
            entries(target=FILES | {"steps": [{"step": "shuffle"}]}),
            "step must be one of",
        ),
        (
            entries(target=FILES | {"steps": [{"step": "limit", "rows": -1}]}),
            "at least 0",
        ),
        (
            entries(target=FILES | {"steps": [{"step": "select", "columns": []}]}),
            "not empty",
        ),
    ],
)
def test_rejects_invalid_configs(spark, config, message):
    with pytest.raises(ConfigError, match=message):
        Job.from_entries(config)


def test_rejects_missing_and_truncated_config_files(spark, tmp_path):
    path = tmp_path / "job.json"
    with pytest.raises(ConfigError, match="no config file"):
        run_job(spark, path)
    path.write_text(json.dumps(entries(POSTGRES))[:-9])
    with pytest.raises(ConfigError, match="not valid JSON") as exc_info:
        run_job(spark, path)
    assert PASSWORD not in str(exc_info.value)


def test_postgres_preserves_schema_case_and_lowercases_simple_table_name():
    source = job(POSTGRES).source
    assert source.database.url == "jdbc:postgresql://localhost:5432/demo"
    assert source.database.properties()["driver"] == "org.postgresql.Driver"
    assert source.relation == '"Sales"."neworders"'
    assert source.database.table('x"; DROP') == '"Sales"."x""; DROP"'


def test_mysql_ignores_schema_name_and_uses_microsecond_precision(spark):
    source = job(MYSQL | {"host": "db.invalid"}).source
    assert source.database.url == "jdbc:mysql://db.invalid:3306/demo"
    assert (
        source.relation
        == job(MYSQL | {"schemaName": None}).source.relation
        == "`NewOrders`"
    )
    schema = StructType.fromDDL("id int, seen timestamp_ntz")
    statements = build_timestamp_precision_statements(source.database, "t", schema)
    assert statements == ["ALTER TABLE `t` MODIFY `seen` DATETIME(6)"]


def test_cloud_target_overwrites_table_and_requires_host(spark, monkeypatch):
    target = job(target=CLOUD | {"host": "cloud.invalid", "port": "6432"}).target
    assert target.database.url == "jdbc:postgresql://cloud.invalid:6432/demo"
    assert target.replace and target.create_schema
    assert not job(target=POSTGRES).target.replace
    monkeypatch.delenv("PGHOST", raising=False)
    with pytest.raises(ConfigError, match="needs a host"):
        execute(spark, job(target=CLOUD))


def test_mongodb_credentials_are_percent_encoded(monkeypatch):
    monkeypatch.setenv("DOCUMENTS_PASSWORD", PASSWORD)
    source = job(MONGO | {"password": None, "passwordEnv": "DOCUMENTS_PASSWORD"}).source
    uri = "mongodb://lo%40der:made%2Fup%3Ap%40ss%20word@docs.invalid:27017"
    options = {"connection.uri": uri, "database": "demo", "collection": "c"}
    assert source.collection.data_source() == ("mongodb", options)


@pytest.mark.parametrize("source", [POSTGRES, MYSQL, MONGO])
def test_missing_connector_error_names_required_package(spark, source):
    with pytest.raises(LoadError, match="start Spark with the package"):
        execute(spark, job(source))


def test_passwords_are_redacted_from_repr_and_tracebacks():
    job_with_credentials = job(POSTGRES, MONGO)
    with pytest.raises(LoadError) as exc_info, job_with_credentials.hiding_passwords():
        raise RuntimeError(job_with_credentials.target.collection.uri) from ValueError(
            PASSWORD
        )
    output = repr(job_with_credentials) + "".join(
        traceback.format_exception(exc_info.value)
    )
    assert "made" not in output and "docs.invalid" in output
