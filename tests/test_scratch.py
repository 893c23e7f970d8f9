"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from loadbay import ConfigError
from loadbay.frames import run_concurrently
from loadbay.plans.report import Report
from loadbay.plans.run_log import RunLog
from loadbay.storage import materialize, scratch_scope
from loadbay.storage.scratch import get_shared_folder


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_shared_folder(configured_session).uri == "hdfs:///scratch"
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        inner_file = get_first_input_file(materialize(spark.range(3)))
        assert inner_file.exists() and inner_file.is_relative_to(
            get_shared_folder(spark).local_path()
        )
    assert outer_file.exists() and not inner_file.exists()


def test_concurrent_jobs_can_share_run_log(spark, tmp_path):
    run_concurrently(
        spark, lambda job_id: RunLog(spark, tmp_path).record(job_id, Report), "abcdef"
    )
    assert sorted(
        row.job_id for row in RunLog(spark, tmp_path).read().collect()
    ) == list("abcdef")
