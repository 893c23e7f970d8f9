"""Test the corpus jobs that are expressible in SQL against their reference queries."""

import pytest

from loadbay.llm import jobs, jobs_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "exact_copies", "texts_without_boilerplate"]
)
def test_job_matches_reference_sql(spark, larger_data_dir, name):
    result_df = getattr(jobs, name)(spark, larger_data_dir)
    assert_matches_sql(result_df, larger_data_dir, getattr(jobs_sql, name.upper()))
