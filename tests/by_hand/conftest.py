"""Fixture for running a job on tables defined inline in a test."""

import pytest

from tests.builders import write_source


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, *args, **tables):
        return job(
            spark, write_source(tmp_path_factory.mktemp("raw"), **tables), *args
        ).collect()

    return run_job
