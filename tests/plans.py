"""Record the physical plans of a job's writes, which its returned DataFrame does not expose."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Streaming micro-batch sessions inherit the session config, so their writes are recorded too.
_RECORDING_SETTING = "spark.funnelworks.test.recording"


class SessionPlans:
    """Physical plans recorded for one Spark session."""

    text = ""

    def add(self, df: DataFrame) -> None:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        self.text += plan

    def scans_of(self, column: str) -> int:
        """Count the file scans that read the given column."""
        return sum(
            "FileScan" in line and f"{column}#" in line
            for line in self.text.splitlines()
        )


class PlanRecorder:
    """Record plans separately for each concurrent session."""

    def __init__(self):
        self.recordings: dict[str, SessionPlans] = {}

    @contextmanager
    def of(self, session: SparkSession) -> Iterator[SessionPlans]:
        recording_id = uuid4().hex
        session.conf.set(_RECORDING_SETTING, recording_id)
        yield self.recordings.setdefault(recording_id, SessionPlans())
        session.conf.unset(_RECORDING_SETTING)


@contextmanager
def recorded_plans() -> Iterator[PlanRecorder]:
    recorder = PlanRecorder()
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        recording_id = writer._spark.conf.get(_RECORDING_SETTING, None)
        if recording_id in recorder.recordings:
            recorder.recordings[recording_id].add(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield recorder
