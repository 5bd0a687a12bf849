"""Session and sample data fixtures for the training-data operators."""

import pytest

from funnelworks.llm.joins import BROADCAST_BYTES_SETTING
from funnelworks.operators.skew import ROWS_PER_TASK_SETTING


@pytest.fixture(scope="session")
def cramped(new_session):
    """Return a session that disables broadcasts and triggers skew handling on small tables."""
    return new_session(
        {
            BROADCAST_BYTES_SETTING: "-1",
            ROWS_PER_TASK_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ansi.enabled": "false",
        }
    )


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.001")
