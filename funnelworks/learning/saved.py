"""Persist trained models alongside the tables for later scoring."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.ml import PipelineModel

from funnelworks.sources.store import Store

_COMPLETION_MARKER = ".complete"


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save a new version of the named model, visible to readers only once fully written."""
    version = f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex}"
    model.save(store.folder.path(version))
    store.folder.publish_text(version + _COMPLETION_MARKER, "")


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest complete version of the named model."""
    marker = store.folder.last_name(f"models/{name}/*{_COMPLETION_MARKER}")
    if marker is None:
        raise FileNotFoundError(f"no trained model {name} under {store.root}")
    return PipelineModel.load(
        store.folder.path(f"models/{name}/{marker.removesuffix(_COMPLETION_MARKER)}")
    )
