"""Staged, deduplicated input streams."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from funnelworks.operators import staging, star
from funnelworks.operators.frames import derive, union_by_name
from funnelworks.operators.skew import HotKeys, is_hot_key
from funnelworks.plans.model import Model
from funnelworks.sources.store import Store


def deduplicate_stream(
    stream_df: DataFrame, id_column: str, hot_ids: HotKeys
) -> DataFrame:
    """Drop duplicate rows from a stream, keeping only each row's SHA-256 hash in state.

    Streaming deduplication drops nothing before the shuffle, so all duplicates of a row would go to
    one task. To limit skew, rows with hot IDs are first deduplicated per input partition.
    """
    hashed_df = derive(stream_df, _digest="unhex(sha2(to_json(struct(*)), 256))")
    if hot_ids:
        hot_key_condition = is_hot_key(id_column, hot_ids)
        hot_df = derive(
            hashed_df.filter(hot_key_condition), _split="spark_partition_id()"
        )
        deduped_hot_df = hot_df.dropDuplicates(["_digest", "_split"]).drop("_split")
        hashed_df = union_by_name(
            hashed_df.filter(f"NOT {hot_key_condition}"), deduped_hot_df
        )
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


@dataclass(frozen=True)
class StagedStreams:
    """The staged input streams of one live table."""

    model: Model
    store: Store
    table: str

    def leads(self, where: str = "true") -> DataFrame:
        """Stream deduplicated staged leads from the raw rows matching `where`."""
        parsed_df = staging.parse_leads(
            self.model.extracts.stream("leads").filter(where)
        )
        return deduplicate_stream(parsed_df, "lead_id", self.hot("leads", "lead_id"))

    def opportunities(self, where: str = "true") -> DataFrame:
        """Stream deduplicated opportunity facts without group columns. `where` filters raw rows."""
        raw_df = self.model.extracts.stream("opportunities").filter(where)
        hot_ids = self.hot("opportunities", "opportunity_id")
        staged_df = deduplicate_stream(
            staging.parse_opportunities(raw_df), "opportunity_id", hot_ids
        )
        return star.with_types_and_dates(staged_df)

    def hot(self, raw_table: str, column: str) -> HotKeys:
        """Return the hot keys detected when the stream first started.

        The streaming state layout depends on them, so they are persisted and reused on restart.
        """
        folder = self.store.folder
        hot_keys_path = f"{self.table}/hot_keys/{raw_table}.{column}.json"
        if not folder.names(hot_keys_path):
            has_arrived = self.model.extracts.has_arrived(raw_table)
            hot_keys = self.model.hot(raw_table, column) if has_arrived else {}
            folder.publish_text(hot_keys_path, json.dumps(list(hot_keys.items())))
        return dict(json.loads(folder.read_text(hot_keys_path)))
