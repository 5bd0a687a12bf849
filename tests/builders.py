"""Builders for small test sources, with rows given as dictionaries. Omitted columns are null."""

from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelworks.sources.extracts import file_name
from funnelworks.sources.schemas import RAW_SCHEMAS


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `folder` and return its path. Omitted tables are empty."""
    for table in RAW_SCHEMAS:
        append_raw_rows(folder, table, tables.get(table, []))
    return str(folder)


def append_raw_rows(source: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a raw table as a new Parquet file."""
    table_dir = Path(source, file_name(table))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table]))
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def make_df(spark: SparkSession, rows, columns: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def deal(opportunity_id, stage=None, created=None, source=None, **columns) -> dict:
    """Build a raw opportunity row."""
    return {
        "opportunity_id": opportunity_id,
        "stage_name": stage,
        "created_date": created,
        "how_did_you_hear_about_us_c": source,
        **columns,
    }


def won(opportunity_id, closed, created=None, source=None, **columns) -> dict:
    """Build a raw Closed Won opportunity row with close date `closed`."""
    return deal(
        opportunity_id, "Closed Won", created, source, close_date=closed, **columns
    )


def lost(opportunity_id, closed, reason=None, **columns) -> dict:
    """Build a raw Closed Lost opportunity row with close date `closed`."""
    return deal(
        opportunity_id,
        "Closed Lost",
        close_date=closed,
        lost_reason_c=reason,
        **columns,
    )


def lead(lead_id, form=None, sales=None, link=None, **columns) -> dict:
    """Build a raw lead row."""
    return {
        "lead_id": lead_id,
        "form_submission_date": form,
        "predicted_sales": sales,
        "converted_opportunity_id": link,
        **columns,
    }


def make_touch(touch_id: int, lead_id, touched_at: str, source=None, **columns) -> dict:
    """Build a raw lead touch row."""
    return {
        "touch_id": touch_id,
        "lead_id": lead_id,
        "touched_at": datetime.fromisoformat(touched_at),
        "source_text": source,
        **columns,
    }


def rule(*values) -> dict:
    """Build a keyword rule row from its id, rule set, priority, keyword and group."""
    return dict(zip(RAW_SCHEMAS["keyword_rules"].names, values, strict=True))


def make_change(
    change_id: int, changed_at: str, row: dict, received_at: str | None = None
) -> dict:
    """Build a change event that upserts `row`, or deletes it if its stage is null."""
    return {
        "change_id": change_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "received_at": datetime.fromisoformat(received_at or changed_at),
        "is_deleted": row["stage_name"] is None,
        **row,
    }
