"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import make_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "benchmark": "item_id BIGINT, text STRING",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "a",
    " leading and trailing ",
    "two  spaces,   three\n\nand\r\n breaks \n",
    "It's we'll THEY'RE o'clock ' s 'll",
    "e\u0301 \u0301x \u00a0 \u00a0\u2003 \u3000 \u0085 \x1c \x1f x \u2581 y\u2581 z",
    "ΟΔΟΣ İstanbul Straße 東京タワー 🙂👩‍👩‍👧 مرحبا",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk>",
    "nul \x00 inside 1234567 3.14",
]


def words(rng: Random, count: int, alphabet: str = "abcdefghiklmnoprstu") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_noisy_texts(seed: int, count: int) -> list[str]:
    """Generate short random texts from characters that tokenizers treat specially."""
    rng = Random(seed)
    fragments = [
        *"   \n\tabThe's1.é\u0301\u00a0\u2581東🙂",
        " the",
        "'ll",
        "ing",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def make_documents_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")


def collect_sorted(df, *columns):
    """Collect the values of `columns`, sorted by the DataFrame's first column."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to `folder` and return its path. Omitted tables are empty."""
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)
