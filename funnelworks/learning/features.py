"""Model features, defined as SQL expressions over staged rows.

Models take a few numeric columns and a `tokens` array. Tokens are hashed into a fixed number of
buckets, so no vocabulary is needed and model size does not grow with the data.
"""

from collections.abc import Iterable

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, VectorAssembler

from funnelworks.functions.parsing import label
from funnelworks.sources.schemas import LIST_COLUMNS

# Small enough for a linear regression to be solved exactly, in one pass over the rows.
TOKEN_BUCKETS = 1_024

# Sales are normalized by a typical restaurant's sales, so missing values are imputed as typical.
_TYPICAL_SALES = 3_000

LOCATIONS = "greatest(location_count, 1)"

FOOTPRINT_FEATURES = {
    "log_locations": f"ln({LOCATIONS})",
    "locations_unknown": "double(location_count IS NULL)",
    **{f"log_{c}": f"log1p(size({c}))" for c in LIST_COLUMNS},
}

SALES = {
    "log_sales": f"if(predicted_sales > 0, ln(predicted_sales) - ln({_TYPICAL_SALES}), 0)",
    "sales_unknown": "if(predicted_sales > 0, 0D, 1D)",
}

LIST_ITEMS = "concat({})".format(
    ", ".join(
        f"transform({column}, item -> concat_ws(':', '{column}', {label('item')}))"
        for column in LIST_COLUMNS
    )
)


def words(text: str, prefix: str = "") -> str:
    """Tokenize text into lowercase alphabetic words, in order. Null yields an empty array."""
    tokens = rf"regexp_extract_all(lower(coalesce({text}, '')), r'\p{{L}}++', 0)"
    return f"transform({tokens}, word -> '{prefix}' || word)" if prefix else tokens


def round_prediction(prediction: str) -> str:
    """Round a prediction to remove floating-point noise caused by task completion order."""
    return f"(rint({prediction} * 1e7) / 1e7)"


def build_feature_stages(numeric_columns: Iterable[str]) -> list[Transformer]:
    """Build the stages that assemble hashed `tokens` and numeric columns into `features`."""
    return [
        HashingTF(
            inputCol="tokens",
            outputCol="hashed",
            numFeatures=TOKEN_BUCKETS,
            binary=True,
        ),
        VectorAssembler(inputCols=[*numeric_columns, "hashed"], outputCol="features"),
    ]
