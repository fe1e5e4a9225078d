"""Parsing scoring requests into typed model features.

A request is a JSON object of up to eleven features.  It is parsed once into a
``map<string,string>`` (single-quoted names or strings, cut-off text or a
non-object make it invalid), then each feature is read from the map: an absent
numeric key is 0.0, an explicit null or a string that is no finite decimal number is
NULL, and a numeric string is converted.  Unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_NUMERICS: tuple[str, ...] = (
    "product_weight_g", "product_volume_cm3", "freight_value", "price", "freight_to_price_ratio",
    "order_to_approval_hrs", "day_of_week_ordered", "month_ordered", "seller_recent_late_rate",
)
REQUEST_STATES: tuple[str, ...] = ("customer_state", "seller_state")

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_features(json_col: Column | str) -> Column:
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    # Spark stops reading at the end of the first value.  Text after it shows when the request is put into a list or an object.
    alone = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", JSON_OPTIONS)) == 1
    inside = F.from_json(F.concat(F.lit('{"v": '), c, F.lit("}")), "struct<v: string>", JSON_OPTIONS)["v"].isNotNull()
    return F.when(alone & inside, F.from_json(c, "map<string,string>", JSON_OPTIONS))


def align_requests(requests: DataFrame, json_col: str = "features_json", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Typed features per request with ``parse_error`` 'invalid_json' (and all features NULL) for bad JSON."""
    m = requests.select(*keep, parse_features(json_col).alias("_m"))
    ok = F.col("_m").isNotNull()

    def numeric(name: str) -> Column:
        present = F.array_contains(F.map_keys("_m"), F.lit(name))
        text = F.col("_m")[name]
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        value = F.when(F.abs(value) < float("inf"), value)
        return F.when(ok, F.when(present, value).otherwise(F.lit(0.0))).alias(name)

    return m.select(
        *keep,
        F.when(~ok, F.lit("invalid_json")).alias("parse_error"),
        *[numeric(n) for n in REQUEST_NUMERICS],
        *[F.when(ok, F.col("_m")[s]).alias(s) for s in REQUEST_STATES],
    )
