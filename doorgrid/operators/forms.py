"""Parse raw lines from uploaded CSV sign-up forms into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorgrid.columns import LAT, LON
from doorgrid.functions.sphere import geocoded
from doorgrid.functions.tiles import quadkey, truncate_valid_key
from doorgrid.rules import DEFAULT_RULES

# CSV fields in file order. Zip codes and quadkeys are strings to preserve leading zeros.
FORM_SCHEMA = {
    "form_ref": "string",
    "name": "string",
    "county": "string",
    "zip": "string",
    "address": "string",
    "latitude": "double",
    "longitude": "double",
    "quadkey": "string",
}
HEADER = ",".join(FORM_SCHEMA)

# Spark's CSV parser silently repairs malformed quoting, so lines are validated with regexes.
# Possessive quantifiers keep matching time linear in the length of the line.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^",][^,]*+)?+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD}){{{len(FORM_SCHEMA) - 1}}}\z"
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    return F.when(text != "", text)


def parse_form_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, add a validation ``verdict``, and populate typed fields for 'ok' rows."""
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    fields = F.when(
        F.col("line_text").rlike(_VALID_LINE), F.transform(raw_fields, _unquote_field)
    )
    text_cols = {
        name: F.col("_fields")[index] for index, name in enumerate(FORM_SCHEMA)
    }
    verdict = (
        F.when(F.col("_fields").isNull(), "bad_shape")
        .when(text_cols["form_ref"].isNull(), "no_ref")
        .when(
            ~text_cols["latitude"].rlike(_NUMBER)
            | ~text_cols["longitude"].rlike(_NUMBER),
            "bad_number",
        )
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    typed_cols = {
        name: F.when(is_valid, text_cols[name].try_cast(dtype))
        for name, dtype in FORM_SCHEMA.items()
    }
    parsed = lines.filter(F.col("line_text") != HEADER).withColumn("_fields", fields)
    return parsed.withColumn("verdict", verdict).withColumns(typed_cols).drop("_fields")


def form_universe(
    valid_forms: DataFrame, zoom: int = DEFAULT_RULES.max_zoom
) -> DataFrame:
    """Return each form's latest version, deriving missing or invalid quadkeys from coordinates."""
    latest = F.expr(
        "max_by(struct(line_id, county, latitude, longitude, quadkey), line_id) AS form"
    )
    forms = valid_forms.groupBy("form_ref").agg(latest).select("form_ref", "form.*")
    forms = forms.toDF("form_ref", "id", "geo", LAT, LON, "quadkey")
    derived_key = F.when(geocoded(LAT, LON), quadkey(LAT, LON, zoom))
    return forms.withColumn(
        "quadkey", F.coalesce(truncate_valid_key("quadkey", zoom), derived_key)
    )
