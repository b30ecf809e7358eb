"""Build the universe, one row per person to visit, from raw targets and supplied quadkeys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType, StructField

from doorgrid.columns import LAT, LON
from doorgrid.functions.tiles import DEEPEST_ZOOM, is_malformed, truncate_valid_key
from doorgrid.rules import DEFAULT_RULES

ACTIVE = "registration_status = 'active'"
DEFAULT_FILTER = f"{ACTIVE} AND support_score BETWEEN 30 AND 100"

ADDRESS_COLUMNS = ("state", "city", "county", "zip", "address", LAT, LON)
TARGET_COLUMNS = ("id", "first_name", "last_name", *ADDRESS_COLUMNS)
UNIVERSE_COLUMNS = ("id", "name", "geo", *ADDRESS_COLUMNS, "quadkey")


def _hash_input_sql(field: StructField) -> str:
    """Build null-safe hash input SQL for a column, since the hash skips nulls at any depth."""
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, AtomicType):
        return f"isnull({quoted_name}), {quoted_name}"
    # Casting an integer array to a string is unambiguous and cheaper than serializing to JSON.
    is_integer_array = isinstance(
        getattr(field.dataType, "elementType", None), IntegralType
    )
    return f"isnull({quoted_name}), {'string' if is_integer_array else 'to_json'}({quoted_name})"


def deduplicate_targets(
    targets: DataFrame, condition: str | Column = "true", id_column: str = "id"
) -> DataFrame:
    """Return one row per id that passes the filter or is ``conflicting`` (its rows differ).

    Comparing row hashes lets partial aggregation remove duplicates before the shuffle, and avoids
    shuffling unused columns and the values of filtered-out rows. Hashes are only compared within an
    id, so the probability of missing a conflict is 2 ** -64 regardless of table size.
    """
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    value_columns = [name for name in targets.columns if name != id_column]
    hashed = targets.select(
        id_column,
        *(F.when(predicate, F.col(f"`{name}`")).alias(name) for name in value_columns),
        predicate.alias("_wanted"),
        F.expr(
            f"xxhash64({', '.join(map(_hash_input_sql, targets.schema))}) AS _digest"
        ),
    )
    deduplicated = hashed.groupBy(id_column).agg(
        *(F.expr(f"first(`{name}`) AS `{name}`") for name in value_columns),
        F.expr("min(_digest) != max(_digest) AS conflicting"),
        F.expr("bool_or(_wanted) AS _wanted"),
    )
    return deduplicated.filter("conflicting OR _wanted").drop("_wanted")


def clean_targets(targets: DataFrame, condition: str | Column = "true") -> DataFrame:
    """Filter and deduplicate targets, dropping ids that have conflicting rows."""
    return (
        deduplicate_targets(targets, condition)
        .filter("NOT conflicting")
        .drop("conflicting")
    )


def resolve_supplied_keys(
    keys: DataFrame, zoom: int = DEFAULT_RULES.max_zoom
) -> DataFrame:
    """Return ``id, quadkey`` for ids whose valid keys share the same first ``zoom`` digits."""
    return (
        keys.select("id", truncate_valid_key("quadkey", zoom).alias("_key"))
        .groupBy("id")
        .agg(F.expr("min(_key) AS quadkey"), F.expr("max(_key) AS _highest"))
        .filter("quadkey = _highest")
        .drop("_highest")
    )


def with_supplied_keys(
    targets: DataFrame, keys: DataFrame, zoom: int = DEFAULT_RULES.max_zoom
) -> DataFrame:
    """Add ``quadkey``, which is null for targets with no valid key or with conflicting keys."""
    return targets.drop("quadkey").join(resolve_supplied_keys(keys, zoom), "id", "left")


def with_key_ranges(targets: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``key_ranges`` so that :func:`key_at_zoom` can resolve the key once the zoom is known.

    The array holds the minimum and maximum well-formed key of each length, so it has at most 48
    values regardless of how many rows an id has.
    """
    ranges = (
        keys.filter(~is_malformed("quadkey"))
        .selectExpr("id", f"left(quadkey, {DEEPEST_ZOOM}) AS _key")
        .groupBy("id", F.length("_key"))
        .agg(F.expr("array_distinct(array(min(_key), max(_key))) AS _range"))
        .groupBy("id")
        .agg(F.expr("flatten(collect_list(_range)) AS key_ranges"))
    )
    return targets.join(ranges, "id", "left")


def key_at_zoom(zoom_column: str) -> Column:
    """Return the key :func:`resolve_supplied_keys` would produce at the zoom in ``zoom_column``."""
    eligible_keys = f"filter(key_ranges, key -> length(key) >= {zoom_column})"
    prefixes = (
        f"array_distinct(transform({eligible_keys}, key -> left(key, {zoom_column})))"
    )
    return F.expr(f"if(size({prefixes}) = 1, {prefixes}[0], NULL)")


def as_universe(
    keyed_targets: DataFrame, geo_column: str = "county", carry: Sequence[str] = ()
) -> DataFrame:
    """Project keyed targets to the universe schema, followed by the columns in ``carry``."""
    derived_columns = {
        "name": F.expr("concat(first_name, ' ', last_name)"),
        "geo": F.col(geo_column),
    }
    return keyed_targets.withColumns(derived_columns).select(
        *dict.fromkeys([*UNIVERSE_COLUMNS, *carry])
    )


def build_universe(
    targets: DataFrame,
    keys: DataFrame,
    geo_column: str = "county",
    condition: str | Column = DEFAULT_FILTER,
    max_zoom: int = DEFAULT_RULES.max_zoom,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned, filtered targets with their name, organizing geography and quadkey.

    Targets without a valid key are kept with a null ``quadkey``.
    """
    cleaned = clean_targets(targets, condition)
    return as_universe(with_supplied_keys(cleaned, keys, max_zoom), geo_column, carry)
