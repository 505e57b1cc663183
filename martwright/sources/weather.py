"""Parse weather service responses: JSON with parallel arrays of dates and measures.

A response is accepted or rejected as a whole, because values cannot be aligned with dates if an
array is truncated. Its status is the first of these that applies:

``unreadable``       null, or not exactly one complete JSON object
``no_daily``         ``daily`` is neither an object nor a single-element array holding one
``bad_array``        an array is missing, or a measure is neither a number nor null
``unequal_lengths``  the four arrays differ in length
``bad_date``         a date is null, duplicated, or not a valid ``yyyy-MM-dd`` date
``ok``               none of the above
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    to_variant_object,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from martwright.functions.dates import parse_date

# Maps each daily measure's array in the response to its warehouse column name.
MEASURE_ARRAYS = {
    "temperature_2m_mean": "temp_c_mean",
    "precipitation_sum": "precip_mm",
    "snowfall_sum": "snow_mm",
}

STATUS_OK = "ok"

# ``daily`` may be an object or an array, so it is parsed as a variant and cast after unwrapping.
_DOCUMENT_SCHEMA = "struct<daily: variant>"
_DAILY_SCHEMA = "struct<time: array<string>, {}>".format(
    ", ".join(f"{name}: array<double>" for name in MEASURE_ARRAYS)
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_ARRAY_PATTERN = r"\AARRAY<(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>\z"


class UnusableWeatherError(ValueError):
    """Raised when a required weather response is missing, duplicated or invalid."""


def read_weather_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each whole JSON file as one payload row; ``city.json`` maps to site ``city``."""
    return spark.read.text(list(paths), wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.json(\.\w+)?$", "").alias("site"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return each site's ``status`` and, if valid, its ``days`` as an array of weather records."""
    documents_df = payloads_df.withColumns(
        {"seal": _body_sentinel(), "parsed": _parse_with_sentinel()}
    )
    document = get("parsed", 0)
    sentinel = get("parsed", 1)["daily"].try_cast("long")
    is_complete = (
        (size("parsed") == 2) & document.isNotNull() & (sentinel == col("seal"))
    )
    daily = coalesce(document["daily"], _parse_known_daily_fields())
    daily_df = documents_df.select(
        "site", is_complete.alias("complete"), daily.alias("daily")
    )
    daily_df = daily_df.withColumn("daily", _unwrap_singleton_array(col("daily")))

    typed_df = daily_df.select(
        "site",
        "complete",
        col("daily").try_cast("map<string, variant>").isNotNull().alias("is_object"),
        _has_valid_array_types(col("daily")).alias("has_arrays"),
        col("daily").try_cast(_DAILY_SCHEMA).alias("arrays"),
    ).withColumns(
        {
            "pickup_date": transform("arrays.time", parse_date),
            **{column: col("arrays")[name] for name, column in MEASURE_ARRAYS.items()},
        }
    )

    day_count = size("pickup_date")
    checks = {
        "unreadable": col("complete"),
        "no_daily": col("is_object"),
        "bad_array": col("has_arrays"),
        "unequal_lengths": reduce(
            and_, (size(c) == day_count for c in MEASURE_ARRAYS.values())
        ),
        "bad_date": size(array_distinct(array_compact("pickup_date"))) == day_count,
    }
    failures = [
        when(~check.eqNullSafe(True), status) for status, check in checks.items()
    ]
    days = arrays_zip("pickup_date", *MEASURE_ARRAYS.values())
    return typed_df.withColumn("status", coalesce(*failures, lit(STATUS_OK))).select(
        "site", "status", when(col("status") == STATUS_OK, days).alias("days")
    )


def explode_daily_weather(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per site and day, keeping the source units."""
    return parsed_df.select("site", inline_outer("days")).filter(
        isnotnull("pickup_date")
    )


def summarize_payload_coverage(parsed_df: DataFrame) -> DataFrame:
    """Return each site's status and, if valid, its date coverage and missing value count."""
    dates = col("days.pickup_date")
    null_counts = (
        array_size(F.filter(col("days")[c], isnull)) for c in MEASURE_ARRAYS.values()
    )
    return parsed_df.select(
        "site",
        "status",
        array_size("days").cast("long").alias("day_count"),
        array_min(dates).alias("first_day"),
        array_max(dates).alias("last_day"),
        sum(null_counts).cast("long").alias("missing_values"),
    )


def get_site_weather(
    payloads_df: DataFrame, site: str, required: bool = False
) -> DataFrame:
    """Return the daily weather for one site, or no rows if it has no valid response.

    If ``required``, raise ``UnusableWeatherError`` unless there is a single response and it is valid.
    """
    parsed_df = parse_payloads(payloads_df.filter(col("site") == site))
    if required:
        statuses = [row.status for row in parsed_df.select("status").take(2)]
        if statuses != [STATUS_OK]:
            reason = "repeated" if len(statuses) > 1 else next(iter(statuses), "absent")
            raise UnusableWeatherError(
                f"the weather response of site {site!r} is {reason}"
            )
    return explode_daily_weather(parsed_df).drop("site")


def _body_sentinel() -> Column:
    return xxhash64("body")


def _parse_with_sentinel() -> Column:
    """Parse ``[body, sentinel]`` as a JSON array.

    The parser ignores trailing content after a value, so the body is known to be exactly one JSON
    value only if the sentinel is parsed as the second element.
    """
    wrapped_json = concat(
        lit("["), "body", lit(',{"daily":'), _body_sentinel().cast("string"), lit("}]")
    )
    return from_json(wrapped_json, f"array<{_DOCUMENT_SCHEMA}>", _STRICT_JSON)


def _unwrap_singleton_array(variant: Column) -> Column:
    elements = variant.try_cast("array<variant>")
    return when(size(elements) == 1, get(elements, 0)).otherwise(variant)


def _parse_known_daily_fields() -> Column:
    """Reparse only the known fields of ``daily``, since a variant cannot hold duplicate keys."""
    fields = ", ".join(f"{name}: variant" for name in ("time", *MEASURE_ARRAYS))
    daily_json = from_json("body", "struct<daily: string>", _STRICT_JSON)["daily"]
    daily_structs = from_json(daily_json, f"array<struct<{fields}>>", _STRICT_JSON)
    return to_variant_object(daily_structs)


def _has_valid_array_types(daily: Column) -> Column:
    """Check the original JSON types, because a cast would also accept ``"1.5"`` or ``true``."""
    has_time_array = try_variant_get(daily, "$.time", "array<variant>").isNotNull()
    numeric_checks = (
        schema_of_variant(try_variant_get(daily, f"$.{name}", "variant")).rlike(
            _NUMERIC_ARRAY_PATTERN
        )
        for name in MEASURE_ARRAYS
    )
    return reduce(and_, numeric_checks, has_time_array)
