"""Schemas of the trip drops, prediction requests and prediction log, and layout checks.

``TRIP_LAYOUT`` is the current published yellow-taxi layout and the bronze layout every
drop is mapped to.  ``LEGACY_LAYOUT`` is the previous year's layout.  ``conform_trips``
maps any drop whose columns match a known layout onto ``TRIP_LAYOUT`` with Column
expressions only, so the mapping runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 20 columns of the current trip layout, in file order.
TRIP_LAYOUT = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

TRIP_COLUMNS = tuple(TRIP_LAYOUT.fieldNames())

# The previous year's layout: wider ids, instants, counts stored as doubles, a lower-case
# airport fee and no congestion-zone fee.
LEGACY_LAYOUT = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

# Columns a drop may lack because the charge did not exist yet; they become null.
OPTIONAL_TRIP_COLUMNS = ("cbd_congestion_fee",)

# The ten fields of a prediction request, with their types.
REQUEST_FIELDS = T.StructType(
    [
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
    ]
)

REQUEST_FIELD_NAMES = tuple(REQUEST_FIELDS.fieldNames())

# Raw prediction requests as the service receives them.
RAW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("api_user", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# One logged prediction.
PREDICTION_LOG_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType())]
    + list(REQUEST_FIELDS.fields)
    + [
        T.StructField("duration_log", T.DoubleType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

PREDICTION_LOG_COLUMNS = tuple(PREDICTION_LOG_SCHEMA.fieldNames())


def type_name(data_type: T.DataType) -> str:
    """Spark SQL name of a type in lower case: int, bigint, double, string, timestamp_ntz."""
    return data_type.simpleString()


def schema_report(found: T.StructType, expected: T.StructType = TRIP_LAYOUT) -> list[tuple]:
    """Compare a drop's stored schema with a layout, one entry per column of either side.

    Each entry is ``(column_name, expected_type, found_type, status)`` with status
    ``ok``, ``type_differs``, ``case_differs`` (names equal ignoring case), ``missing``
    (the drop lacks it) or ``unexpected`` (the layout lacks it).
    """
    found_by_name = {f.name: f for f in found.fields}
    found_by_lower: dict[str, list[T.StructField]] = {}
    for f in found.fields:
        found_by_lower.setdefault(f.name.lower(), []).append(f)
    matched: set[str] = set()
    rows = []
    for e in expected.fields:
        exp_type = type_name(e.dataType)
        if e.name in found_by_name:
            f = found_by_name[e.name]
            status = "ok" if f.dataType == e.dataType else "type_differs"
            rows.append((e.name, exp_type, type_name(f.dataType), status))
            matched.add(f.name)
            continue
        candidates = [f for f in found_by_lower.get(e.name.lower(), []) if f.name not in matched]
        if candidates:
            f = candidates[0]
            rows.append((e.name, exp_type, type_name(f.dataType), "case_differs"))
            matched.add(f.name)
        else:
            rows.append((e.name, exp_type, None, "missing"))
    for f in found.fields:
        if f.name not in matched:
            rows.append((f.name, None, type_name(f.dataType), "unexpected"))
    return rows


def require_columns(df: DataFrame, expected: T.StructType, what: str = "drop",
                    optional: tuple[str, ...] = ()) -> None:
    """Fail when ``df`` lacks a column of ``expected`` (exact names), apart from ``optional``."""
    present = set(df.columns)
    missing = [n for n in expected.fieldNames() if n not in present and n not in optional]
    if missing:
        raise ValueError(f"{what} is missing expected columns: {', '.join(missing)}")


def whole_number(c: Column, to: T.DataType = T.LongType()) -> Column:
    """A floating value as an integer type when it is finite and whole, else null."""
    return F.when((c % 1) == 0, c.try_cast(to))


def utc_wall_clock(c: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time without zone (TIMESTAMP_NTZ).

    Works from the epoch offset, so the session time zone and clock changes do not matter.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def _conform_column(df: DataFrame, target: T.StructField) -> Column:
    by_lower = {n.lower(): n for n in df.columns}
    name = target.name if target.name in df.columns else by_lower.get(target.name.lower())
    if name is None:
        return F.lit(None).cast(target.dataType).alias(target.name)
    source = df.schema[name].dataType
    c = F.col(name)
    if source == target.dataType:
        out = c
    elif isinstance(target.dataType, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        out = utc_wall_clock(c)
    elif isinstance(target.dataType, (T.LongType, T.IntegerType)) and isinstance(
        source, (T.DoubleType, T.FloatType, T.DecimalType)
    ):
        out = whole_number(c, target.dataType)
    else:
        out = c.try_cast(target.dataType)
    return out.alias(target.name)


def conform_trips(df: DataFrame, expected: T.StructType | None = None,
                  what: str = "drop") -> DataFrame:
    """Map a trip drop onto ``TRIP_LAYOUT``.

    ``expected`` is the layout the drop must follow (checked by exact name first, failing on
    a missing column); by default the drop is checked against ``TRIP_LAYOUT`` itself.
    Columns are then matched by name, ignoring case; integer ids are narrowed, whole-valued
    doubles become BIGINT (other values null), instants become UTC wall-clock times and
    absent optional charges become null.  Other values pass unchanged.
    """
    require_columns(df, expected or TRIP_LAYOUT, what,
                    optional=OPTIONAL_TRIP_COLUMNS if expected is None else ())
    return df.select(*[_conform_column(df, f) for f in TRIP_LAYOUT.fields])
