"""Cleaning recipes: raw trips to silver trips.

A recipe is a small frozen value: an ordered list of named rules, the name of the log
duration column, the calendar parts to add and the columns to keep.  One function,
:func:`to_silver`, applies any recipe as a single filter and projection, so the whole
recipe runs in one scan stage with no shuffle.  The same rules also drive the step-by-step
funnel and the reject quarantine, so the three can never disagree.

Recipes:

* ``SCHEDULED``   - the daily job: duration and distance rules, all raw columns kept,
  adds ``duration_minutes``, ``trip_duration`` and ``pickup_hour``.
* ``STRICT``      - the model and report table: completeness drop, every plausibility
  rule, eleven columns.
* ``EXPLORATORY`` - exploration: plausibility rules without the completeness drop,
  fifteen columns with locations, minutes and three calendar parts.
* ``PROFILING``   - rows for correlation and box statistics: the strict rules except the
  rate-code rule, all raw columns plus the log duration and calendar parts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import trips as tf

# Rule name -> Column builder.  "duration" reads the duration_minutes column that
# to_silver adds first.
RULES = {
    "complete": lambda: tf.complete(),
    "duration": lambda: tf.valid_duration("duration_minutes"),
    "distance": lambda: tf.valid_distance(),
    "passengers": lambda: tf.has_passengers(),
    "amounts": lambda: tf.non_negative("fare_amount", "total_amount"),
    "ratecode": lambda: tf.known_ratecode(),
}

STRICT_COLUMNS = (
    "trip_distance", "RatecodeID", "payment_type", "fare_amount", "tip_amount",
    "tolls_amount", "total_amount", "Airport_fee", "trip_duration", "pickup_hour", "month",
)

EXPLORATORY_COLUMNS = (
    "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "payment_type",
    "fare_amount", "tip_amount", "tolls_amount", "total_amount", "Airport_fee",
    "duration_minutes", "duration_log", "pickup_hour", "day_of_week", "month",
)


@dataclass(frozen=True)
class Recipe:
    """A cleaning recipe: ordered rules, derived columns and the columns kept."""

    name: str
    rules: tuple[str, ...]
    log_column: str
    calendar: tuple[str, ...]
    columns: tuple[str, ...] | None = None  # None keeps every input column plus derived

    def condition(self, upto: int | None = None) -> Column:
        """The conjunction of the first ``upto`` rules (all rules by default)."""
        chosen = self.rules if upto is None else self.rules[:upto]
        return reduce(lambda a, b: a & b, [RULES[r]() for r in chosen], F.lit(True))


SCHEDULED = Recipe("scheduled", ("duration", "distance"), "trip_duration", ("pickup_hour",))
STRICT = Recipe(
    "strict",
    ("complete", "duration", "distance", "passengers", "amounts", "ratecode"),
    "trip_duration",
    ("pickup_hour", "month"),
    STRICT_COLUMNS,
)
EXPLORATORY = Recipe(
    "exploratory",
    ("duration", "distance", "passengers", "amounts", "ratecode"),
    "duration_log",
    ("pickup_hour", "day_of_week", "month"),
    EXPLORATORY_COLUMNS,
)
PROFILING = Recipe(
    "profiling",
    ("complete", "duration", "distance", "passengers", "amounts"),
    "trip_duration",
    ("pickup_hour", "day_of_week", "month"),
)

RECIPES = {r.name: r for r in (SCHEDULED, STRICT, EXPLORATORY, PROFILING)}


def with_duration(df: DataFrame) -> DataFrame:
    """Adds ``duration_minutes`` from the pickup and dropoff times."""
    return df.withColumn("duration_minutes", tf.duration_minutes())


def to_silver(df: DataFrame, recipe: Recipe = STRICT) -> DataFrame:
    """Applies a recipe: one filter of all its rules, then the derived columns."""
    out = with_duration(df).where(recipe.condition())
    derived = {recipe.log_column: tf.log_duration("duration_minutes")}
    derived.update({p: tf.CALENDAR_PARTS[p]() for p in recipe.calendar})
    out = out.withColumns(derived)
    if recipe.columns is not None:
        out = out.select(*recipe.columns)
    return out


def first_failed_rule(recipe: Recipe = STRICT) -> Column:
    """Name of the first rule of ``recipe`` a row fails, null when it passes them all.

    Needs the ``duration_minutes`` column (see :func:`with_duration`).
    """
    reason = None
    for r in recipe.rules:
        failed = ~tf.holds(RULES[r]())
        reason = F.when(failed, F.lit(r)) if reason is None else reason.when(failed, F.lit(r))
    return reason


def rejects(df: DataFrame, recipe: Recipe = STRICT, column: str = "reject_rule") -> DataFrame:
    """Every input row that fails ``recipe``, unchanged, with the first rule it failed."""
    tagged = with_duration(df).withColumn(column, first_failed_rule(recipe))
    return tagged.where(F.col(column).isNotNull()).select(*df.columns, column)


def funnel(df: DataFrame, recipes: tuple[Recipe, ...] = (STRICT, SCHEDULED, EXPLORATORY)) -> DataFrame:
    """Rows left after each cumulative rule of each recipe, from one scan.

    One aggregate counts every prefix of every recipe in a single pass (partial counts per
    task, one row shuffled per task), then the counts are turned into rows
    ``recipe, step_no, rule, rows_after`` with step 0 = the input.
    """
    base = with_duration(df)
    aggs, labels = [], []
    for recipe in recipes:
        aggs.append(F.count(F.lit(1)).alias(f"{recipe.name}__0"))
        labels.append((recipe.name, 0, "input", f"{recipe.name}__0"))
        for i, rule in enumerate(recipe.rules, start=1):
            name = f"{recipe.name}__{i}"
            aggs.append(F.count_if(tf.holds(recipe.condition(i))).alias(name))
            labels.append((recipe.name, i, rule, name))
    counts = base.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("recipe"),
                F.lit(i).cast("int").alias("step_no"),
                F.lit(rule).alias("rule"),
                F.col(name).cast("bigint").alias("rows_after"),
            )
            for r, i, rule, name in labels
        ]
    )
    return counts.select(F.inline(rows))


# The same recipes in DuckDB SQL, used as an independent statement of the rules.
MINUTES_SQL = (
    "(epoch(date_trunc('second', tpep_dropoff_datetime))"
    " - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0"
)

RULES_SQL = {
    "complete": (
        "(RatecodeID IS NOT NULL AND store_and_fwd_flag IS NOT NULL"
        " AND congestion_surcharge IS NOT NULL AND NOT isnan(congestion_surcharge)"
        " AND Airport_fee IS NOT NULL AND NOT isnan(Airport_fee))"
    ),
    "duration": "(duration_minutes > 0 AND duration_minutes < 180)",
    "distance": "(trip_distance > 0 AND trip_distance < 200)",
    "passengers": "(passenger_count > 0)",
    "amounts": "(fare_amount >= 0 AND total_amount >= 0)",
    "ratecode": "(RatecodeID <= 5)",
}

CALENDAR_SQL = {
    "pickup_hour": "CAST(hour(tpep_pickup_datetime) AS INTEGER)",
    "day_of_week": "CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER)",
    "month": "CAST(month(tpep_pickup_datetime) AS INTEGER)",
}


def rules_sql(recipe: Recipe, upto: int | None = None) -> str:
    """The conjunction of a recipe's first ``upto`` rules in DuckDB SQL."""
    chosen = recipe.rules if upto is None else recipe.rules[:upto]
    return " AND ".join(RULES_SQL[r] for r in chosen) or "TRUE"


def silver_sql(recipe: Recipe, source: str = "taxi_trips") -> str:
    """A recipe as one DuckDB SELECT over ``source``."""
    derived = {recipe.log_column: "ln(1 + duration_minutes)"}
    derived.update({p: CALENDAR_SQL[p] for p in recipe.calendar})
    if recipe.columns is None:
        select = ", ".join(["*"] + [f"{e} AS {n}" for n, e in derived.items()])
    else:
        select = ", ".join(f"{derived[c]} AS {c}" if c in derived else c for c in recipe.columns)
    return (
        f"SELECT {select} FROM (SELECT *, {MINUTES_SQL} AS duration_minutes FROM {source}) AS raw"
        f" WHERE {rules_sql(recipe)}"
    )


SCHEDULED_SILVER_SQL = silver_sql(SCHEDULED)
STRICT_SILVER_SQL = silver_sql(STRICT)
EXPLORATORY_SILVER_SQL = silver_sql(EXPLORATORY)
PROFILING_ROWS_SQL = silver_sql(PROFILING)

STRICT_REJECTS_SQL = (
    "SELECT * EXCLUDE (duration_minutes), CASE "
    + " ".join(f"WHEN NOT coalesce({RULES_SQL[r]}, FALSE) THEN '{r}'" for r in STRICT.rules)
    + f" END AS reject_rule FROM (SELECT *, {MINUTES_SQL} AS duration_minutes FROM taxi_trips) AS raw"
    + f" WHERE NOT coalesce({rules_sql(STRICT)}, FALSE)"
)


def _funnel_sql(recipes: tuple[Recipe, ...]) -> str:
    parts = []
    for recipe in recipes:
        steps = [("input", "TRUE")] + [
            (rule, rules_sql(recipe, i)) for i, rule in enumerate(recipe.rules, start=1)
        ]
        for i, (rule, cond) in enumerate(steps):
            parts.append(
                f"SELECT '{recipe.name}' AS recipe, CAST({i} AS INTEGER) AS step_no, '{rule}' AS rule,"
                f" CAST(count_if(coalesce({cond}, FALSE)) AS BIGINT) AS rows_after FROM raw"
            )
    return (
        f"WITH raw AS (SELECT *, {MINUTES_SQL} AS duration_minutes FROM taxi_trips) "
        + " UNION ALL ".join(parts)
    )


RECIPE_FUNNEL_SQL = _funnel_sql((STRICT, SCHEDULED, EXPLORATORY))
