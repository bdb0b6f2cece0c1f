"""The grammar of the prose weather log, as column expressions.

An observation line reads, as one line::

    On 2020-03-14 07:53:00.0 at the weather station at the airport QABC the following
    weather conditions were noted: Temperature (F): 41.3, Wind Chill (F): 36.0,
    Humidity (%): 77.5, Pressure (in): 30.04, Visibility (miles): 6.0, Wind Direction: NW,
    Wind Speed (mph): 9.2, Precipitation (in): ~, Weather Condition: Light Rain

``~`` marks a missing value.  Two acceptance rules exist:

* ``OBSERVATION`` -- the whole line has exactly this wording and these field
  shapes; such a line becomes a typed observation.
* ``CONDITION`` -- looser: any run of letters, digits, spaces and ``~ . , : % - ( )``
  followed by ``, Weather Condition: `` and a condition; it feeds the condition
  dimension, so it can admit conditions no observation carries.

A condition is a possibly empty run of ASCII letters and spaces, or a lone ``~``;
it is kept exactly (case and spaces).  Patterns are Java regular expressions
anchored to the whole line (``\\z`` is the very end, so a trailing line break
does not pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field shapes of an observation line.
_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
_TIME = r"([0-9]{2}:[0-9]{2}:[0-9]{2})\.[0-9]"
_AIRPORT = r"([A-Z0-9]{4})"
_TEMPERATURE = r"(-?[0-9]{1,3}\.[0-9]|~)"
_VISIBILITY = r"([0-9]{1,3}\.[0-9]|~)"
_SHORT_READING = r"[-0-9.~]{1,6}"
_LONG_READING = r"[-0-9.~]{1,7}"
_DIRECTION = r"[A-Za-z ~]*"
_CONDITION = r"([A-Za-z ]*|~)"

OBSERVATION = (
    rf"^On {_DATE} {_TIME} at the weather station at the airport {_AIRPORT}"
    rf" the following weather conditions were noted:"
    rf" Temperature \(F\): {_TEMPERATURE},"
    rf" Wind Chill \(F\): {_SHORT_READING},"
    rf" Humidity \(%\): {_SHORT_READING},"
    rf" Pressure \(in\): {_LONG_READING},"
    rf" Visibility \(miles\): {_VISIBILITY},"
    rf" Wind Direction: {_DIRECTION},"
    rf" Wind Speed \(mph\): {_SHORT_READING},"
    rf" Precipitation \(in\): {_LONG_READING},"
    rf" Weather Condition: {_CONDITION}\z"
)

CONDITION = rf"^[A-Za-z0-9~.,: %()\-]*, Weather Condition: {_CONDITION}\z"

# The missing-value marker of numeric fields.
MISSING = "~"

# Captured fields of OBSERVATION, joined by a tab (no captured field can hold one).
_FIELDS = "$1 $2\t$3\t$4\t$5\t$6"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# One regular-expression pass both tests and extracts: a matching line is rewritten
# to MARK followed by its captures, any other line comes back unchanged.  So a line
# matched exactly when the result starts with MARK and the line itself did not.
MARK = "\u0001"


def null_marker(value: Column, marker: str = MISSING) -> Column:
    """The value, or null where it is the missing marker."""
    return F.nullif(value, F.lit(marker))


def _rewritten(line: Column, pattern: str, template: str) -> Column:
    return F.regexp_replace(line, pattern, MARK + template)


def _matched(rewritten: Column, line: Column) -> Column:
    return rewritten.startswith(MARK) & ~line.startswith(MARK)


def _typed(fields: Column) -> list[Column]:
    return [
        F.try_to_timestamp(F.get(fields, 0), F.lit(TIME_FORMAT)).alias("observed_at"),
        F.get(fields, 1).alias("airport_code"),
        null_marker(F.get(fields, 2)).try_cast("double").alias("temperature"),
        null_marker(F.get(fields, 3)).try_cast("double").alias("visibility"),
        F.get(fields, 4).alias("condition"),
    ]


def parse_observations(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the five observation fields, one row per line that fits the grammar.

    The expression is computed once per line in a projection; rows are emitted by
    a generator over a zero- or one-element array, so no filter can copy the
    regular expression into a second evaluation.
    """
    staged = df.select(*keep, F.col(line).alias("__line"),
                       _rewritten(F.col(line), OBSERVATION, _FIELDS).alias("__parts"))
    fields = F.split(F.substring("__parts", 2, 1 << 30), "\t", -1)
    one = F.when(_matched(F.col("__parts"), F.col("__line")), F.array(F.struct(*_typed(fields))))
    return staged.select(*keep, F.inline(one))


def parse_conditions(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``condition``, one row per line the looser condition rule accepts."""
    staged = df.select(*keep, F.col(line).alias("__line"), _rewritten(F.col(line), CONDITION, "$1").alias("__cond"))
    one = F.when(_matched(F.col("__cond"), F.col("__line")),
                 F.array(F.struct(F.substring("__cond", 2, 1 << 30).alias("condition"))))
    return staged.select(*keep, F.inline(one))


def quarantine_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """file_name, line_no, line, reason and condition_ok of every line without a usable observation.

    reason is ``grammar`` when the line does not fit the observation grammar and
    ``impossible_time`` when it fits but its date and time are not a real time;
    condition_ok tells whether the looser condition rule accepts the line.
    """
    staged = df.select("file_name", "line_no", F.col(line).alias("__line"),
                       _rewritten(F.col(line), OBSERVATION, _FIELDS).alias("__parts"),
                       _rewritten(F.col(line), CONDITION, "$1").alias("__cond"))
    fits = _matched(F.col("__parts"), F.col("__line"))
    observed_at = _typed(F.split(F.substring("__parts", 2, 1 << 30), "\t", -1))[0]
    reason = F.when(~fits, F.lit("grammar")).when(observed_at.isNull(), F.lit("impossible_time"))
    row = F.struct(F.col("file_name"), F.col("line_no"), F.col("__line").alias(line), reason.alias("reason"),
                   _matched(F.col("__cond"), F.col("__line")).alias("condition_ok"))
    return staged.select(F.inline(F.when(reason.isNotNull(), F.array(row))))
