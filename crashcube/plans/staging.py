"""Staging: the accident columns the warehouse uses, and typed weather observations.

All of it is narrow (row-by-row) work inside one scan stage, with no shuffle.
Each log line costs one regular-expression pass, which both tests the grammar
and extracts the fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashcube.functions import weather_log as grammar
from crashcube.schemas import STAGED_ACCIDENT_COLUMNS


def stage_accidents(raw: DataFrame) -> DataFrame:
    """The eleven accident columns the warehouse needs, plus region, values unchanged."""
    return raw.select(*STAGED_ACCIDENT_COLUMNS)


def parse_weather(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observations from the lines that fit the whole observation grammar.

    Output: ``keep`` columns, then observed_at, airport_code, temperature,
    visibility, condition.  Repeated lines stay repeated.
    """
    return grammar.parse_observations(lines, line, keep)


def condition_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines that end in a valid condition under the looser rule, with that condition."""
    return grammar.parse_conditions(lines, line, keep)


def quarantine(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that yield no usable observation, with the reason.

    ``grammar``: the line does not fit the observation grammar (header, blank and
    junk lines included).  ``impossible_time``: it fits, but its date and time are
    not a real time.  ``condition_ok`` tells whether the looser condition rule
    still accepts the line.
    """
    return grammar.quarantine_lines(lines, line)
