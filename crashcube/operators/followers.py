"""For each event, the latest other event that was still going on close to where it happened.

Events meet in cells of space and time.  Space is cut into cubes three times as wide as the reach; an
event is also filed in the neighbouring cubes it can reach into.  Time is cut at several widths, each
eight times the one before: an event is filed at the first width that holds its duration, so that even
one lasting years lies in two cells of time at most, and every event looks once at each width.

As that files an event many times, tasks get areas of many cells and file the events themselves.  Brief
events meet in areas a few cubes wide that hold some days; each event also goes to an area one cube wide
that holds all time, where only the few long ones can be followed.

Within a cell, candidates are tried from the latest start backwards, until one fits or none is going on
any more.  Areas are read one after another from sorted rows: memory follows the largest area.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.operators.density import EARTH_KM, chord, position, usable_place

#: Widths of time in microseconds: from eight hours to 3.7 years, then one that holds any duration.
WIDTHS = [8**k * 3_600_000_000 for k in range(1, 6)] + [1 << 62]
#: The longest duration of a brief event, which is also the time that an area of brief events holds, and such an area's cubes on each side.
BRIEF, ACROSS = WIDTHS[1], 4
#: Events for which candidates are tried, and rows of a result that are put together, at once.
AT_ONCE = 10_000
PLACE = ("x", "y", "z")


def _number(*parts: np.ndarray) -> np.ndarray:
    """A number for each combination of the parts; combinations that share one only cost time."""
    return reduce(lambda number, part: number * 1_000_003 + part, parts)


def _is_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    return pd.Series(values).isin(others).to_numpy()


def _meetings(reach: float, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each width of time: rows, the cells they meet in, and whether each is there to be followed or to look for others."""
    def cubes(which: np.ndarray, d: float) -> list[np.ndarray]:
        return [np.floor((rows[c].to_numpy()[which] + d) / (3 * reach)).astype(np.int64) for c in PLACE]

    area, start, end = (rows[c].to_numpy() for c in ("area", "start", "end"))
    earlier, later = (np.flatnonzero(rows[c].to_numpy()) for c in ("earlier", "later"))
    level = np.searchsorted(WIDTHS[:-1], (end - start)[earlier])
    for k in np.unique(level):
        own, width = earlier[level == k], WIDTHS[k]
        looking = later[_is_in(area[later], area[own])]
        looked_at = _number(area[looking], start[looking] // width, *cubes(looking, 0.0))
        first, last = [start[own] // width, *cubes(own, -reach)], [end[own] // width, *cubes(own, reach)]
        each, cell = np.arange(len(own)), area[own]
        for low, high in zip(first, last, strict=True):  # the next cell at most, in time and on each axis
            beyond = (high > low)[each]
            cell = np.append(_number(cell, low[each]), _number(cell, high[each])[beyond])
            each = np.append(each, each[beyond])
        met, looks = _is_in(cell, looked_at), _is_in(looked_at, cell)
        yield np.append(own[each[met]], looking[looks]), np.append(cell[met], looked_at[looks]), np.arange(met.sum() + looks.sum()) < met.sum()


def _followed(reach: float, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per event of `rows` that follows any other, for each width of time: the latest, by least id, then nearest."""
    for entries in _meetings(reach, rows):
        then, found, gap = _latest(reach, rows, *entries)
        for k in range(0, len(then), AT_ONCE):
            own, other = (rows.take(pa.array(x[k : k + AT_ONCE])) for x in (then, found))
            yield from pa.table({c: own[c] for c in ("id", "start", "end", *PLACE, "copies")} | {
                "earlier_id": other["id"], "earlier_start": other["start"], "away": pa.array(gap[k : k + AT_ONCE])}).to_batches()


def _latest(reach: float, rows: pa.Table, row: np.ndarray, cell: np.ndarray,
            earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that follow any earlier one in their cell, the latest such one, by least id, then nearest, and how far away it is."""
    start, end = (rows[c].to_numpy() for c in ("start", "end"))
    rank = pc.rank(rows["id"].combine_chunks(), sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int64)
    place = np.stack([rows[c].to_numpy() for c in PLACE], axis=1)
    order = np.lexsort((-rank[row], earlier, start[row], cell))  # at one instant later events come first: they follow none of it
    row, cell, is_earlier = row[order], cell[order], earlier[order]
    first, then = row[is_earlier], row[~is_earlier]
    ends, cells = end[first], cell[is_earlier]
    going_on = pd.Series(ends).groupby(cells).cummax().to_numpy()
    at = np.cumsum(is_earlier)[~is_earlier] - 1
    lowest = np.searchsorted(cells, cell[~is_earlier])

    found, gap = np.full(len(then), -1), np.full(len(then), np.inf)
    looking = np.flatnonzero(at >= lowest)
    for k in range(0, len(looking), AT_ONCE):
        open_ = looking[k : k + AT_ONCE]
        while len(open_):
            own, other = then[open_], at[open_]
            p = first[other]
            away = np.sqrt(np.sum((place[own] - place[p]) ** 2, axis=1))
            fits = (ends[other] >= start[own]) & (rank[own] != rank[p]) & (away <= reach) & (away < gap[open_])
            found[open_[fits]], gap[open_[fits]] = p[fits], away[fits]
            at[open_] -= 1
            open_ = open_[at[open_] >= lowest[open_]]
            following, held = first[at[open_]], found[open_]
            tied = (start[following] == start[held]) & (rank[following] == rank[held])
            open_ = open_[np.where(held >= 0, tied, going_on[at[open_]] >= start[then[open_]])]
    hit = found >= 0
    return then[hit], found[hit], gap[hit]


def _by_area(match: Callable[[pa.Table], Iterator[pa.RecordBatch]]):
    """Apply `match` to whole areas of rows that come sorted by area, in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            areas = batch["area"].to_numpy()
            if held and areas[-1] != last or not held and areas[0] != areas[-1]:
                cut = int(np.searchsorted(areas, areas[-1]))
                yield from match(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            held.append(batch)
            last = areas[-1]
        if held:
            yield from match(pa.Table.from_batches(held))

    return run


def _dealt(events: DataFrame, reach: float) -> DataFrame:
    """Events with each area they belong to: whether they may be followed there, and whether they look there for others."""
    brief = events.withColumn("brief", F.explode(F.array(F.lit(True), F.lit(False))))
    dealt = brief.withColumn("earlier", F.expr(f"end > start AND (end - start <= {BRIEF}) = brief"))
    slot, last = F.expr(f"IF(brief, start div {BRIEF}, 0)"), F.expr(f"IF(brief, IF(earlier, end, start) div {BRIEF}, 0)")
    dealt = dealt.withColumn("slot", F.explode(F.sequence(slot, last)))
    side = F.when(F.col("brief"), 3 * reach * ACROSS).otherwise(3 * reach)
    later = F.col("slot") == slot
    for c in PLACE:
        low, home, high = (F.floor((F.col(c) + d) / side) for d in (-reach, 0.0, reach))
        dealt = dealt.withColumn(f"c{c}", F.explode(F.when(F.col("earlier"), F.array_distinct(F.array(low, home, high))).otherwise(F.array(home))))
        later &= F.col(f"c{c}") == home
    area = F.xxhash64("brief", "slot", *[f"c{c}" for c in PLACE]).alias("area")  # areas that share a number only cost time
    return dealt.select(area, "earlier", later.alias("later"), *events.columns)


def latest_followed(events: DataFrame, id_col: str, start: str, end: str, lat: str, lng: str, reach_km: float) -> DataFrame:
    """(id, start_time, earlier_id, earlier_start, distance_km) of every row that follows another one.

    A row follows one of another id that started before it, had not ended when it started, and lies at most
    `reach_km` away on the sphere. Of several the latest counts, then the least id, then the nearest. Repeated
    rows are all returned. Rows without an id, start or usable place take no part; nothing follows a row without an end.
    """
    reach = chord(reach_km)
    begins, ends = F.unix_micros(start), F.unix_micros(end)
    placed = events.where(usable_place(lat, lng) & F.col(id_col).isNotNull() & F.col(start).isNotNull()).select(
        F.col(id_col).alias("id"), begins.alias("start"), F.greatest(begins, ends).alias("end"), *position(lat, lng))
    counted = placed.groupBy("id", "start", "end", *PLACE).agg(F.count("*").alias("copies"))
    best = _dealt(counted, reach).repartition("area").sortWithinPartitions("area").mapInArrow(
        _by_area(lambda rows: _followed(reach, rows)),
        "id string, start long, end long, x double, y double, z double, copies long, earlier_id string, earlier_start long, away double",
    ).groupBy("id", "start", "end", *PLACE, "copies").agg(F.min(F.struct(
        (-F.col("earlier_start")).alias("back"), "earlier_id", "away")).alias("best"))
    return best.select(
        "id", F.timestamp_micros("start").alias("start_time"), F.col("best.earlier_id").alias("earlier_id"),
        F.timestamp_micros(-F.col("best.back")).alias("earlier_start"),
        (2 * EARTH_KM * F.asin(F.col("best.away") / (2 * EARTH_KM))).alias("distance_km"),
        F.explode(F.expr("sequence(1, copies)")).alias("copy")).drop("copy")
