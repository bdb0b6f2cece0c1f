"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each constant computes one query's full result over the raw input tables,
registered as views ``accident_reports``, ``zip_places`` and ``weather_log``.
They are written independently of the Spark plans -- the nearest observation,
for instance, is found by ranking every (accident, observation) pair of an
airport -- so a comparison of the two checks both.  Times are converted to UTC
wall-clock timestamps; distances are summed as decimals and returned as doubles.

Sketch-based counts are approximate and have no reference here; tests compare
them with the exact counts below within their error bound.  Generated keys are
open too, so queries returning them have no reference.
"""

from __future__ import annotations

# The whole-line observation rule and the looser condition rule (RE2 syntax).
OBSERVATION_RE = (
    r"^On ([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\.[0-9] at the weather station at the airport"
    r" ([A-Z0-9]{4}) the following weather conditions were noted: Temperature \(F\): (-?[0-9]{1,3}\.[0-9]|~),"
    r" Wind Chill \(F\): [-0-9.~]{1,6}, Humidity \(%\): [-0-9.~]{1,6}, Pressure \(in\): [-0-9.~]{1,7},"
    r" Visibility \(miles\): ([0-9]{1,3}\.[0-9]|~), Wind Direction: [A-Za-z ~]*, Wind Speed \(mph\): [-0-9.~]{1,6},"
    r" Precipitation \(in\): [-0-9.~]{1,7}, Weather Condition: ([A-Za-z ]*|~)$"
)
CONDITION_RE = r"^[A-Za-z0-9~.,: %()-]*, Weather Condition: ([A-Za-z ]*|~)$"

_O = OBSERVATION_RE
_C = CONDITION_RE

OBSERVATIONS_CTE = f"""
observations AS (
    SELECT file_name, line_no,
           try_strptime(regexp_extract(line, '{_O}', 1) || ' ' || regexp_extract(line, '{_O}', 2),
                        '%Y-%m-%d %H:%M:%S') AS observed_at,
           regexp_extract(line, '{_O}', 3) AS airport_code,
           TRY_CAST(NULLIF(regexp_extract(line, '{_O}', 4), '~') AS DOUBLE) AS temperature,
           TRY_CAST(NULLIF(regexp_extract(line, '{_O}', 5), '~') AS DOUBLE) AS visibility,
           regexp_extract(line, '{_O}', 6) AS condition
    FROM weather_log
    WHERE regexp_matches(line, '{_O}')
)"""

ACCIDENTS_CTE = """
accidents AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, id, timezone('UTC', start_time) AS start_time,
           timezone('UTC', end_time) AS end_time, distance, severity, street, zipcode,
           crossing, railway, stop, airport_code, region
    FROM accident_reports
)"""

# One observation per airport and instant: the least readings, nulls last.
INSTANTS_CTE = """
instants AS (
    SELECT airport_code, observed_at, temperature, visibility, condition FROM (
        SELECT *, row_number() OVER (PARTITION BY airport_code, observed_at
                                     ORDER BY temperature ASC NULLS LAST, visibility ASC NULLS LAST,
                                              condition ASC NULLS LAST) AS pick
        FROM observations WHERE observed_at IS NOT NULL)
    WHERE pick = 1
)"""

# Every accident against every observation of its airport; the smallest gap wins, then the earlier.
NEAREST_CTE = """
nearest AS (
    SELECT rid, observed_at, temperature, visibility, condition FROM (
        SELECT a.rid, i.observed_at, i.temperature, i.visibility, i.condition,
               row_number() OVER (PARTITION BY a.rid
                                  ORDER BY abs(CAST(floor(epoch(a.start_time)) AS BIGINT)
                                               - CAST(epoch(i.observed_at) AS BIGINT)),
                                           i.observed_at) AS pick
        FROM accidents a JOIN instants i ON a.airport_code = i.airport_code
        WHERE a.start_time IS NOT NULL)
    WHERE pick = 1
)"""

TEMPERATURE_ID = """CASE WHEN {v} >= -128 AND {v} < 14 THEN 0 WHEN {v} >= 14 AND {v} < 32 THEN 1
     WHEN {v} >= 32 AND {v} < 59 THEN 2 WHEN {v} >= 59 AND {v} < 75 THEN 3
     WHEN {v} >= 75 AND {v} < 127 THEN 4 ELSE 5 END"""
VISIBILITY_ID = """CASE WHEN {v} >= 0 AND {v} < 2 THEN 0 WHEN {v} >= 2 AND {v} < 4 THEN 1
     WHEN {v} >= 4 AND {v} < 6 THEN 2 WHEN {v} >= 6 AND {v} < 8 THEN 3
     WHEN {v} >= 8 AND {v} < 127 THEN 4 ELSE 5 END"""
TEMPERATURE_DESCRIPTIONS = ("(VALUES (0, 'Frosty'), (1, 'Cold'), (2, 'Warm'), (3, 'Optimal'), (4, 'Hot'),"
                            " (5, 'Unknown')) AS t(temperature_id, description)")

CONDITIONS_CTE = f"""
conditions AS (
    SELECT DISTINCT regexp_extract(line, '{_C}', 1) AS Description
    FROM weather_log WHERE regexp_matches(line, '{_C}')
    UNION SELECT 'Unknown'
)"""

LOCATIONS_CTE = """
locations AS (
    SELECT DISTINCT g.zipcode AS Zipcode, a.airport_code AS AirportCode, g.city AS City, g.county AS County,
           g.state AS State, g.country AS Country, a.street AS Street
    FROM accident_reports a JOIN zip_places g ON a.region = g.region AND a.zipcode = g.zipcode
)"""

CONTRIBUTIONS_CTE = f"""
contributions AS (
    SELECT a.rid, a.id, a.distance, a.severity AS Severity, d.TimeId,
           l.Zipcode, l.AirportCode, l.City, l.County, l.State, l.Country, l.Street,
           4 * CAST(NOT a.crossing AS INTEGER) + 2 * CAST(NOT a.railway AS INTEGER)
             + CAST(NOT a.stop AS INTEGER) AS SurroundingId,
           {TEMPERATURE_ID.format(v='n.temperature')} AS TemperatureId,
           {VISIBILITY_ID.format(v='n.visibility')} AS VisibilityId,
           c.Description AS Condition
    FROM accidents a
    LEFT JOIN nearest n ON a.rid = n.rid
    JOIN conditions c ON coalesce(n.condition, 'Unknown') = c.Description
    JOIN locations l ON a.zipcode = l.Zipcode AND a.street = l.Street
    CROSS JOIN LATERAL (SELECT CAST(unnest(generate_series(CAST(a.start_time AS DATE), CAST(a.end_time AS DATE),
                                                           INTERVAL 1 DAY)) AS DATE) AS TimeId) d
    WHERE a.crossing IS NOT NULL AND a.railway IS NOT NULL AND a.stop IS NOT NULL
      AND a.start_time IS NOT NULL AND a.end_time IS NOT NULL
)"""

EXACT_SUM = "CAST(sum(CAST({c} AS DECIMAL(38, 10))) AS DOUBLE)"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_MATCH = _with(OBSERVATIONS_CTE, ACCIDENTS_CTE, INSTANTS_CTE, NEAREST_CTE)
_FACT = _with(OBSERVATIONS_CTE, ACCIDENTS_CTE, INSTANTS_CTE, NEAREST_CTE, CONDITIONS_CTE, LOCATIONS_CTE,
              CONTRIBUTIONS_CTE)

PARSED_OBSERVATIONS_SQL = _with(OBSERVATIONS_CTE) + """
SELECT observed_at, airport_code, temperature, visibility, condition FROM observations"""

CONDITION_LINES_SQL = f"""
SELECT file_name, line_no, regexp_extract(line, '{_C}', 1) AS condition
FROM weather_log WHERE regexp_matches(line, '{_C}')"""

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line_no, line,
       CASE WHEN NOT regexp_matches(line, '{_O}') THEN 'grammar' ELSE 'impossible_time' END AS reason,
       regexp_matches(line, '{_C}') AS condition_ok
FROM weather_log
WHERE NOT regexp_matches(line, '{_O}')
   OR try_strptime(regexp_extract(line, '{_O}', 1) || ' ' || regexp_extract(line, '{_O}', 2),
                   '%Y-%m-%d %H:%M:%S') IS NULL"""

OBSERVATION_BANDS_SQL = _with(OBSERVATIONS_CTE) + f"""
SELECT airport_code, observed_at, temperature, visibility,
       CAST({TEMPERATURE_ID.format(v='temperature')} AS BIGINT) AS temperature_id,
       CAST({VISIBILITY_ID.format(v='visibility')} AS BIGINT) AS visibility_id
FROM observations"""

PREVIOUS_NEXT_OBSERVATIONS_SQL = _with(OBSERVATIONS_CTE) + """
SELECT airport_code, observed_at,
       coalesce(lag(observed_at) OVER w, TIMESTAMP '1970-01-01 00:00:00') AS previous_at,
       coalesce(lead(observed_at) OVER w, TIMESTAMP '1970-01-01 00:00:00') AS next_at
FROM observations WHERE observed_at IS NOT NULL
WINDOW w AS (PARTITION BY airport_code ORDER BY observed_at)"""

ORDERED_OBSERVATIONS_SQL = _with(OBSERVATIONS_CTE) + """
SELECT CAST(rank() OVER (ORDER BY airport_code ASC NULLS FIRST, observed_at ASC NULLS FIRST) AS BIGINT) AS position,
       airport_code, observed_at, temperature, visibility, condition
FROM observations"""

OBSERVATION_GAPS_SQL = _with(OBSERVATIONS_CTE) + """,
timed AS (SELECT * FROM observations WHERE observed_at IS NOT NULL),
steps AS (
    SELECT airport_code,
           CAST(epoch(observed_at) - epoch(lag(observed_at) OVER (PARTITION BY airport_code ORDER BY observed_at))
                AS BIGINT) AS gap
    FROM (SELECT DISTINCT airport_code, observed_at FROM timed)
)
SELECT t.airport_code, t.observations, t.instants, t.first_at, t.last_at, g.max_gap_seconds
FROM (SELECT airport_code, count(*) AS observations, count(DISTINCT observed_at) AS instants,
             min(observed_at) AS first_at, max(observed_at) AS last_at
      FROM timed GROUP BY airport_code) t
JOIN (SELECT airport_code, max(gap) AS max_gap_seconds FROM steps GROUP BY airport_code) g
  ON t.airport_code = g.airport_code"""

DUPLICATE_OBSERVATIONS_SQL = _with(OBSERVATIONS_CTE) + """
SELECT airport_code, observed_at, count(*) AS observations,
       (SELECT count(*) FROM (SELECT DISTINCT temperature, visibility, condition FROM observations o2
                              WHERE o2.airport_code = o.airport_code AND o2.observed_at = o.observed_at)) AS readings
FROM observations o WHERE observed_at IS NOT NULL
GROUP BY airport_code, observed_at HAVING count(*) >= 2"""

NEAREST_WEATHER_SQL = _MATCH + """
SELECT a.id, a.airport_code, a.start_time, n.observed_at, n.temperature, n.visibility, n.condition
FROM accidents a LEFT JOIN nearest n ON a.rid = n.rid"""

ACCIDENT_WEATHER_BANDS_SQL = _MATCH + f"""
SELECT a.id, n.temperature, n.visibility, coalesce(n.condition, 'Unknown') AS condition,
       CAST({TEMPERATURE_ID.format(v='n.temperature')} AS BIGINT) AS temperature_id,
       CAST({VISIBILITY_ID.format(v='n.visibility')} AS BIGINT) AS visibility_id
FROM accidents a LEFT JOIN nearest n ON a.rid = n.rid"""

ACCIDENTS_WITHOUT_WEATHER_SQL = _MATCH + """
SELECT DISTINCT a.id, a.airport_code, a.start_time,
       CASE WHEN a.airport_code IS NULL THEN 'no_airport' WHEN a.start_time IS NULL THEN 'no_start'
            ELSE 'no_observations' END AS reason
FROM accidents a LEFT JOIN nearest n ON a.rid = n.rid
WHERE n.rid IS NULL"""

WEATHER_MATCH_DISTANCE_SQL = _MATCH + """
SELECT airport_code, count(n.rid) AS matched, count(*) - count(n.rid) AS unmatched,
       max(abs(CAST(floor(epoch(a.start_time)) AS BIGINT) - CAST(epoch(n.observed_at) AS BIGINT))) AS max_gap_seconds,
       count(*) FILTER (WHERE n.rid IS NOT NULL AND abs(CAST(floor(epoch(a.start_time)) AS BIGINT)
                                                      - CAST(epoch(n.observed_at) AS BIGINT)) <= 3600) AS within_hour
FROM accidents a LEFT JOIN nearest n ON a.rid = n.rid
GROUP BY airport_code HAVING count(n.rid) > 0"""

STAGED_ACCIDENTS_SQL = """
SELECT id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, distance, severity,
       street, zipcode, crossing, railway, stop, airport_code, region
FROM accident_reports"""

GEOGRAPHY_ROWS_SQL = """
SELECT zipcode, city, county, state, country, timezone, region FROM zip_places
WHERE region IN ('Central', 'Eastern', 'Mountain', 'Pacific')"""

SURROUNDING_KEYS_SQL = """
SELECT id, crossing, railway, stop,
       CAST(4 * CAST(NOT crossing AS INTEGER) + 2 * CAST(NOT railway AS INTEGER) + CAST(NOT stop AS INTEGER)
            AS BIGINT) AS surrounding_id
FROM accident_reports WHERE crossing IS NOT NULL AND railway IS NOT NULL AND stop IS NOT NULL"""

REGIONAL_ZIP_MATCHES_SQL = """
SELECT a.id, a.region, a.zipcode, a.street, a.airport_code, g.city, g.county, g.state, g.country
FROM accident_reports a JOIN zip_places g ON a.region = g.region AND a.zipcode = g.zipcode"""

ACCIDENT_LOCATIONS_SQL = _with(LOCATIONS_CTE) + """
SELECT a.id, a.zipcode, a.street, l.AirportCode AS airport_code, l.City AS city, l.County AS county,
       l.State AS state, l.Country AS country
FROM accident_reports a JOIN locations l ON a.zipcode = l.Zipcode AND a.street = l.Street"""

ACCIDENT_DATE_BOUNDS_SQL = """
SELECT min(CAST(timezone('UTC', start_time) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', end_time) AS DATE)) AS last_day
FROM accident_reports"""

ACCIDENT_DAYS_SQL = """
SELECT a.id, d.day
FROM accident_reports a
CROSS JOIN LATERAL (SELECT CAST(unnest(generate_series(CAST(timezone('UTC', a.start_time) AS DATE),
                                                       CAST(timezone('UTC', a.end_time) AS DATE),
                                                       INTERVAL 1 DAY)) AS DATE) AS day) d
WHERE a.start_time IS NOT NULL AND a.end_time IS NOT NULL"""

MULTI_DAY_ACCIDENTS_SQL = """
SELECT id, start_time, end_time, CAST(date_diff('day', CAST(start_time AS DATE), CAST(end_time AS DATE)) + 1
                                      AS INTEGER) AS days
FROM (SELECT DISTINCT id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time
      FROM accident_reports WHERE start_time IS NOT NULL AND end_time IS NOT NULL)
WHERE CAST(end_time AS DATE) > CAST(start_time AS DATE)"""

REPEATED_REPORT_IDS_SQL = """
SELECT c.id, c.copies, v.versions
FROM (SELECT id, count(*) AS copies FROM accident_reports GROUP BY id HAVING count(*) >= 2) c
JOIN (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM accident_reports) GROUP BY id) v
  ON c.id = v.id"""

GEOGRAPHY_DUPLICATES_SQL = """
SELECT r.region, r.zipcode, r.rows, v.versions
FROM (SELECT region, zipcode, count(*) AS rows FROM zip_places WHERE zipcode IS NOT NULL
      GROUP BY region, zipcode HAVING count(*) >= 2) r
JOIN (SELECT region, zipcode, count(*) AS versions
      FROM (SELECT DISTINCT region, zipcode, city, county, state, country, timezone FROM zip_places
            WHERE zipcode IS NOT NULL)
      GROUP BY region, zipcode) v
  ON r.region = v.region AND r.zipcode = v.zipcode"""

ZIPCODE_REGION_CONFLICTS_SQL = """
SELECT zipcode, count(DISTINCT region) AS regions, list_sort(list(DISTINCT region)) AS region_list,
       count(DISTINCT city) AS cities
FROM zip_places WHERE zipcode IS NOT NULL
GROUP BY zipcode HAVING count(DISTINCT region) >= 2"""

UNKNOWN_ZIPCODES_SQL = """
SELECT zipcode, count(DISTINCT id) AS accidents, count(*) AS rows
FROM accident_reports a
WHERE zipcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zip_places g WHERE g.zipcode = a.zipcode)
GROUP BY zipcode"""

REGION_MISMATCHED_ACCIDENTS_SQL = """
SELECT DISTINCT a.id, a.region, a.zipcode, k.known_regions
FROM accident_reports a
JOIN (SELECT zipcode, list_sort(list(DISTINCT region)) AS known_regions FROM zip_places
      WHERE zipcode IS NOT NULL GROUP BY zipcode) k ON a.zipcode = k.zipcode
WHERE NOT list_contains(k.known_regions, a.region)"""

STATION_COVERAGE_SQL = _with(OBSERVATIONS_CTE) + """
SELECT o.airport_code, o.day, o.observations, o.instants, coalesce(a.accidents, 0) AS accidents
FROM (SELECT airport_code, CAST(observed_at AS DATE) AS day, count(*) AS observations,
             count(DISTINCT observed_at) AS instants
      FROM observations WHERE observed_at IS NOT NULL GROUP BY 1, 2) o
LEFT JOIN (SELECT airport_code, CAST(timezone('UTC', start_time) AS DATE) AS day, count(DISTINCT id) AS accidents
           FROM accident_reports WHERE airport_code IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2) a
  ON o.airport_code = a.airport_code AND o.day = a.day"""

LOCATION_FANOUT_SQL = _with(LOCATIONS_CTE) + """
SELECT f.zipcode, f.street, f.locations, coalesce(a.accidents, 0) AS accidents
FROM (SELECT Zipcode AS zipcode, Street AS street, count(*) AS locations FROM locations
      WHERE Zipcode IS NOT NULL AND Street IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) f
LEFT JOIN (SELECT zipcode, street, count(DISTINCT id) AS accidents FROM accident_reports GROUP BY 1, 2) a
  ON f.zipcode = a.zipcode AND f.street = a.street"""

FACT_EXCLUSIONS_SQL = _with(LOCATIONS_CTE) + """
SELECT id, start_time, end_time, reason FROM (
    SELECT a.id, timezone('UTC', a.start_time) AS start_time, timezone('UTC', a.end_time) AS end_time,
           CASE WHEN a.crossing IS NULL OR a.railway IS NULL OR a.stop IS NULL THEN 'null_flag'
                WHEN a.zipcode IS NULL OR a.street IS NULL
                     OR NOT EXISTS (SELECT 1 FROM locations l WHERE l.Zipcode = a.zipcode AND l.Street = a.street)
                     THEN 'no_location'
                WHEN a.start_time IS NULL OR a.end_time IS NULL THEN 'null_time'
                WHEN CAST(timezone('UTC', a.end_time) AS DATE) < CAST(timezone('UTC', a.start_time) AS DATE)
                     THEN 'reversed'
           END AS reason
    FROM accident_reports a)
WHERE reason IS NOT NULL"""

WEATHER_CONDITION_VARIANTS_SQL = _with(CONDITIONS_CTE) + """
SELECT lower(trim(Description)) AS normal, count(*) AS variants, list_sort(list(Description)) AS texts
FROM conditions GROUP BY 1 HAVING count(*) >= 2"""

TIME_DIMENSION_SQL = """
SELECT d AS TimeId, CAST(year(d) AS SMALLINT) AS Year, CAST(month(d) AS SMALLINT) AS Month,
       CAST(day(d) AS SMALLINT) AS Day, strftime(d, '%a') AS DayOfWeek
FROM (SELECT CAST(unnest(generate_series(min(CAST(timezone('UTC', start_time) AS DATE)),
                                         max(CAST(timezone('UTC', end_time) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS d
      FROM accident_reports)"""

SURROUNDING_DIMENSION_SQL = """
SELECT m.SurroundingId, m.Crossing, m.Railway, m.Stop, count(a.id) AS accident_rows
FROM (VALUES (0, true, true, true), (1, true, true, false), (2, true, false, true), (3, true, false, false),
             (4, false, true, true), (5, false, true, false), (6, false, false, true), (7, false, false, false))
     AS m(SurroundingId, Crossing, Railway, Stop)
LEFT JOIN (SELECT id, crossing, railway, stop FROM accident_reports) a
  ON a.crossing = m.Crossing AND a.railway = m.Railway AND a.stop = m.Stop
GROUP BY ALL"""

TEMPERATURE_DIMENSION_SQL = _with(OBSERVATIONS_CTE) + f"""
SELECT m.TemperatureId, m.MinimumTemperature, m.MaximumTemperature, m.Description,
       count(o.band) AS observation_rows
FROM (VALUES (0, -128, 14, 'Frosty'), (1, 14, 32, 'Cold'), (2, 32, 59, 'Warm'), (3, 59, 75, 'Optimal'),
             (4, 75, 127, 'Hot'), (5, NULL, NULL, 'Unknown'))
     AS m(TemperatureId, MinimumTemperature, MaximumTemperature, Description)
LEFT JOIN (SELECT {TEMPERATURE_ID.format(v='temperature')} AS band FROM observations) o ON o.band = m.TemperatureId
GROUP BY ALL"""

VISIBILITY_DIMENSION_SQL = _with(OBSERVATIONS_CTE) + f"""
SELECT m.VisibilityId, m.MinimumDistance, m.MaximumDistance, m.Description, count(o.band) AS observation_rows
FROM (VALUES (0, 0, 2, 'Terrible'), (1, 2, 4, 'Bad'), (2, 4, 6, 'Average'), (3, 6, 8, 'Good'),
             (4, 8, 127, 'Excellent'), (5, NULL, NULL, 'Unknown'))
     AS m(VisibilityId, MinimumDistance, MaximumDistance, Description)
LEFT JOIN (SELECT {VISIBILITY_ID.format(v='visibility')} AS band FROM observations) o ON o.band = m.VisibilityId
GROUP BY ALL"""

EXACT_ACCIDENTS_BY_DAY_SQL = _FACT + f"""
SELECT TimeId AS time_id, count(DISTINCT id) AS accidents, {EXACT_SUM.format(c='distance')} AS distance
FROM contributions GROUP BY TimeId"""

EXACT_ACCIDENTS_BY_TEMPERATURE_BAND_SQL = _FACT + f"""
SELECT CAST(c.TemperatureId AS BIGINT) AS temperature_id, t.description, count(DISTINCT c.id) AS accidents,
       {EXACT_SUM.format(c='c.distance')} AS distance
FROM contributions c JOIN {TEMPERATURE_DESCRIPTIONS} ON c.TemperatureId = t.temperature_id
GROUP BY 1, 2"""

EXACT_TOTAL_ACCIDENTS_SQL = _FACT + f"""
SELECT count(DISTINCT id) AS accidents, {EXACT_SUM.format(c='distance')} AS distance,
       count(DISTINCT rid) AS reports
FROM contributions"""

TOP_STREETS_SQL = _FACT + f"""
SELECT rank, zipcode, street, accidents, distance FROM (
    SELECT CAST(rank() OVER (ORDER BY accidents DESC) AS INTEGER) AS rank, * FROM (
        SELECT Zipcode AS zipcode, Street AS street, count(DISTINCT id) AS accidents,
               {EXACT_SUM.format(c='distance')} AS distance
        FROM contributions GROUP BY 1, 2))
WHERE rank <= 20"""

CONDITION_MEMBER_USAGE_SQL = _FACT + """
SELECT m.Description AS description, coalesce(o.n, 0) AS observations, coalesce(a.n, 0) AS accidents
FROM conditions m
LEFT JOIN (SELECT condition, count(*) AS n FROM observations GROUP BY 1) o ON o.condition = m.Description
LEFT JOIN (SELECT Condition, count(DISTINCT id) AS n FROM contributions GROUP BY 1) a ON a.Condition = m.Description"""

WAREHOUSE_ROW_COUNTS_SQL = _FACT + """
SELECT 'Accident' AS table_name, count(*) AS row_count FROM (
    SELECT DISTINCT TimeId, Zipcode, AirportCode, City, County, State, Country, Street, SurroundingId, Severity,
           TemperatureId, VisibilityId, Condition FROM contributions)
UNION ALL SELECT 'Time', count(*) FROM (
    SELECT unnest(generate_series(min(CAST(start_time AS DATE)), max(CAST(end_time AS DATE)), INTERVAL 1 DAY))
    FROM accidents)
UNION ALL SELECT 'Location', count(*) FROM locations
UNION ALL SELECT 'Surrounding', 8
UNION ALL SELECT 'Temperature', 6
UNION ALL SELECT 'Visibility', 6
UNION ALL SELECT 'WeatherCondition', count(*) FROM conditions"""

# Reference SQL by query name.
CONDITION_RATES_SQL = _MATCH + """,
near AS (
    SELECT *, lag(observed_at) OVER w AS before, lead(observed_at) OVER w AS after,
           min(observed_at) OVER (PARTITION BY airport_code) AS first_at, max(observed_at) OVER (PARTITION BY airport_code) AS last_at
    FROM instants WINDOW w AS (PARTITION BY airport_code ORDER BY observed_at)
),
hours AS (
    SELECT condition, sum(epoch(coalesce(after, observed_at)) - epoch(coalesce(before, observed_at))) / 7200 AS hours FROM near GROUP BY condition
),
counted AS (
    SELECT n.condition, count(DISTINCT a.id) AS accidents
    FROM accidents a JOIN nearest n ON a.rid = n.rid JOIN (SELECT DISTINCT airport_code, first_at, last_at FROM near) s ON a.airport_code = s.airport_code
    WHERE date_trunc('second', a.start_time) BETWEEN s.first_at AND s.last_at GROUP BY n.condition
)
SELECT h.condition, coalesce(c.accidents, 0) AS accidents, h.hours,
       CASE WHEN h.hours > 0 THEN 1000 * coalesce(c.accidents, 0) / h.hours END AS rate
FROM hours h LEFT JOIN counted c ON h.condition = c.condition"""

STALE_MATCHES_SQL = _MATCH + """,
gaps AS (
    SELECT a.*, abs(CAST(floor(epoch(a.start_time)) AS BIGINT) - CAST(epoch(n.observed_at) AS BIGINT)) AS gap
    FROM accidents a JOIN nearest n ON a.rid = n.rid
)
SELECT airport_code, year(start_time) AS year, month(start_time) AS month, count(DISTINCT id) FILTER (WHERE gap > 86400) AS stale,
       count(DISTINCT id) AS matched, max(gap) AS max_gap_seconds
FROM gaps GROUP BY ALL"""

CONDITIONS_BY_HOUR_SQL = _MATCH + """
SELECT coalesce(n.condition, 'Unknown') AS condition, hour(a.start_time) AS hour, count(DISTINCT a.id) AS accidents
FROM accidents a LEFT JOIN nearest n ON a.rid = n.rid GROUP BY ALL"""

REGIONS_AND_SEVERITIES_SQL = _FACT + """,
regions AS (
    SELECT DISTINCT g.region, g.zipcode AS Zipcode, a.airport_code AS AirportCode, g.city AS City, g.county AS County,
           g.state AS State, g.country AS Country, a.street AS Street
    FROM accident_reports a JOIN zip_places g ON a.region = g.region AND a.zipcode = g.zipcode
)
SELECT r.region, c.Severity AS severity, count(DISTINCT c.id) AS accidents, """ + EXACT_SUM.format(c="c.distance") + """ AS distance
FROM contributions c JOIN regions r ON c.Zipcode = r.Zipcode AND c.Street = r.Street AND c.AirportCode IS NOT DISTINCT FROM r.AirportCode
 AND c.City IS NOT DISTINCT FROM r.City AND c.County IS NOT DISTINCT FROM r.County AND c.State IS NOT DISTINCT FROM r.State
 AND c.Country IS NOT DISTINCT FROM r.Country
GROUP BY ALL"""

SECONDARY_ACCIDENTS_SQL = """
WITH places AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, id, timezone('UTC', start_time) AS s, timezone('UTC', end_time) AS e,
           radians(start_lat) AS lat, radians(start_lng) AS lng
    FROM accident_reports
    WHERE start_time IS NOT NULL AND abs(start_lat) <= 90 AND abs(start_lng) <= 180
), pairs AS (
    SELECT q.rid, q.id, q.s, p.id AS earlier_id, p.s AS earlier_start,
           2 * 6371 * asin(least(1, sqrt(pow(sin((p.lat - q.lat) / 2), 2)
                                         + cos(p.lat) * cos(q.lat) * pow(sin((p.lng - q.lng) / 2), 2)))) AS km
    FROM places q JOIN places p ON p.s < q.s AND p.e >= q.s AND p.id <> q.id
)
SELECT id, s AS start_time, earlier_id, earlier_start, km AS distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY earlier_start DESC, earlier_id, km) AS pick
      FROM pairs WHERE km <= 3)
WHERE pick = 1"""

COUNTY_PEAKS_SQL = """
WITH active AS MATERIALIZED (
    SELECT DISTINCT g.state, g.county, a.id, timezone('UTC', a.start_time) AS s, timezone('UTC', a.end_time) AS e
    FROM accident_reports a JOIN zip_places g ON a.region = g.region AND a.zipcode = g.zipcode
    WHERE a.start_time <= a.end_time
), counts AS (
    SELECT i.state, i.county, i.s, count(DISTINCT r.id) AS n
    FROM (SELECT DISTINCT state, county, s FROM active) i
    JOIN active r ON r.state IS NOT DISTINCT FROM i.state AND r.county IS NOT DISTINCT FROM i.county
                 AND i.s BETWEEN r.s AND r.e
    GROUP BY ALL
), peaks AS (
    SELECT state, county, n, s, row_number() OVER (PARTITION BY state, county ORDER BY n DESC, s) AS pick FROM counts
)
SELECT p.state, p.county, p.n AS peak, p.s AS peak_time, t.accidents
FROM peaks p JOIN (SELECT state, county, count(DISTINCT id) AS accidents FROM active GROUP BY ALL) t
  ON t.state IS NOT DISTINCT FROM p.state AND t.county IS NOT DISTINCT FROM p.county
WHERE pick = 1"""


REFERENCE_SQL = {
    "accident_rate_by_condition": CONDITION_RATES_SQL,
    "stale_observation_matches": STALE_MATCHES_SQL,
    "condition_by_hour": CONDITIONS_BY_HOUR_SQL,
    "accidents_by_region_and_severity": REGIONS_AND_SEVERITIES_SQL,
    "parse_weather_log": PARSED_OBSERVATIONS_SQL,
    "weather_condition_lines": CONDITION_LINES_SQL,
    "weather_line_quarantine": QUARANTINED_LINES_SQL,
    "observation_bands": OBSERVATION_BANDS_SQL,
    "weather_previous_next": PREVIOUS_NEXT_OBSERVATIONS_SQL,
    "ordered_weather_series": ORDERED_OBSERVATIONS_SQL,
    "observation_gaps": OBSERVATION_GAPS_SQL,
    "duplicate_observations": DUPLICATE_OBSERVATIONS_SQL,
    "nearest_weather_per_accident": NEAREST_WEATHER_SQL,
    "accident_weather_bands": ACCIDENT_WEATHER_BANDS_SQL,
    "accidents_without_weather": ACCIDENTS_WITHOUT_WEATHER_SQL,
    "weather_match_distance": WEATHER_MATCH_DISTANCE_SQL,
    "stage_accident_reports": STAGED_ACCIDENTS_SQL,
    "read_geography": GEOGRAPHY_ROWS_SQL,
    "accident_surrounding_key": SURROUNDING_KEYS_SQL,
    "regional_zip_match": REGIONAL_ZIP_MATCHES_SQL,
    "accident_location_lookup": ACCIDENT_LOCATIONS_SQL,
    "accident_date_bounds": ACCIDENT_DATE_BOUNDS_SQL,
    "accident_days": ACCIDENT_DAYS_SQL,
    "multi_day_accidents": MULTI_DAY_ACCIDENTS_SQL,
    "repeated_report_ids": REPEATED_REPORT_IDS_SQL,
    "geography_duplicates": GEOGRAPHY_DUPLICATES_SQL,
    "zipcode_region_conflicts": ZIPCODE_REGION_CONFLICTS_SQL,
    "unknown_zipcodes": UNKNOWN_ZIPCODES_SQL,
    "region_mismatched_accidents": REGION_MISMATCHED_ACCIDENTS_SQL,
    "station_coverage_by_day": STATION_COVERAGE_SQL,
    "location_fanout": LOCATION_FANOUT_SQL,
    "fact_exclusions": FACT_EXCLUSIONS_SQL,
    "weather_condition_variants": WEATHER_CONDITION_VARIANTS_SQL,
    "load_time_dimension": TIME_DIMENSION_SQL,
    "load_surrounding_dimension": SURROUNDING_DIMENSION_SQL,
    "load_temperature_dimension": TEMPERATURE_DIMENSION_SQL,
    "load_visibility_dimension": VISIBILITY_DIMENSION_SQL,
    "accidents_exact_by_day": EXACT_ACCIDENTS_BY_DAY_SQL,
    "accidents_exact_by_temperature_band": EXACT_ACCIDENTS_BY_TEMPERATURE_BAND_SQL,
    "total_accidents_exact": EXACT_TOTAL_ACCIDENTS_SQL,
    "top_streets_by_accidents": TOP_STREETS_SQL,
    "condition_member_usage": CONDITION_MEMBER_USAGE_SQL,
    "rebuild_warehouse": WAREHOUSE_ROW_COUNTS_SQL,
    "secondary_accidents": SECONDARY_ACCIDENTS_SQL,
    "peak_simultaneous_accidents": COUNTY_PEAKS_SQL,
}
