"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant runs over the tables registered as views under their own names and
is what the test suite compares the Spark job with.
"""

# Distinct forecast messages; missing area is 'forecast', missing clocks midnight.
FORECAST_CATALOG = """
SELECT DISTINCT coalesce(region, 'forecast') AS region, dataDate, coalesce(dataTime, 0) AS dataTime,
       validityDate, coalesce(validityTime, 0) AS validityTime, perturbationNumber
FROM hourly_points
"""

# Lowest member per area, cycle and valid time.
LOWEST_MEMBER = f"""
SELECT region, dataDate, dataTime, validityDate, validityTime, min(perturbationNumber) AS perturbationNumber
FROM ({FORECAST_CATALOG}) GROUP BY region, dataDate, dataTime, validityDate, validityTime
"""

# Latest flag: the row's cycle (nulls as 0) is its area's newest.
LATEST_CYCLE = f"""
WITH low AS ({LOWEST_MEMBER}),
keyed AS (SELECT *, coalesce(dataDate, 0)::BIGINT * 100000 + coalesce(dataTime, 0) AS k FROM low)
SELECT region, dataDate, dataTime, validityDate, validityTime, perturbationNumber,
       k = max(k) OVER (PARTITION BY region) AS latest
FROM keyed
"""

# Newest cycle per area and valid time: the history view.
NEWEST_PER_VALID_TIME = f"""
WITH flagged AS ({LATEST_CYCLE}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY region, validityDate, validityTime
    ORDER BY coalesce(dataDate, 0) DESC, coalesce(dataTime, 0) DESC) AS rn
  FROM flagged)
SELECT region, validityDate, validityTime, dataDate, dataTime, perturbationNumber, latest
FROM ranked WHERE rn = 1
"""

# UTC instant of each (validityDate, validityTime) pair, null when it is no real time.
VALID_TIMES = """
SELECT validityDate, validityTime,
  CASE WHEN validityDate BETWEEN 10000101 AND 99991231
        AND coalesce(validityTime, 0) BETWEEN 0 AND 2399
        AND coalesce(validityTime, 0) % 100 < 60
       THEN try_strptime(lpad(validityDate::VARCHAR, 8, '0') || lpad(coalesce(validityTime, 0)::VARCHAR, 4, '0'),
                         '%Y%m%d%H%M')
  END AS valid_time
FROM (SELECT DISTINCT validityDate, validityTime FROM hourly_points)
"""

# Signed plotting longitude of each distinct longitude.
WRAPPED_LONGITUDES = """
SELECT DISTINCT longitude, CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END AS wrapped
FROM map_grid WHERE longitude IS NOT NULL
"""

# GRIB start and end markers of each object ('GRIB' = 47524942, '7777' = 37373737 in hex).
OBJECT_INTEGRITY = """
SELECT path, length,
       starts_with(hex(content), '47524942') AS header_ok,
       starts_with(hex(content), '47524942') AND ends_with(hex(content), '37373737') AS complete
FROM lake_objects
"""

# Seasonal rows inside the us48 box on longitude wrapped to [-180, 180).
GEOFILTER_US48 = """
SELECT * FROM seasonal_points
WHERE latitude BETWEEN 24 AND 50
  AND (((longitude + 180) % 360 + 360) % 360) - 180 BETWEEN -125 AND -66
"""

# Every stored hourly row.
HOURLY_SCAN = "SELECT * FROM hourly_points"

# Single trimmed non-empty units label per grid; several mark the grid mixed.
GRID_UNITS = """
WITH l AS (
  SELECT grid_name,
         coalesce(list_sort(list_distinct(list(nullif(regexp_replace(units, '^\\s+|\\s+$', '', 'g'), ''))
                  FILTER (WHERE nullif(regexp_replace(units, '^\\s+|\\s+$', '', 'g'), '') IS NOT NULL))), []) AS labels
  FROM map_grid GROUP BY grid_name)
SELECT grid_name,
       CASE WHEN len(labels) = 1 THEN labels[1] WHEN len(labels) = 0 THEN '' END AS units,
       len(labels) > 1 AS mixed
FROM l
"""

# Source URI and region-qualified db_path per object and load region.
LINEAGE = """
SELECT path, r.region, path AS source_uri,
       regexp_replace(path, '^(.*?/param=[^/]*)(/.*)$', '\\1/region=' || r.region || '\\2') AS db_path
FROM lake_objects, (VALUES ('us48'), ('europe')) r(region)
WHERE regexp_matches(path, '^(.*?/param=[^/]*)(/.*)$')
"""

# Rows inside the map windows with area, wrapped longitude, valid time and cycle; one
# value per cell and member of each cycle: the greatest finite one of the last source.
_MEMBER_VALUES = """
WITH wrapped AS (
  SELECT *, CASE WHEN longitude >= 180 THEN longitude - 360 ELSE longitude END AS lon,
         coalesce(dataTime, 0) AS clock, coalesce(validityTime, 0) AS vclock
  FROM hourly_points
), placed AS (
  SELECT CASE WHEN region IN ('us48', 'europe') THEN region
              WHEN latitude BETWEEN 24 AND 50 AND lon BETWEEN -125 AND -66 THEN 'us48' ELSE 'europe' END AS region,
         make_timestamp(validityDate // 10000, validityDate // 100 % 100, validityDate % 100, vclock // 100, vclock % 100, 0) AS valid_time,
         make_timestamp(dataDate // 10000, dataDate // 100 % 100, dataDate % 100, clock // 100, clock % 100, 0) AS cycle,
         latitude, lon AS longitude, perturbationNumber, source_uri, CASE WHEN isfinite(value) THEN value END AS value
  FROM wrapped
  WHERE (latitude BETWEEN 24 AND 50 AND lon BETWEEN -125 AND -66) OR (latitude BETWEEN 34 AND 72 AND lon BETWEEN -25 AND 60)
), aged AS (
  SELECT *, dense_rank() OVER (PARTITION BY region, valid_time ORDER BY cycle DESC) AS age,
         rank() OVER (PARTITION BY region, valid_time, cycle, latitude, longitude, perturbationNumber ORDER BY source_uri DESC) AS source_rank
  FROM placed
), member_values AS (
  SELECT region, valid_time, cycle, age, latitude, longitude, perturbationNumber, max(value) AS value
  FROM aged WHERE source_rank = 1 GROUP BY ALL HAVING max(value) IS NOT NULL
)
"""

ENSEMBLE_SUMMARY = _MEMBER_VALUES + """
SELECT region, valid_time, latitude, longitude, count(*) AS members, avg(value) AS mean, stddev_samp(value) AS spread,
       min(value) AS low, max(value) AS high, quantile_cont(value, 0.1) AS p10, median(value) AS median, quantile_cont(value, 0.9) AS p90
FROM member_values WHERE age = 1 GROUP BY region, valid_time, latitude, longitude
"""

FORECAST_REVISION = _MEMBER_VALUES + """
, means AS (
  SELECT region, valid_time, latitude, longitude, cycle, age, avg(value) AS value FROM member_values WHERE age <= 2 GROUP BY ALL
)
SELECT n.region, n.valid_time, n.latitude, n.longitude, n.cycle, o.cycle AS previous_cycle, n.value, o.value AS previous, n.value - o.value AS change
FROM means n JOIN means o USING (region, valid_time, latitude, longitude) WHERE n.age = 1 AND o.age = 2
"""

# Older cycles against the newest one for the same area and valid time, by lead times.
LEAD_TIME_ERROR = _MEMBER_VALUES + """
, means AS (
  SELECT region, valid_time, latitude, longitude, cycle, age, avg(value) AS value FROM member_values GROUP BY ALL
), errors AS (
  SELECT region, valid_time, o.cycle, date_diff('minute', o.cycle, valid_time) / 60 AS lead_hours,
         date_diff('minute', n.cycle, valid_time) / 60 AS newest_lead_hours, cos(radians(latitude)) AS w, o.value - n.value AS e
  FROM means n JOIN means o USING (region, valid_time, latitude, longitude) WHERE n.age = 1 AND o.age > 1
)
SELECT region, lead_hours, newest_lead_hours, count(DISTINCT (valid_time, cycle)) AS pairs, count(*) AS cells,
       sum(w * e) / sum(w) AS bias, sum(w * abs(e)) / sum(w) AS mae, sqrt(sum(w * e * e) / sum(w)) AS rmse
FROM errors GROUP BY region, lead_hours, newest_lead_hours
"""

# Runs of an area's valid times at which at least half of a cell's members are below 0 °C.
FREEZE_SPELLS = _MEMBER_VALUES + """
, cells AS (
  SELECT region, valid_time, latitude, longitude, 2 * count(*) FILTER (value < 273.15) >= count(*) AS freezes, min(value) AS lowest
  FROM member_values WHERE age = 1 GROUP BY ALL
), numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY valid_time) AS n FROM cells
), spells AS (
  SELECT *, n - row_number() OVER (PARTITION BY region, latitude, longitude ORDER BY n) AS spell FROM numbered WHERE freezes
)
SELECT region, latitude, longitude, min(valid_time) AS first_time, max(valid_time) AS last_time, count(*) AS times, min(lowest) AS lowest
FROM spells GROUP BY region, latitude, longitude, spell
"""

# Every place against every cell of its area and valid time.
PLACE_FORECAST = _MEMBER_VALUES + """
, cells AS (
  SELECT region, valid_time, latitude, longitude, count(*) AS members, avg(value) AS mean, min(value) AS low, max(value) AS high
  FROM member_values WHERE age = 1 GROUP BY ALL
), located AS (
  SELECT place_id, name, shape AS region, degrees(atan(sinh(y / 6378137))) AS lat, degrees(x / 6378137) AS lon FROM places
), measured AS (
  SELECT *, 2 * 6378.137 * asin(sqrt(sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2)) AS distance_km
  FROM located JOIN cells USING (region)
)
SELECT place_id, name, valid_time, latitude, longitude, distance_km, members, mean, low, high FROM measured
QUALIFY row_number() OVER (PARTITION BY place_id, valid_time ORDER BY round(distance_km, 6), latitude, longitude) = 1
"""

# Each quarter degree between the grid lines on either side of it.
REGRID_FORECAST = _MEMBER_VALUES + """
, cells AS (
  SELECT region, valid_time, latitude, longitude, avg(value) AS v FROM member_values WHERE age = 1 GROUP BY ALL
), windows(region, south, north, west, east) AS (VALUES ('us48', 24, 50, -125, -66), ('europe', 34, 72, -25, 60)),
steps AS (SELECT unnest(range(-720, 721)) * 0.25::DOUBLE AS t),
rows_between AS (
  SELECT region, valid_time, t AS lat, max(latitude) FILTER (latitude <= t) AS s, min(latitude) FILTER (latitude >= t) AS n
  FROM (SELECT DISTINCT region, valid_time, latitude FROM cells) JOIN windows USING (region) JOIN steps ON t BETWEEN south AND north GROUP BY ALL
), columns_between AS (
  SELECT region, valid_time, t AS lon, max(longitude) FILTER (longitude <= t) AS w, min(longitude) FILTER (longitude >= t) AS e
  FROM (SELECT DISTINCT region, valid_time, longitude FROM cells) JOIN windows USING (region) JOIN steps ON t BETWEEN west AND east GROUP BY ALL
), shares AS (
  SELECT *, CASE WHEN n > s THEN (lat - s) / (n - s) ELSE 0 END AS up, CASE WHEN e > w THEN (lon - w) / (e - w) ELSE 0 END AS along
  FROM rows_between JOIN columns_between USING (region, valid_time)
)
SELECT p.region, p.valid_time, lat AS latitude, lon AS longitude,
       (sw.v * (1 - along) + se.v * along) * (1 - up) + (nw.v * (1 - along) + ne.v * along) * up AS value
FROM shares p
JOIN cells sw ON (sw.region, sw.valid_time, sw.latitude, sw.longitude) = (p.region, p.valid_time, s, w)
JOIN cells se ON (se.region, se.valid_time, se.latitude, se.longitude) = (p.region, p.valid_time, s, e)
JOIN cells nw ON (nw.region, nw.valid_time, nw.latitude, nw.longitude) = (p.region, p.valid_time, n, w)
JOIN cells ne ON (ne.region, ne.valid_time, ne.latitude, ne.longitude) = (p.region, p.valid_time, n, e)
"""
