"""DuckDB SQL stating what some jobs return, over views named after the input tables.

Used by the tests to check the Spark jobs on the small data sets.
"""

DAILY_COVERAGE = """
WITH v AS (
  SELECT station, time, received_at,
         CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END AS x
  FROM vector_samples WHERE time IS NOT NULL
), m AS (
  SELECT station, date_trunc('minute', time) AS minute, count(*) AS n_rows, count(x) AS n_valid,
         count(*) FILTER (WHERE received_at > time + INTERVAL 1 HOUR) AS n_late
  FROM v GROUP BY 1, 2
)
SELECT station, CAST(minute AS DATE) AS day, sum(n_rows) AS n_rows, sum(n_valid) AS n_valid,
       count(*) FILTER (WHERE n_valid >= 20) AS n_minutes,
       count(*) FILTER (WHERE n_valid >= 20) >= 1200 AS passes_gate, sum(n_late) AS n_late
FROM m GROUP BY 1, 2
"""

DEDUPE_MEAN = """
WITH v AS (
  SELECT station, time, received_at,
         CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END AS x,
         CASE WHEN y IS NOT NULL AND NOT isnan(y) AND abs(y) < 99999 THEN y END AS y,
         CASE WHEN z IS NOT NULL AND NOT isnan(z) AND abs(z) < 99999 THEN z END AS z
  FROM vector_samples WHERE time IS NOT NULL
)
SELECT station, time, avg(x) AS x, avg(y) AS y, avg(z) AS z, count(*) AS n_rows, max(received_at) AS received_at
FROM v GROUP BY 1, 2
"""

SCAN_TIME_RANGE = """
SELECT station, time,
       CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END AS x,
       CASE WHEN y IS NOT NULL AND NOT isnan(y) AND abs(y) < 99999 THEN y END AS y,
       CASE WHEN z IS NOT NULL AND NOT isnan(z) AND abs(z) < 99999 THEN z END AS z
FROM vector_samples
WHERE time >= TIMESTAMP '2026-01-01 00:00:00' AND time < TIMESTAMP '2026-01-01 03:00:00'
"""

PENDING_CLOSES = """
SELECT s.station, c.close
FROM stations s,
     (SELECT unnest(generate_series(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-01-02 12:00:00',
                                    INTERVAL 3 HOUR)) AS close) c
"""

ASOF_TOTAL_FIELD = """
WITH r AS (
  SELECT station, time, avg(f) AS f FROM scalar_samples
  WHERE time IS NOT NULL AND f IS NOT NULL AND NOT isnan(f) AND abs(f) < 99999
  GROUP BY 1, 2
), v AS (
  SELECT station, time, CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END AS x
  FROM vector_samples WHERE time IS NOT NULL
)
SELECT v.station, v.time, v.x, r.f, r.time AS f_time
FROM v ASOF LEFT JOIN r ON v.station = r.station AND v.time >= r.time
"""

DST_PAGES_PARSE = r"""
WITH lines AS (
  SELECT fetch_id, year, month,
         trim(regexp_replace(unnest(string_split_regex(regexp_replace(html, '<[^>]*>', ' ', 'g'), '\r?\n')),
                             '^\s+|\s+$', '', 'g')) AS line
  FROM dst_pages
), days AS (
  SELECT fetch_id, year, month, CAST(regexp_extract(line, '^(\d{1,2})', 1) AS INTEGER) AS d,
         regexp_extract_all(line, '-?\d+') AS ints
  FROM lines WHERE regexp_matches(line, '^\d{1,2}\s+(-?\d+\s+){4}')
), vals AS (
  SELECT fetch_id, year, month, d, unnest(range(0, least(len(ints) - 1, 24))) AS hour, ints
  FROM days WHERE d BETWEEN 1 AND 31 AND TRY_CAST(ints[1] AS INTEGER) = d
), typed AS (
  SELECT fetch_id, year, month, d, hour, TRY_CAST(ints[hour + 2] AS INTEGER) AS dst FROM vals
)
SELECT fetch_id, year, month, make_timestamp(year, month, d, hour, 0, 0) AS time, dst
FROM typed
WHERE dst IS NOT NULL AND abs(dst) < 9000
  AND d <= day(last_day(make_date(year, month, 1)))
"""

QUERIES = {
    "asof_total_field": ASOF_TOTAL_FIELD,
    "dst_pages_parse": DST_PAGES_PARSE,
    "daily_coverage": DAILY_COVERAGE,
    "dedupe_mean": DEDUPE_MEAN,
    "scan_time_range": SCAN_TIME_RANGE,
    "pending_closes": PENDING_CLOSES,
}

LATEST_N = """
WITH v AS (
  SELECT station, time, received_at,
         CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END AS x,
         CASE WHEN y IS NOT NULL AND NOT isnan(y) AND abs(y) < 99999 THEN y END AS y,
         CASE WHEN z IS NOT NULL AND NOT isnan(z) AND abs(z) < 99999 THEN z END AS z
  FROM vector_samples WHERE time IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY time DESC, received_at DESC, x, y, z) AS rank FROM v
)
SELECT station, time, x, y, z, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 300
"""

FLATTEN_NEWS = r"""
WITH b AS (
  SELECT fetch_id, body FROM news_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
), a AS (
  SELECT fetch_id, body, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS pos FROM b
), e AS (
  SELECT fetch_id, pos, json_extract(body, '$.articles[' || pos || ']') AS art FROM a
), f AS (
  SELECT fetch_id, CAST(pos AS INTEGER) AS pos,
         regexp_replace(coalesce(json_extract_string(art, '$.title'), ''),
                        '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS title,
         regexp_replace(coalesce(json_extract_string(art, '$.description'), ''),
                        '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS description,
         regexp_replace(coalesce(json_extract_string(art, '$.url'), ''),
                        '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS url,
         json_extract_string(art, '$.publishedAt') AS date,
         CASE WHEN json_type(json_extract(art, '$.source')) = 'OBJECT'
                   AND list_contains(json_keys(json_extract(art, '$.source')), 'name')
              THEN json_extract_string(art, '$.source.name') ELSE 'Fuente desconocida' END AS source
  FROM e
)
SELECT fetch_id, pos, title, description,
       CASE WHEN description = '' THEN 'Sin resumen disponible.' ELSE description END AS summary,
       url, date, source
FROM f WHERE title <> '' AND url <> ''
"""

QUERIES.update({"latest_n": LATEST_N, "flatten_news": FLATTEN_NEWS})


def _news_chain() -> str:
    """CTEs ``flat, kept, dedup, tagged, top`` over the saved news responses."""
    from geoflux.sources.feeds import BAD_KEYWORDS, BLOCKED_DOMAINS, GOOD_KEYWORDS, PREFERRED_DOMAINS, TAG_RULES

    def any_of(expr, terms):
        return "(" + " OR ".join(f"contains({expr}, '{t}')" for t in terms) + ")"

    c = "lower(title || ' ' || description)"
    u = "lower(url)"
    tag = "CASE " + " ".join(f"WHEN {any_of(c, terms)} THEN '{name}'" for name, terms in TAG_RULES) + \
        " ELSE 'Clima espacial' END"
    return f"""
WITH flat AS ({FLATTEN_NEWS}),
kept AS (
  SELECT * FROM flat
  WHERE NOT {any_of(u, BLOCKED_DOMAINS)} AND NOT {any_of(c, BAD_KEYWORDS)} AND {any_of(c, GOOD_KEYWORDS)}
), dedup AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, url ORDER BY pos) AS _r FROM kept) WHERE _r = 1
), tagged AS (
  SELECT *, {tag} AS tag, CASE WHEN {any_of(u, PREFERRED_DOMAINS)} THEN 0 ELSE 1 END AS priority FROM dedup
), top AS (
  SELECT * EXCLUDE (_r), CAST(_r AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY priority, coalesce(date, ''), pos) AS _r
    FROM tagged) WHERE _r <= 2
)
"""


NEWS_FILTER = _news_chain() + "SELECT fetch_id, pos, title, description, summary, url, date, source FROM kept"
NEWS_DEDUP = _news_chain() + "SELECT fetch_id, pos, title, description, summary, url, date, source FROM dedup"
NEWS_TAG = _news_chain() + "SELECT fetch_id, pos, tag, priority, title, url, date FROM tagged"
NEWS_TOP = _news_chain() + "SELECT fetch_id, rank, pos, tag, priority, url, date FROM top"
NEWS_DIGEST = _news_chain() + "SELECT fetch_id, rank, tag, title, summary, date, url, source FROM top"

QUERIES.update({"news_filter": NEWS_FILTER, "news_dedup": NEWS_DEDUP, "news_tag": NEWS_TAG,
                "news_top": NEWS_TOP, "news_digest": NEWS_DIGEST})


def _first_alias(keys) -> str:
    return "coalesce(" + ", ".join(f"nullif(json_extract_string(pr, '$.{k}'), '')" for k in keys) + ")"


def _aurora() -> str:
    from geoflux.sources.feeds import IMAGE_KEYS, MAX_REPORTS, MAX_TEXT, PLACE_KEYS, TEXT_KEYS, TIME_KEYS
    return f"""
WITH b AS (
  SELECT fetch_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.features')
              WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json(body) END AS feats
  FROM aurora_responses
), f AS (
  SELECT fetch_id, feats, unnest(range(least(CAST(json_array_length(feats) AS BIGINT), {MAX_REPORTS}))) AS pos
  FROM b WHERE json_type(feats) = 'ARRAY'
), g AS (
  SELECT fetch_id, pos, json_extract(feats, '$[' || pos || ']') AS ft FROM f
), p AS (
  SELECT fetch_id, pos,
         CASE WHEN json_type(ft) = 'OBJECT' THEN json_extract(ft, '$.properties') END AS pr,
         CASE WHEN json_type(ft) = 'OBJECT' THEN json_extract(ft, '$.geometry.coordinates') END AS co
  FROM g
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos,
       substr(coalesce({_first_alias(TEXT_KEYS)}, ''), 1, {MAX_TEXT}) AS text,
       coalesce({_first_alias(PLACE_KEYS)}, 'Ubicación desconocida') AS location,
       CASE WHEN json_array_length(co) >= 2 THEN CAST(json_extract(co, '$[1]') AS DOUBLE) END AS lat,
       CASE WHEN json_array_length(co) >= 1 THEN CAST(json_extract(co, '$[0]') AS DOUBLE) END AS lon,
       {_first_alias(TIME_KEYS)} AS created_at,
       {_first_alias(IMAGE_KEYS)} AS image_url,
       'Aurorasaurus' AS source
FROM p
"""


AURORA_REPORTS = _aurora()
QUERIES.update({"aurora_reports": AURORA_REPORTS})

BASELINE_LOAD = r"""
WITH l AS (
  SELECT path, regexp_extract(path, '(?:^|/)blv/([^/]+)/', 1) AS station,
         TRY_CAST(regexp_extract(path, '(\d{4})\.[bB][lL][vV]$', 1) AS INTEGER) AS year,
         unnest(string_split(content, chr(10))) AS raw,
         generate_subscripts(string_split(content, chr(10)), 1) AS line_no
  FROM baseline_files
), t AS (
  SELECT path, station, year, line_no,
         regexp_replace(raw, '^[\s\x{A0}\x{FEFF}]+|[\s\x{A0}\x{FEFF}]+$', '', 'g') AS line FROM l
), stop AS (
  SELECT path, min(line_no) AS stop_no FROM t WHERE starts_with(line, 'Comments') GROUP BY 1
), f AS (
  SELECT t.*, regexp_split_to_array(line, '[\s\x{A0}\x{FEFF}]+') AS f
  FROM t LEFT JOIN stop USING (path)
  WHERE (stop_no IS NULL OR line_no < stop_no) AND line <> '' AND NOT starts_with(line, '*')
), k AS (
  SELECT * FROM f
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?\d+')
    AND regexp_full_match(f[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT path, nullif(station, '') AS station, year, CAST(line_no AS INTEGER) AS line_no,
       TRY_CAST(f[1] AS INTEGER) AS doy,
       CASE WHEN floor(abs(TRY_CAST(f[2] AS DOUBLE))) <> 99999 THEN TRY_CAST(f[2] AS DOUBLE) END AS h,
       CASE WHEN floor(abs(TRY_CAST(f[3] AS DOUBLE))) <> 99999 THEN TRY_CAST(f[3] AS DOUBLE) END AS d,
       CASE WHEN floor(abs(TRY_CAST(f[4] AS DOUBLE))) <> 99999 THEN TRY_CAST(f[4] AS DOUBLE) END AS z,
       CASE WHEN floor(abs(TRY_CAST(f[5] AS DOUBLE))) <> 99999 THEN TRY_CAST(f[5] AS DOUBLE) END AS f
FROM k
"""

BASELINE_MEAN = "WITH rows AS (" + BASELINE_LOAD + """)
SELECT station, year, avg(h) AS h0, avg(d) AS d0_min, avg(z) AS z0, avg(f) AS f0, count(*) AS n_rows
FROM rows WHERE doy BETWEEN 310 AND 342 GROUP BY 1, 2
"""

QUERIES.update({"baseline_load": BASELINE_LOAD, "baseline_mean": BASELINE_MEAN})

_STATION_BASELINE = "sb AS (SELECT station, arg_max(h0, year) AS h0, arg_max(d0_min, year) AS d0_min, " \
    "arg_max(z0, year) AS z0 FROM (" + BASELINE_MEAN + ") GROUP BY station)"

_CLEAN_VECTOR = """cv AS (
  SELECT station, time, received_at,
         CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END AS x,
         CASE WHEN y IS NOT NULL AND NOT isnan(y) AND abs(y) < 99999 THEN y END AS y,
         CASE WHEN z IS NOT NULL AND NOT isnan(z) AND abs(z) < 99999 THEN z END AS z
  FROM vector_samples WHERE time IS NOT NULL)"""

APPLY_BASELINE = f"""WITH {_STATION_BASELINE}, {_CLEAN_VECTOR}
SELECT cv.station, cv.time, sb.h0 + cv.x AS h, sb.d0_min + cv.y AS d_min, sb.z0 + cv.z AS z_abs
FROM cv LEFT JOIN sb USING (station)
"""

DERIVE_COMPONENTS = f"""WITH ab AS ({APPLY_BASELINE})
SELECT station, time, h, d_min / 60 AS d_deg, z_abs,
       h * cos(radians(d_min / 60)) AS x_north, h * sin(radians(d_min / 60)) AS y_east,
       CASE WHEN h IS NULL OR z_abs IS NULL THEN NULL WHEN h = 0 THEN 0.0 ELSE degrees(atan2(z_abs, h)) END AS incl_deg
FROM ab
"""

SCAN_MINUTE_ARCHIVE = f"""WITH {_STATION_BASELINE}
SELECT a.station, date_trunc('minute', a.time) AS minute,
       avg(coalesce(CASE WHEN h IS NOT NULL AND NOT isnan(h) AND abs(h) < 99999 THEN h END,
                    sb.h0 + CASE WHEN x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999 THEN x END)) AS h,
       count(*) AS n_rows
FROM minute_archive a LEFT JOIN sb USING (station)
WHERE a.time IS NOT NULL
GROUP BY 1, 2
"""

MODEL_JSON_LOAD = r"""
SELECT path,
       coalesce(json_extract_string(content, '$.station'),
                nullif(regexp_extract(path, '(?:^|/)models/([^/]+)/', 1), '')) AS station,
       TRY_CAST(json_extract_string(content, '$.fecha_modelo') AS DATE) AS model_date,
       TRY_CAST(json_extract_string(content, '$.ventana_start') AS DATE) AS window_start,
       TRY_CAST(json_extract_string(content, '$.ventana_end') AS DATE) AS window_end,
       TRY_CAST(json_extract(content, '$.quiet_days_por_mes') AS INTEGER) AS quiet_per_month,
       TRY_CAST(json_extract(content, '$.quiet_days_total') AS INTEGER) AS quiet_total,
       CASE WHEN json_type(content, '$.quiet_days') = 'ARRAY' THEN
            list_transform(json_extract_string(content, '$.quiet_days[*]'), lambda d: TRY_CAST(d AS DATE)) END AS quiet_days,
       TRY_CAST(json_extract(content, '$.coef.a0') AS DOUBLE) AS a0,
       TRY_CAST(json_extract(content, '$.coef.a1') AS DOUBLE) AS a1,
       json_extract_string(content, '$.source') AS source,
       CAST(coalesce(CASE WHEN json_type(content, '$.daily_mean_H') = 'ARRAY'
                          THEN json_array_length(content, '$.daily_mean_H') END, 0) AS INTEGER) AS n_daily
FROM model_files
WHERE json_valid(content) AND json_type(content) = 'OBJECT'
"""

LATEST_MODEL = f"""WITH m AS ({MODEL_JSON_LOAD})
SELECT station, arg_max(model_date, (model_date, path)) AS model_date, arg_max(path, (model_date, path)) AS path,
       arg_max(a0, (model_date, path)) AS a0, arg_max(a1, (model_date, path)) AS a1,
       arg_max(a0 IS NOT NULL AND a1 IS NOT NULL, (model_date, path)) AS usable
FROM m WHERE model_date IS NOT NULL AND station IS NOT NULL GROUP BY station
"""

LINEAR_MODEL_RESIDUAL = f"""WITH ab AS ({APPLY_BASELINE}), lm AS ({LATEST_MODEL})
SELECT ab.station, ab.time, ab.h, CAST(hour(ab.time) * 60 + minute(ab.time) AS INTEGER) AS m,
       CASE WHEN lm.usable THEN lm.a0 + lm.a1 * (hour(ab.time) * 60 + minute(ab.time)) END AS i_model,
       ab.h - CASE WHEN lm.usable THEN lm.a0 + lm.a1 * (hour(ab.time) * 60 + minute(ab.time)) END AS e
FROM ab LEFT JOIN lm USING (station)
"""

MINUTE_RESIDUAL = f"""WITH r AS ({LINEAR_MODEL_RESIDUAL})
SELECT station, date_trunc('minute', time) AS minute, avg(e) AS e_avg, count(*) AS n
FROM r WHERE e IS NOT NULL GROUP BY 1, 2
"""

QUERIES.update({"apply_baseline": APPLY_BASELINE, "derive_components": DERIVE_COMPONENTS,
                "scan_minute_archive": SCAN_MINUTE_ARCHIVE, "model_json_load": MODEL_JSON_LOAD,
                "latest_model": LATEST_MODEL, "linear_model_residual": LINEAR_MODEL_RESIDUAL,
                "minute_residual": MINUTE_RESIDUAL})


def _archive_minutes(where: str) -> str:
    return f"""SELECT a.station, date_trunc('minute', a.time) AS minute,
       avg(coalesce(CASE WHEN a.h IS NOT NULL AND NOT isnan(a.h) AND abs(a.h) < 99999 THEN a.h END,
                    sb.h0 + CASE WHEN a.x IS NOT NULL AND NOT isnan(a.x) AND abs(a.x) < 99999 THEN a.x END)) AS h
FROM minute_archive a LEFT JOIN sb USING (station) LEFT JOIN stations s USING (station)
WHERE a.time IS NOT NULL AND {where}
GROUP BY 1, 2"""


def _seconds(minutes_cte: str) -> str:
    return f"""am AS ({minutes_cte}),
bd AS (SELECT station, min(minute) AS lo, max(minute) AS hi FROM am GROUP BY 1),
gr AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute, hi FROM bd),
dn AS (SELECT gr.station, gr.minute, gr.hi, am.h FROM gr LEFT JOIN am USING (station, minute)),
secs AS (SELECT station, unnest(CASE WHEN minute = hi THEN [minute]
                                     ELSE generate_series(minute, minute + INTERVAL 59 SECOND, INTERVAL 1 SECOND) END) AS time,
                h FROM dn)"""


UPSAMPLE_SECONDS = f"WITH {_STATION_BASELINE}, {_seconds(_archive_minutes('TRUE'))} SELECT station, time, h FROM secs"


def _splice_second(lo: str | None = None, hi: str | None = None) -> str:
    rng = ""
    if lo:
        rng = f" AND a.time >= TIMESTAMP '{lo}' AND a.time <= TIMESTAMP '{hi}'"
    vr = f" AND v.time >= TIMESTAMP '{lo}' AND v.time <= TIMESTAMP '{hi}'" if lo else ""
    arch = _archive_minutes("s.cutover IS NOT NULL AND a.time <= s.cutover - INTERVAL 1 SECOND" + rng)
    return f"""WITH {_STATION_BASELINE}, {_seconds(arch)},
sens AS (
  SELECT v.station, v.time,
         sb.h0 + avg(CASE WHEN v.x IS NOT NULL AND NOT isnan(v.x) AND abs(v.x) < 99999 THEN v.x END) AS h
  FROM vector_samples v LEFT JOIN stations s USING (station) LEFT JOIN sb USING (station)
  WHERE v.time IS NOT NULL AND (s.cutover IS NULL OR v.time >= s.cutover){vr}
  GROUP BY v.station, v.time, sb.h0
), ss AS (
  SELECT station, time, h, 'archive' AS source FROM secs ANTI JOIN sens USING (station, time)
  UNION ALL SELECT station, time, h, 'sensor' AS source FROM sens
)"""


SPLICE_SECOND = _splice_second() + " SELECT station, time, h, source FROM ss"

DAILY_MEAN = _splice_second() + """
SELECT station, CAST(time AS DATE) AS day, avg(h) AS h_mean, count(h) AS n
FROM ss WHERE h IS NOT NULL GROUP BY 1, 2
"""

LAST_COMPLETE_DAY = _splice_second("2025-12-18 00:00:00", "2026-01-01 23:59:59") + """,
per_day AS (SELECT station, CAST(time AS DATE) AS day, count(h) AS n_points FROM ss GROUP BY 1, 2)
SELECT station, max(day) AS day, arg_max(n_points, day) AS n_points
FROM per_day WHERE n_points >= 1200 GROUP BY station
"""

QUERIES.update({"upsample_seconds": UPSAMPLE_SECONDS, "splice_second": SPLICE_SECOND,
                "daily_mean": DAILY_MEAN, "last_complete_day": LAST_COMPLETE_DAY})

_HAMPEL = """h AS (
  WITH v AS (
    SELECT station, time, received_at, x FROM vector_samples
    WHERE time IS NOT NULL AND x IS NOT NULL AND NOT isnan(x) AND abs(x) < 99999
  ), n AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY time, received_at, x) AS pos,
           count(*) OVER (PARTITION BY station) AS n_total FROM v
  ), f AS (
    SELECT *, list(x) OVER (PARTITION BY station ORDER BY pos ROWS BETWEEN 9 PRECEDING AND 9 FOLLOWING) AS arr FROM n
  ), m AS (
    SELECT *, CASE WHEN pos > 9 AND pos <= n_total - 9 THEN list_median(arr) END AS median FROM f
  ), d AS (
    SELECT *, CASE WHEN median IS NOT NULL THEN list_median(list_transform(arr, lambda a: abs(a - median))) END AS mad
    FROM m
  ), g AS (
    SELECT *, 6 * 1.4826 * mad AS threshold,
           coalesce(mad > 0 AND abs(x - median) > 6 * 1.4826 * mad, false) AS flag FROM d
  )
  SELECT *, flag AND NOT coalesce(lag(flag) OVER w, false) AND NOT coalesce(lead(flag) OVER w, false) AS isolated
  FROM g WINDOW w AS (PARTITION BY station ORDER BY pos)
)"""

HAMPEL_FLAGS = f"WITH {_HAMPEL} SELECT station, pos, time, x, median, threshold, flag FROM h"
ISOLATED_SPIKES = f"WITH {_HAMPEL} SELECT station, pos, time, flag, isolated FROM h"
DESPIKE = f"""WITH {_HAMPEL}
SELECT station, pos, time, x, CASE WHEN isolated THEN median ELSE x END AS x_clean, isolated AS replaced,
       count(*) FILTER (WHERE isolated) OVER (PARTITION BY station) AS n_replaced
FROM h
"""

QUERIES.update({"hampel_flags": HAMPEL_FLAGS, "isolated_spikes": ISOLATED_SPIKES, "despike": DESPIKE})


def _splice_minute_ctes() -> str:
    """CTEs ending in ``spl(station, minute, h, source)``: the sparse spliced minute series."""
    hampel = _HAMPEL.replace(
        "FROM vector_samples\n    WHERE time IS NOT NULL",
        "FROM vector_samples LEFT JOIN (SELECT station, cutover FROM stations) USING (station)\n"
        "    WHERE (cutover IS NULL OR time >= cutover) AND time IS NOT NULL")
    return f"""{_STATION_BASELINE}, {hampel},
sm AS (
  SELECT h.station, date_trunc('minute', h.time) AS minute,
         CASE WHEN count(*) >= 20 THEN sb.h0 + avg(CASE WHEN isolated THEN median ELSE x END) END AS h
  FROM h LEFT JOIN sb USING (station) GROUP BY h.station, date_trunc('minute', h.time), sb.h0
), arch AS ({_archive_minutes("s.cutover IS NOT NULL AND a.time < s.cutover")}),
spl0 AS (
  SELECT coalesce(sm.station, arch.station) AS station, coalesce(sm.minute, arch.minute) AS minute,
         CASE WHEN sm.station IS NOT NULL THEN sm.h ELSE arch.h END AS h,
         CASE WHEN sm.station IS NOT NULL THEN 'sensor' ELSE 'archive' END AS src
  FROM sm FULL OUTER JOIN arch ON sm.station = arch.station AND sm.minute = arch.minute
), spl AS (SELECT station, minute, h, CASE WHEN h IS NOT NULL THEN src END AS source FROM spl0)"""


SPLICE_MINUTE = f"""WITH {_splice_minute_ctes()},
bd AS (SELECT station, min(minute) AS lo, max(minute) AS hi FROM spl WHERE h IS NOT NULL GROUP BY 1),
gr AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM bd)
SELECT gr.station, gr.minute, spl.h, spl.source FROM gr LEFT JOIN spl USING (station, minute)
"""


def _activity(src: str, min_points: int = 1200) -> str:
    return f"""act AS (
  SELECT station, day, avg(d) AS delta_h, count(*) AS n FROM (
    SELECT station, CAST(minute AS DATE) AS day,
           abs(h - lag(h) OVER (PARTITION BY station, CAST(minute AS DATE) ORDER BY minute)) AS d
    FROM {src} WHERE h IS NOT NULL)
  GROUP BY 1, 2 HAVING count(*) >= {min_points}
), qd AS (
  SELECT station, date_trunc('month', day)::DATE AS month,
         CAST(row_number() OVER (PARTITION BY station, date_trunc('month', day)
                                 ORDER BY round(delta_h, 6), day) AS INTEGER) AS rank, day, delta_h, n
  FROM act
)"""


DAILY_ACTIVITY = f"WITH {_splice_minute_ctes()}, {_activity('spl')} SELECT station, day, delta_h, n FROM act"
QUIET_DAYS = f"WITH {_splice_minute_ctes()}, {_activity('spl')} " \
    "SELECT station, month, rank, day, delta_h FROM qd WHERE rank <= 5"

MONTHLY_QUIET_DAYS = f"""WITH {_STATION_BASELINE},
rm AS (
  SELECT v.station, date_trunc('minute', v.time) AS minute, sb.h0 + avg(v.x) AS h
  FROM vector_samples v JOIN sb USING (station)
  WHERE v.time IS NOT NULL AND v.x IS NOT NULL AND NOT isnan(v.x) AND abs(v.x) < 99999
  GROUP BY 1, 2, sb.h0 HAVING count(*) >= 20
), {_activity('rm')}
SELECT station, month, rank, day, delta_h, n FROM qd WHERE rank <= 5
"""

QUERIES.update({"splice_minute": SPLICE_MINUTE, "daily_activity": DAILY_ACTIVITY, "quiet_days": QUIET_DAYS,
                "monthly_quiet_days": MONTHLY_QUIET_DAYS})

QUIET_DAY_SAMPLES = f"""WITH {_splice_minute_ctes()}, {_activity('spl')},
bd AS (SELECT station, min(minute) AS lo, max(minute) AS hi FROM spl WHERE h IS NOT NULL GROUP BY 1),
gr AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM bd),
dense AS (SELECT gr.station, gr.minute, spl.h FROM gr LEFT JOIN spl USING (station, minute))
SELECT station, minute, h, CAST(minute AS DATE) AS day FROM dense
WHERE (station, CAST(minute AS DATE)) IN (SELECT (station, day) FROM qd WHERE rank <= 5)
"""

QUERIES.update({"quiet_day_samples": QUIET_DAY_SAMPLES})


# Hours at -50 nT or below that are at most 24 hours apart are one storm.
STORM_REPORT = r"""
WITH lines AS (SELECT fetch_id, fetched_at, year, month, unnest(string_split_regex(html, '\r?\n')) AS line FROM dst_pages),
     cells AS (SELECT *, unnest(range(24)) AS hour FROM lines WHERE regexp_matches(left(line, 2), '^( [0-9]|[0-9][0-9]|[0-9] )$')),
     fields AS (SELECT fetch_id, fetched_at, hour, TRY_CAST(trim(substr(line, CAST(4 + 4 * hour + hour // 8 AS INTEGER), 4)) AS INTEGER) AS dst,
                       TRY_CAST(year || '-' || lpad(month::VARCHAR, 2, '0') || '-' || lpad(trim(left(line, 2)), 2, '0') AS DATE) AS day FROM cells),
     hours AS (SELECT day + to_hours(hour) AS time, arg_max(dst, (fetched_at, fetch_id)) AS dst FROM fields
               WHERE day IS NOT NULL AND abs(dst) < 9000 GROUP BY 1),
     low AS (SELECT *, CASE WHEN time - lag(time) OVER (ORDER BY time) <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS first FROM hours WHERE dst <= -50),
     numbered AS (SELECT *, sum(first) OVER (ORDER BY time) AS storm FROM low),
     storms AS (SELECT min(time) AS storm_start, max(time) AS storm_end, arg_min(time, (dst, time)) AS peak, min(dst) AS min_dst,
                       count(*) AS n_hours FROM numbered GROUP BY storm),
     k AS (SELECT station, date_trunc('hour', time_calc) AS c, arg_max(coalesce(k_est, -1), (created_at, coalesce(k_est, -1))) AS k_est
           FROM k_history GROUP BY 1, 2)
SELECT storm_start, storm_end, peak, min_dst, n_hours, s.station,
       (SELECT nullif(max(k_est), -1) FROM k WHERE k.station = s.station AND c > storm_start AND c < storm_end + INTERVAL 4 HOURS) AS k_max
FROM storms, (SELECT station FROM stations) s
"""

MINUTE_FILES = f"""WITH {_STATION_BASELINE},
     grid AS (SELECT station, date_trunc('minute', time) AS t, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM vector_samples
              WHERE time >= '2000-01-01' AND time < '2100-01-01' AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z)
                AND abs(x) < 99999 AND abs(y) < 99999 AND abs(z) < 99999 GROUP BY 1, 2 HAVING count(*) >= 20),
     scalar AS (SELECT station, date_trunc('minute', time) AS t, avg(f) AS f FROM scalar_samples
                WHERE NOT isnan(f) AND abs(f) < 99999 GROUP BY 1, 2),
     field AS (SELECT station, t, h0 + x AS h, radians((d0_min + y) / 60) AS d, z0 + z AS z FROM grid JOIN sb USING (station)
               WHERE h0 IS NOT NULL AND d0_min IS NOT NULL AND z0 IS NOT NULL),
     days AS (SELECT DISTINCT station, date_trunc('day', t) AS day FROM field),
     minutes AS (SELECT station, day + to_minutes(m) AS t FROM days, range(1440) r(m))
SELECT station, t, dayofyear(t), h * cos(d), h * sin(d), z, sqrt(h * h + z * z) - f
FROM minutes LEFT JOIN field USING (station, t) LEFT JOIN scalar USING (station, t)
"""

# The first copy is that of the earliest response, then the smallest fetch_id and position.
NEWS_ARCHIVE = _news_chain() + """, copies AS (SELECT k.*, r.fetched_at FROM kept k JOIN news_responses r USING (fetch_id)),
     first AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id, pos) AS place FROM copies)
SELECT f.url, f.title, f.summary, f.source, f.date, t.tag, c.first_seen, c.last_seen, c.n
FROM first f JOIN tagged t ON t.fetch_id = f.fetch_id AND t.pos = f.pos
JOIN (SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT fetch_id) AS n FROM copies GROUP BY url) c
  ON c.url = f.url WHERE f.place = 1
"""

QUERIES.update({"storm_report": STORM_REPORT, "minute_file_build": MINUTE_FILES, "news_archive": NEWS_ARCHIVE})

# Times without a reading of an instrument for more than 60 seconds, up to the latest reading of all instruments.
SENSOR_OUTAGES = """
WITH every AS (SELECT station, 'vector' AS instrument, time, x AS v FROM vector_samples UNION ALL
               SELECT station, 'scalar', time, f FROM scalar_samples),
     samples AS (SELECT station, instrument, time, coalesce(NOT isnan(v) AND abs(v) < 99999, false) AS usable FROM every
                 WHERE time >= '2000-01-01' AND time < '2100-01-01'),
     latest AS (SELECT max(time) AS as_of FROM samples WHERE usable),
     readings AS (SELECT DISTINCT station, instrument, time FROM samples WHERE usable),
     pairs AS (SELECT *, lead(time) OVER (PARTITION BY station, instrument ORDER BY time) AS after FROM readings),
     outages AS (SELECT *, epoch_us(coalesce(after, as_of)) - epoch_us(time) AS us FROM pairs, latest
                 WHERE epoch_us(coalesce(after, as_of)) - epoch_us(time) > 60000000)
SELECT o.station, o.instrument, o.time, o.after, o.us / 1e6, count(s.time)
FROM outages o LEFT JOIN samples s ON s.station = o.station AND s.instrument = o.instrument AND s.time > o.time
  AND (s.time < o.after OR (o.after IS NULL AND s.time <= o.as_of))
GROUP BY ALL
"""

MONTHLY_MEANS = f"""WITH {_splice_minute_ctes()}, {_activity('spl')},
     y AS (SELECT station, date_trunc('minute', time) AS minute, source, avg(y) AS y FROM (
             SELECT a.station, time, 'archive' AS source, y FROM minute_archive a JOIN stations s USING (station) WHERE time < cutover UNION ALL
             SELECT v.station, time, 'sensor', y FROM vector_samples v LEFT JOIN stations s USING (station) WHERE cutover IS NULL OR time >= cutover)
           WHERE NOT isnan(y) AND abs(y) < 99999 GROUP BY 1, 2, 3),
     means AS (SELECT station, CAST(minute AS DATE) AS day, avg(h) AS h, avg(y) AS y FROM spl LEFT JOIN y USING (station, minute, source)
               WHERE h IS NOT NULL GROUP BY 1, 2),
     wild AS (SELECT *, row_number() OVER (PARTITION BY station, month ORDER BY round(delta_h, 6) DESC, day) AS place FROM qd),
     sets AS (SELECT *, 'all' AS day_set FROM wild UNION ALL SELECT *, 'quiet' FROM wild WHERE rank <= 5 UNION ALL
              SELECT *, 'disturbed' FROM wild WHERE place <= 5)
SELECT s.station, s.month, day_set, count(*), avg(h), (d0_min + avg(y)) / 60
FROM sets s JOIN means USING (station, day) LEFT JOIN sb ON sb.station = s.station GROUP BY s.station, s.month, day_set, d0_min
"""

QUERIES.update({"sensor_outages": SENSOR_OUTAGES, "monthly_means": MONTHLY_MEANS})
