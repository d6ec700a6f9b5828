"""Reference SQL (DuckDB dialect) for listening, segmentation and export
reports, over views named after the raw tables.

De-duplication here keeps each listen's earliest delivery with
``row_number`` (the Spark plans group by the listen's columns), and profiles count
weeks with ``count(DISTINCT week)`` (the Spark plans use a bit mask), so the
two sides agree only if both are right.
"""

from __future__ import annotations

import datetime as dt

from segmentflow.plans.segment_sql import OBSERVATIONS_CTE

AS_OF = dt.date(2022, 7, 1)

UNIQUE_LISTENS_CTE = """
WITH u AS (
    SELECT * FROM listens
    QUALIFY row_number() OVER (PARTITION BY listen_id, user_id, track_id, started_at, seconds, device
                               ORDER BY received_at) = 1
)
"""

# Value segment of each (frequency band, duration band) cell, as a lookup table.
GRID_CTE = """
, grid(frequency_band, duration_band, user_segment) AS (
    VALUES ('daily', 'high', 'Superstars'), ('daily', 'medium', 'Unclassified'), ('daily', 'low', 'Unclassified'),
           ('almost daily', 'high', 'Superstars'), ('almost daily', 'medium', 'Loyals'),
           ('almost daily', 'low', 'Unclassified'),
           ('weekly', 'high', 'Loyals'), ('weekly', 'medium', 'Loyals'), ('weekly', 'low', 'Unconvinced'),
           ('only 3 weeks', 'high', 'Up and coming'), ('only 3 weeks', 'medium', 'Casual'),
           ('only 3 weeks', 'low', 'Unconvinced'),
           ('only 2 weeks', 'high', 'Up and coming'), ('only 2 weeks', 'medium', 'Casual'),
           ('only 2 weeks', 'low', 'Unconvinced'),
           ('only 1 week', 'high', 'Up and coming'), ('only 1 week', 'medium', 'Getting to grips'),
           ('only 1 week', 'low', 'Unconvinced'),
           ('only 1 day', 'high', 'Up and coming'), ('only 1 day', 'medium', 'Getting to grips'),
           ('only 1 day', 'low', 'Been and Gone'),
           ('none', 'high', 'Not streamed'), ('none', 'medium', 'Not streamed'), ('none', 'low', 'Not streamed')
)
"""


def _profile_ctes(as_of: dt.date) -> str:
    start = as_of - dt.timedelta(days=28)
    return UNIQUE_LISTENS_CTE + f"""
, d AS (
    SELECT user_id, day, count(listen_id) AS plays, sum(coalesce(seconds, 0)) AS secs
    FROM (
        SELECT user_id, CAST(started_at AS DATE) AS day, listen_id, max(seconds) AS seconds
        FROM u
        WHERE started_at >= TIMESTAMP '{start} 00:00:00' AND started_at < TIMESTAMP '{as_of} 00:00:00'
          AND user_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
, p AS (
    SELECT user_id, count(*) AS days, count(DISTINCT (DATE '{as_of}' - 1 - day) // 7) AS weeks,
           sum(secs) AS secs, sum(plays) AS plays
    FROM d GROUP BY user_id
)
, profile AS (
    SELECT l.user_id, CAST(coalesce(p.days, 0) AS INTEGER) AS active_days,
           CAST(coalesce(p.weeks, 0) AS INTEGER) AS active_weeks,
           CAST(coalesce(p.secs, 0) AS BIGINT) AS seconds, CAST(coalesce(p.plays, 0) AS BIGINT) AS plays
    FROM listeners l LEFT JOIN p USING (user_id)
)
, banded AS (
    SELECT user_id,
           CASE WHEN active_days = 28 THEN 'daily' WHEN active_days >= 20 THEN 'almost daily'
                WHEN active_weeks = 4 THEN 'weekly' WHEN active_weeks = 3 THEN 'only 3 weeks'
                WHEN active_weeks = 2 THEN 'only 2 weeks'
                WHEN active_weeks = 1 AND active_days >= 2 THEN 'only 1 week'
                WHEN active_days = 1 THEN 'only 1 day' ELSE 'none' END AS frequency_band,
           CASE WHEN seconds > 21600 THEN 'high' WHEN seconds > 3600 THEN 'medium' ELSE 'low' END AS duration_band
    FROM profile
)
""" + GRID_CTE + """
, assigned AS (
    SELECT b.user_id, b.frequency_band, b.duration_band, g.user_segment
    FROM banded b JOIN grid g USING (frequency_band, duration_band)
)
"""


LISTEN_DAILY_ACTIVITY_SQL = """
WITH l AS (SELECT *, CAST(started_at AS DATE) AS activity_date FROM listens WHERE user_id IS NOT NULL),
plays AS (
    SELECT user_id, activity_date, count(listen_id) AS plays, sum(coalesce(seconds, 0)) AS seconds
    FROM (SELECT user_id, activity_date, listen_id, max(seconds) AS seconds FROM l GROUP BY ALL)
    GROUP BY ALL
),
tracks AS (SELECT user_id, activity_date, count(DISTINCT track_id) AS tracks FROM l GROUP BY ALL)
SELECT user_id, activity_date, CAST(plays AS BIGINT) AS plays, CAST(seconds AS BIGINT) AS seconds,
       CAST(tracks AS BIGINT) AS tracks
FROM plays JOIN tracks USING (user_id, activity_date)
"""

ACTIVITY_PROFILE_SQL = _profile_ctes(AS_OF) + """
SELECT * FROM profile
"""

VALUE_SEGMENT_ASSIGNMENT_SQL = _profile_ctes(AS_OF) + """
SELECT * FROM assigned
"""

VALUE_SEGMENTATION_JOB_SQL = _profile_ctes(AS_OF) + f"""
SELECT user_id, 'Value Segment' AS segment_type, user_segment, DATE '{AS_OF}' AS event_date FROM assigned
"""

SEGMENT_GRID_SQL = _profile_ctes(AS_OF) + """
SELECT frequency_band, duration_band, any_value(user_segment) AS user_segment, CAST(count(*) AS BIGINT) AS users
FROM assigned GROUP BY ALL
"""

_SUMMARY_CTE = _profile_ctes(AS_OF) + """
, counts AS (SELECT user_segment, CAST(count(*) AS BIGINT) AS users FROM assigned GROUP BY ALL)
, total AS (SELECT CAST(coalesce(sum(users), 0) AS BIGINT) AS users FROM counts WHERE user_segment <> 'Not streamed')
, summary AS (
    SELECT c.user_segment, c.users,
           CASE WHEN c.user_segment = 'Not streamed' THEN NULL
                ELSE CAST(round(c.users * 100.0 / t.users) AS BIGINT) END AS share
    FROM counts c, total t
    UNION ALL
    SELECT 'Total', users, 100 FROM total
)
"""

SEGMENT_SUMMARY_SQL = _SUMMARY_CTE + """
SELECT * FROM summary
"""

STRATEGY_CTE = """
, strategy(user_segment, rank, action, strategy) AS (
    VALUES ('Superstars', 7, 'Treat me like royalty', 'Retain'), ('Loyals', 6, 'Reward and retain', 'Retain'),
           ('Casual', 5, 'Keep me interested', 'Grow'), ('Up and coming', 4, 'Encourage me', 'Grow'),
           ('Getting to grips', 3, 'Give me a reason', 'Grow'), ('Unconvinced', 2, 'Give me some guidance', 'Engage'),
           ('Been and Gone', 1, 'Help me', 'Engage'), ('Not streamed', 0, NULL, NULL)
)
"""

SEGMENT_STRATEGY_SQL = _SUMMARY_CTE + STRATEGY_CTE + """
SELECT s.user_segment, CAST(g.rank AS INTEGER) AS rank, s.users, s.share,
       CAST(g.action AS VARCHAR) AS action, CAST(g.strategy AS VARCHAR) AS strategy
FROM summary s LEFT JOIN strategy g USING (user_segment)
WHERE s.user_segment <> 'Total'
"""

SILENT_LISTENERS_SQL = f"""
SELECT user_id, signup_at, plan, country,
       CAST(DATE '{AS_OF}' - CAST(signup_at AS DATE) AS INTEGER) AS days_since_signup
FROM listeners l
WHERE NOT EXISTS (SELECT 1 FROM listens x WHERE x.user_id = l.user_id)
"""

_CURRENT_VALUE_CTE = OBSERVATIONS_CTE + """
, current_value AS (
    SELECT user_id, user_segment FROM nb WHERE next_date IS NULL AND segment_type = 'Value Segment'
)
"""

CURRENT_SEGMENT_BY_PLAN_SQL = _CURRENT_VALUE_CTE + """
SELECT c.user_segment, lower(trim(l.plan)) AS plan, CAST(count(*) AS BIGINT) AS users
FROM current_value c LEFT JOIN listeners l USING (user_id) GROUP BY ALL
"""

_RECENT_LISTENS = f"""
, recent AS (
    SELECT * FROM listens
    WHERE started_at >= TIMESTAMP '{AS_OF - dt.timedelta(days=28)} 00:00:00'
      AND started_at < TIMESTAMP '{AS_OF} 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY listen_id, user_id, track_id, started_at, seconds, device
                               ORDER BY received_at) = 1
)
"""

TOP_TRACKS_BY_SEGMENT_SQL = _CURRENT_VALUE_CTE + _RECENT_LISTENS + """
, per AS (
    SELECT c.user_segment, r.track_id, CAST(count(DISTINCT r.user_id) AS BIGINT) AS listeners,
           CAST(sum(coalesce(r.seconds, 0)) AS BIGINT) AS seconds
    FROM recent r JOIN current_value c USING (user_id)
    WHERE r.track_id IS NOT NULL GROUP BY ALL
)
SELECT p.user_segment, CAST(p.rank AS INTEGER) AS rank, p.track_id, t.title, t.artist, p.listeners, p.seconds
FROM (SELECT *, row_number() OVER (PARTITION BY user_segment ORDER BY listeners DESC, seconds DESC, track_id)
      AS rank FROM per) p
LEFT JOIN tracks t USING (track_id)
WHERE p.rank <= 10
"""

GENRE_MIX_BY_SEGMENT_SQL = _CURRENT_VALUE_CTE + _RECENT_LISTENS + """
, per AS (
    SELECT c.user_segment, coalesce(lower(trim(t.genre)), 'unknown') AS genre,
           CAST(sum(coalesce(r.seconds, 0)) AS BIGINT) AS seconds
    FROM recent r JOIN current_value c USING (user_id) LEFT JOIN tracks t USING (track_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(seconds) OVER (PARTITION BY user_segment) <> 0
               THEN seconds / sum(seconds) OVER (PARTITION BY user_segment) END AS share
FROM per
"""

DEVICE_MIX_BY_SEGMENT_SQL = _CURRENT_VALUE_CTE + _RECENT_LISTENS + """
SELECT c.user_segment, coalesce(lower(trim(r.device)), 'unknown') AS device, CAST(count(*) AS BIGINT) AS plays,
       CAST(sum(coalesce(r.seconds, 0)) AS BIGINT) AS seconds
FROM recent r JOIN current_value c USING (user_id) GROUP BY ALL
"""

SIGNUP_COHORT_ACTIVITY_SQL = """
WITH cohorts AS (
    SELECT user_id, CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month FROM listeners
)
, months AS (
    SELECT CAST(unnest(range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 MONTH)) AS DATE) AS activity_month
)
, active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', started_at) AS DATE) AS activity_month
    FROM listens WHERE user_id IS NOT NULL
)
SELECT c.cohort_month, m.activity_month, CAST(count(DISTINCT c.user_id) AS BIGINT) AS cohort_size,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS active,
       count(DISTINCT a.user_id) / count(DISTINCT c.user_id) AS share
FROM cohorts c CROSS JOIN months m
LEFT JOIN active a ON a.user_id = c.user_id AND a.activity_month = m.activity_month
GROUP BY ALL
"""

HOT_ACCOUNT_SHARE_SQL = UNIQUE_LISTENS_CTE + """
, per AS (SELECT user_id, CAST(count(*) AS BIGINT) AS plays FROM u WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, user_id) AS INTEGER) AS rank, user_id, plays,
       plays / (SELECT sum(plays) FROM per) AS share
FROM per ORDER BY plays DESC, user_id LIMIT 20
"""

LATE_LISTENS_SQL = """
WITH arrivals AS (
    SELECT started_at, received_at AS arrived_at FROM listens
    QUALIFY row_number() OVER (PARTITION BY listen_id, user_id, track_id, started_at, seconds, device
                               ORDER BY received_at) = 1
)
SELECT CAST(started_at AS DATE) AS listen_date, CAST(count(*) AS BIGINT) AS listens,
       CAST(count(*) FILTER (WHERE arrived_at > started_at + INTERVAL 24 HOUR) AS BIGINT) AS late,
       max((epoch_us(arrived_at) - epoch_us(started_at)) / 3600000000.0) AS max_delay_hours
FROM arrivals GROUP BY ALL
"""

LISTEN_REDELIVERIES_SQL = """
SELECT listen_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(DISTINCT row(user_id, track_id, started_at, seconds, device)) = 1 AS consistent
FROM listens GROUP BY listen_id HAVING count(*) > 1
"""

ORPHAN_USER_REFERENCES_SQL = """
SELECT 'listens' AS source, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM listens x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listeners l WHERE l.user_id = x.user_id)
UNION ALL
SELECT 'segment_facts', CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT)
FROM segment_facts x WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listeners l WHERE l.user_id = x.user_id)
"""

SEGMENT_LISTENING_VOLUME_SQL = OBSERVATIONS_CTE + """
, iv AS (
    SELECT user_id, user_segment, greatest(event_date, DATE '2022-01-01') AS s,
           least(coalesce(next_date, DATE '2022-07-01'), DATE '2022-07-01') AS e
    FROM nb WHERE segment_type = 'Value Segment'
)
, m AS (
    SELECT user_id, user_segment, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date
    FROM iv WHERE s < e
)
, u AS (
    SELECT * FROM listens QUALIFY row_number() OVER (PARTITION BY listen_id, user_id, track_id, started_at, seconds, device
                               ORDER BY received_at) = 1
)
, act AS (
    SELECT user_id, day, count(listen_id) AS plays, sum(coalesce(seconds, 0)) AS secs
    FROM (
        SELECT user_id, CAST(started_at AS DATE) AS day, listen_id, max(seconds) AS seconds
        FROM u WHERE user_id IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT m.segment_date, m.user_segment, CAST(count(*) AS BIGINT) AS members,
       CAST(count(a.user_id) AS BIGINT) AS active, CAST(coalesce(sum(a.plays), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(a.secs), 0) AS BIGINT) AS seconds
FROM m LEFT JOIN act a ON a.user_id = m.user_id AND a.day = m.segment_date
GROUP BY ALL
"""

ASSIGNED_VS_LOGGED_SQL = _profile_ctes(AS_OF) + f"""
, logged AS (
    SELECT user_id, user_segment AS logged_segment
    FROM ({OBSERVATIONS_CTE} SELECT * FROM obs) o
    WHERE segment_type = 'Value Segment' AND event_date < DATE '{AS_OF}'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_date DESC, user_segment DESC NULLS LAST) = 1
)
SELECT lg.logged_segment, a.user_segment AS assigned_segment, CAST(count(*) AS BIGINT) AS users,
       lg.logged_segment IS NOT DISTINCT FROM a.user_segment AS agree
FROM assigned a LEFT JOIN logged lg USING (user_id) GROUP BY ALL
"""

SEGMENTATION_HISTORY_SQL = UNIQUE_LISTENS_CTE + f"""
, d AS (
    SELECT user_id, day, sum(coalesce(seconds, 0)) AS secs
    FROM (
        SELECT user_id, CAST(started_at AS DATE) AS day, listen_id, max(seconds) AS seconds
        FROM u WHERE user_id IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
, runs AS (SELECT CAST(DATE '{AS_OF}' - CAST(7 * k AS INTEGER) AS DATE) AS r FROM range(22) t(k))
, p AS (
    SELECT runs.r, d.user_id, count(*) AS days, count(DISTINCT (runs.r - 1 - d.day) // 7) AS weeks,
           sum(d.secs) AS secs
    FROM d JOIN runs ON d.day >= runs.r - 28 AND d.day < runs.r
    GROUP BY ALL
)
, profile AS (
    SELECT l.user_id, runs.r, coalesce(p.days, 0) AS active_days, coalesce(p.weeks, 0) AS active_weeks,
           coalesce(p.secs, 0) AS seconds
    FROM listeners l CROSS JOIN runs LEFT JOIN p ON p.user_id = l.user_id AND p.r = runs.r
)
, banded AS (
    SELECT user_id, r,
           CASE WHEN active_days = 28 THEN 'daily' WHEN active_days >= 20 THEN 'almost daily'
                WHEN active_weeks = 4 THEN 'weekly' WHEN active_weeks = 3 THEN 'only 3 weeks'
                WHEN active_weeks = 2 THEN 'only 2 weeks'
                WHEN active_weeks = 1 AND active_days >= 2 THEN 'only 1 week'
                WHEN active_days = 1 THEN 'only 1 day' ELSE 'none' END AS frequency_band,
           CASE WHEN seconds > 21600 THEN 'high' WHEN seconds > 3600 THEN 'medium' ELSE 'low' END AS duration_band
    FROM profile
)
""" + GRID_CTE + """
SELECT b.user_id, 'Value Segment' AS segment_type, g.user_segment, b.r AS event_date
FROM banded b JOIN grid g USING (frequency_band, duration_band)
"""

_EXPORT_CTE = """
WITH cleaned AS (
    SELECT file_name, line_no, line,
           regexp_replace(replace(CASE WHEN contains(line, chr(9)) THEN line ELSE replace(line, ',', chr(9)) END,
                                  '"', ''), '\\s+$', '') AS c
    FROM segment_exports
)
, split AS (
    SELECT *, string_split(c, chr(9)) AS f FROM cleaned
)
, parsed AS (
    SELECT file_name, line_no, line, starts_with(c, 'user_id') AS header, len(f) AS n,
           CASE WHEN len(f) = 6 THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
           CASE WHEN len(f) = 6 THEN f[2] END AS segment_type,
           CASE WHEN len(f) = 6 THEN f[3] END AS user_segment,
           CASE WHEN len(f) = 6 THEN try_strptime(TRY_CAST(f[4] AS INTEGER)::VARCHAR || '-'
                || TRY_CAST(f[5] AS INTEGER)::VARCHAR || '-' || TRY_CAST(f[6] AS INTEGER)::VARCHAR, '%Y-%m-%d')::DATE
           END AS event_date
    FROM split
)
, classified AS (
    SELECT *, CASE WHEN header THEN 'header' WHEN n <> 6 THEN 'fields' WHEN user_id IS NULL THEN 'user_id'
                   WHEN event_date IS NULL THEN 'date' ELSE 'accepted' END AS status
    FROM parsed
)
"""

SEGMENT_EXPORT_INGEST_SQL = _EXPORT_CTE + """
SELECT file_name, line_no, user_id, segment_type, user_segment, event_date
FROM classified WHERE status = 'accepted'
"""

EXPORT_FILE_REPORT_SQL = _EXPORT_CTE + """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE status = 'header') AS BIGINT) AS headers,
       CAST(count(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE status = 'fields') AS BIGINT) AS rejected_fields,
       CAST(count(*) FILTER (WHERE status = 'user_id') AS BIGINT) AS rejected_user_id,
       CAST(count(*) FILTER (WHERE status = 'date') AS BIGINT) AS rejected_date
FROM classified GROUP BY file_name
"""

EXPORT_ORDER_VIOLATIONS_SQL = _EXPORT_CTE + """
, ordered AS (
    SELECT file_name, line_no, user_id, segment_type, event_date,
           lag(event_date) OVER (PARTITION BY file_name, user_id, segment_type ORDER BY line_no) AS previous_date
    FROM classified WHERE status = 'accepted'
)
SELECT * FROM ordered WHERE event_date < previous_date
"""

SEGMENT_MOVE_CAMPAIGN_SQL = f"""
WITH now AS ({_profile_ctes(AS_OF)} SELECT * FROM assigned),
before AS ({_profile_ctes(AS_OF - dt.timedelta(days=28))} SELECT * FROM assigned)
{STRATEGY_CTE}
SELECT user_id, b.user_segment AS before_segment, n.user_segment,
       CASE WHEN s.rank > o.rank THEN 'up' WHEN s.rank < o.rank THEN 'down' END AS direction,
       CAST(s.action AS VARCHAR) AS action, CAST(s.strategy AS VARCHAR) AS strategy
FROM listeners JOIN now n USING (user_id) JOIN before b USING (user_id)
LEFT JOIN strategy s ON s.user_segment = n.user_segment LEFT JOIN strategy o ON o.user_segment = b.user_segment
WHERE marketing_opt_in AND n.user_segment <> b.user_segment
"""

EXPORT_BACKFILL_SQL = OBSERVATIONS_CTE + """
, exported AS (""" + SEGMENT_EXPORT_INGEST_SQL + """)
, both_sources AS (
    SELECT user_id, segment_type, user_segment, event_date, true AS l, false AS e FROM obs
    UNION ALL
    SELECT user_id, segment_type, user_segment, event_date, false, true FROM exported
)
SELECT user_id, segment_type, user_segment, event_date, bool_or(l) AS in_log, bool_or(e) AS in_exports
FROM both_sources GROUP BY ALL
"""

# A range join of moves with active days; the Spark plan sums over windows instead.
LISTENING_AROUND_MOVES_SQL = OBSERVATIONS_CTE + f"""
, daily AS ({LISTEN_DAILY_ACTIVITY_SQL})
, moves AS (
    SELECT row_number() OVER () AS move, user_id, prev_segment AS before_segment, user_segment AS after_segment, event_date
    FROM nb
    WHERE segment_type = 'Value Segment' AND prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment
      AND event_date BETWEEN DATE '2022-01-29' AND DATE '2022-06-03'
)
, sums AS (
    SELECT move, before_segment, after_segment,
           count(activity_date) FILTER (activity_date < event_date) AS days_before,
           count(activity_date) FILTER (activity_date >= event_date) AS days_after,
           coalesce(sum(seconds) FILTER (activity_date < event_date), 0) AS seconds_before,
           coalesce(sum(seconds) FILTER (activity_date >= event_date), 0) AS seconds_after
    FROM moves m LEFT JOIN daily d
      ON d.user_id = m.user_id AND d.activity_date >= m.event_date - 28 AND d.activity_date < m.event_date + 28
    GROUP BY ALL
)
SELECT before_segment, after_segment, CAST(count(*) AS BIGINT) AS moves,
       avg(days_before) AS mean_days_before, avg(days_after) AS mean_days_after,
       avg(seconds_before) AS mean_seconds_before, avg(seconds_after) AS mean_seconds_after
FROM sums GROUP BY ALL
"""
