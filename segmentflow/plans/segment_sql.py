"""Reference SQL (DuckDB dialect) for the segment-log reports.

Each constant is a self-contained query over views named after the raw
tables (``segment_facts``, ``listeners``, ...). They state the same results
as the Spark plans in a deliberately different shape (day-by-day expansion
instead of end-point sums, ``lag`` plus ``UNION ALL`` instead of one pass),
so the test suite can compare the two.
"""

# Observations with a date built from the text parts; `obs` is one row per
# usable fact, `dobs` one row per distinct observation, `nb` adds neighbours.
OBSERVATIONS_CTE = """
WITH parts AS (
    SELECT user_id, segment_type, user_segment, loaded_at,
           TRY_CAST(fact_year AS INTEGER) AS y,
           TRY_CAST(fact_month AS INTEGER) AS m,
           TRY_CAST(fact_day AS INTEGER) AS d
    FROM segment_facts
),
dated AS (
    SELECT user_id, segment_type, user_segment, loaded_at,
           CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 THEN
               CASE WHEN d BETWEEN 1 AND day(last_day(make_date(y, m, 1)))
                    THEN make_date(y, m, d) END
           END AS event_date
    FROM parts
),
obs AS (
    SELECT user_id, segment_type, user_segment, event_date, loaded_at
    FROM dated WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
dobs AS (
    SELECT DISTINCT user_id, segment_type, user_segment, event_date FROM obs
),
nb AS (
    SELECT *,
           lag(user_segment) OVER tl AS prev_segment,
           lag(event_date) OVER tl AS prev_date,
           lead(event_date) OVER tl AS next_date
    FROM dobs
    WINDOW tl AS (PARTITION BY user_id, segment_type ORDER BY event_date, user_segment NULLS FIRST)
)
"""

CANONICAL_SEGMENT_LOG_SQL = OBSERVATIONS_CTE + """
SELECT user_id, segment_type, user_segment, event_date, loaded_at FROM obs
"""

SEGMENT_FACT_REJECTS_SQL = OBSERVATIONS_CTE + """
SELECT s.user_id, s.segment_type, s.user_segment, s.fact_year, s.fact_month, s.fact_day, s.loaded_at,
       CASE WHEN s.user_id IS NULL THEN 'user_id' ELSE 'date' END AS reason
FROM (SELECT f.*,
             CASE WHEN TRY_CAST(fact_year AS INTEGER) BETWEEN 1 AND 9999
                   AND TRY_CAST(fact_month AS INTEGER) BETWEEN 1 AND 12 THEN
                 CASE WHEN TRY_CAST(fact_day AS INTEGER) BETWEEN 1 AND
                           day(last_day(make_date(TRY_CAST(fact_year AS INTEGER), TRY_CAST(fact_month AS INTEGER), 1)))
                      THEN 1 END END AS ok
      FROM segment_facts f) s
WHERE s.user_id IS NULL OR s.ok IS NULL
"""

# Census by expanding every non-empty interval into its days.
DAILY_CENSUS_SQL = OBSERVATIONS_CTE + """
, iv AS (
    SELECT segment_type, user_segment, event_date AS s, coalesce(next_date, DATE '2022-07-01') AS e
    FROM nb
)
, days AS (
    SELECT segment_type, user_segment, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date
    FROM iv WHERE s < e
)
SELECT segment_date, segment_type, user_segment, CAST(count(*) AS BIGINT) AS users
FROM days GROUP BY segment_date, segment_type, user_segment
"""

# Transitions as moves from lag() plus terminal rows from the last row.
DAILY_TRANSITIONS_SQL = OBSERVATIONS_CTE + """
, moves AS (
    SELECT segment_type, prev_segment AS before_segment, user_segment AS after_segment,
           event_date AS change_date
    FROM nb WHERE prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment
)
, terminals AS (
    SELECT segment_type, user_segment AS before_segment, 'Current Segment' AS after_segment,
           DATE '2022-07-01' AS change_date
    FROM nb WHERE next_date IS NULL
)
SELECT segment_type, before_segment, after_segment, change_date, CAST(count(*) AS BIGINT) AS users
FROM (SELECT * FROM moves UNION ALL SELECT * FROM terminals)
GROUP BY segment_type, before_segment, after_segment, change_date
"""

# Windows over raw rows (repeats included) rather than distinct observations.
RAW_TIMELINE_CTE = OBSERVATIONS_CTE + """
, raw AS (
    SELECT *,
           row_number() OVER rt AS position,
           lag(user_segment) OVER rt AS r_prev_segment,
           lag(event_date) OVER rt AS r_prev_date,
           lead(event_date) OVER rt AS r_next_date
    FROM obs
    WINDOW rt AS (PARTITION BY user_id, segment_type ORDER BY event_date, user_segment NULLS FIRST)
)
"""

SCOPED_SEGMENT_LOG_SQL = OBSERVATIONS_CTE + """
SELECT user_id, segment_type, user_segment, event_date, loaded_at FROM obs
WHERE segment_type = 'Value Segment' AND event_date BETWEEN DATE '2022-06-01' AND DATE '2022-06-30'
"""

ORDERED_TIMELINES_SQL = RAW_TIMELINE_CTE + """
SELECT user_id, segment_type, user_segment, event_date, CAST(position AS BIGINT) AS position FROM raw
"""

VALIDITY_INTERVALS_SQL = RAW_TIMELINE_CTE + """
SELECT user_id, segment_type, user_segment, event_date AS start_date,
       coalesce(r_next_date, DATE '2022-07-01') AS end_date
FROM raw
"""

PREVIOUS_SEGMENT_PAIRS_SQL = RAW_TIMELINE_CTE + """
SELECT user_id, segment_type, user_segment, event_date,
       r_prev_segment AS previous_segment, r_prev_date AS previous_date, position > 1 AS has_previous
FROM raw
"""

LATEST_SEGMENT_SQL = RAW_TIMELINE_CTE + """
SELECT user_id, segment_type, user_segment, event_date, CAST(n AS BIGINT) AS observations
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, segment_type) AS n FROM raw)
WHERE r_next_date IS NULL
"""

USER_DAY_MEMBERSHIP_SQL = OBSERVATIONS_CTE + """
, iv AS (
    SELECT user_id, segment_type, user_segment, event_date AS s, coalesce(next_date, DATE '2022-07-01') AS e
    FROM nb
)
SELECT user_id, segment_type, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date, user_segment
FROM iv WHERE s < e
"""

SEGMENT_MOVES_SQL = OBSERVATIONS_CTE + """
SELECT segment_type, prev_segment AS before_segment, user_segment AS after_segment,
       event_date AS change_date, CAST(count(*) AS BIGINT) AS users
FROM nb WHERE prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment
GROUP BY ALL
"""

CURRENT_SEGMENT_COUNTS_SQL = OBSERVATIONS_CTE + """
SELECT segment_type, user_segment, CAST(count(*) AS BIGINT) AS users
FROM nb WHERE next_date IS NULL GROUP BY ALL
"""

CENSUS_CLIPPED_BACKFILL_SQL = OBSERVATIONS_CTE.replace(
    "FROM dated WHERE user_id IS NOT NULL AND event_date IS NOT NULL",
    "FROM dated WHERE user_id IS NOT NULL AND event_date IS NOT NULL AND event_date < DATE '2022-01-01'",
) + """
, iv AS (
    SELECT segment_type, user_segment, event_date AS s, coalesce(next_date, DATE '2022-01-01') AS e FROM nb
)
, days AS (
    SELECT segment_type, user_segment, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date
    FROM iv WHERE s < e
)
SELECT segment_date, segment_type, user_segment, CAST(count(*) AS BIGINT) AS users FROM days GROUP BY ALL
"""

# The census again, as a base for reports derived from it.
_CENSUS_BODY = DAILY_CENSUS_SQL[len(OBSERVATIONS_CTE):]
CENSUS_CTE = OBSERVATIONS_CTE + """
, census AS (""" + _CENSUS_BODY.replace(", iv AS (", "WITH iv AS (", 1).replace(
    "\n, iv AS (", "iv AS (", 1
) + """)
"""

SORTED_CENSUS_POSITIONS_SQL = CENSUS_CTE + """
SELECT segment_date, segment_type, user_segment, users,
       CAST(row_number() OVER (ORDER BY segment_type, user_segment NULLS FIRST, segment_date) AS BIGINT) AS position
FROM census
"""

SCHEME_DAILY_TOTALS_SQL = CENSUS_CTE + """
SELECT segment_date, segment_type, CAST(sum(users) AS BIGINT) AS users FROM census GROUP BY ALL
"""

SEGMENT_DAILY_SHARE_SQL = CENSUS_CTE + """
SELECT segment_date, segment_type, user_segment, users,
       users / sum(users) OVER (PARTITION BY segment_date, segment_type) AS share
FROM census
"""

MONTH_END_CENSUS_SQL = CENSUS_CTE + """
SELECT * FROM census WHERE segment_date = last_day(segment_date)
"""

CENSUS_TEXT_LINES_SQL = CENSUS_CTE + """
SELECT strftime(segment_date, '%Y-%m-%d') || chr(9) || coalesce(segment_type, '\\N') || chr(9)
       || coalesce(user_segment, '\\N') || chr(9) || CAST(users AS VARCHAR) AS line
FROM census
"""

MONTHLY_SEGMENT_REACH_SQL = USER_DAY_MEMBERSHIP_SQL.replace(
    "SELECT user_id, segment_type, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date, user_segment\nFROM iv WHERE s < e",
    """, m AS (
    SELECT user_id, segment_type, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date, user_segment
    FROM iv WHERE s < e
)
SELECT CAST(date_trunc('month', segment_date) AS DATE) AS month, segment_type, user_segment,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM m GROUP BY ALL""",
)

_TRANSITIONS_BODY = DAILY_TRANSITIONS_SQL[len(OBSERVATIONS_CTE):]
TRANSITIONS_CTE = OBSERVATIONS_CTE + """
, transitions AS (""" + _TRANSITIONS_BODY.replace("\n, moves AS (", "WITH moves AS (", 1) + """)
, flows AS (
    SELECT segment_type, before_segment, after_segment, CAST(sum(users) AS BIGINT) AS sum_users
    FROM transitions GROUP BY ALL
)
, palette(name, color) AS (
    VALUES ('Loyals', 'green'), ('Superstars', 'lightgreen'), ('Casual', 'orange'),
           ('Up and coming', 'grey'), ('Getting to grips', 'lightblue'), ('Unconvinced', 'yellow'),
           ('Been and Gone', 'red'), ('Not streamed', 'pink')
)
, weights AS (
    SELECT segment_type, before_segment, CAST(sum(sum_users) AS BIGINT) AS weight FROM flows GROUP BY ALL
)
"""

FLOW_TOTALS_SQL = TRANSITIONS_CTE + """
SELECT * FROM flows
"""

FLOW_GRAPH_NODES_SQL = TRANSITIONS_CTE + """
SELECT w.segment_type, w.before_segment AS id, w.before_segment AS title,
       coalesce(p.color, 'lightgrey') AS color, w.weight,
       CAST(100 * w.weight // sum(w.weight) OVER (PARTITION BY w.segment_type) AS BIGINT) AS pct,
       coalesce(w.before_segment, '') || chr(10) || CAST(w.weight AS VARCHAR) || ' events' || chr(10)
       || CAST(100 * w.weight // sum(w.weight) OVER (PARTITION BY w.segment_type) AS VARCHAR) || '% of customers' AS label
FROM weights w LEFT JOIN palette p ON p.name = w.before_segment
"""

FLOW_GRAPH_EDGES_SQL = TRANSITIONS_CTE + """
SELECT f.segment_type, f.before_segment, f.after_segment, coalesce(p.color, 'lightgrey') AS color,
       f.sum_users, CAST(100 * f.sum_users // w.weight AS BIGINT) AS value,
       CAST(100 * f.sum_users // w.weight AS VARCHAR) || '%' AS label,
       100 * f.sum_users // w.weight >= 6 AS visible
FROM flows f
JOIN weights w ON w.segment_type = f.segment_type AND w.before_segment IS NOT DISTINCT FROM f.before_segment
LEFT JOIN palette p ON p.name = f.before_segment
"""

FLOW_GRAPH_SUMMARY_SQL = TRANSITIONS_CTE + """
SELECT f.segment_type, CAST(sum(f.sum_users) AS BIGINT) AS total,
       CAST(count(DISTINCT coalesce(f.before_segment, chr(0))) AS BIGINT) AS nodes,
       CAST(count(*) AS BIGINT) AS edges,
       CAST(sum(CASE WHEN 100 * f.sum_users // w.weight < 6 THEN 1 ELSE 0 END) AS BIGINT) AS hidden_edges
FROM flows f
JOIN weights w ON w.segment_type = f.segment_type AND w.before_segment IS NOT DISTINCT FROM f.before_segment
GROUP BY f.segment_type
"""

SEGMENT_TRANSITION_PROBABILITIES_SQL = OBSERVATIONS_CTE + """
, pairs AS (
    SELECT segment_type, prev_segment AS before_segment, user_segment AS after_segment,
           CAST(count(*) AS BIGINT) AS moves
    FROM nb WHERE prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment
    GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY segment_type, before_segment) AS probability FROM pairs
"""

SEGMENT_DAILY_FLOW_SQL = OBSERVATIONS_CTE + """
, ev AS (
    SELECT segment_type, user_segment AS seg, event_date AS d, 1 AS s, 0 AS i, 0 AS o FROM nb WHERE prev_date IS NULL
    UNION ALL
    SELECT segment_type, user_segment, event_date, 0, 1, 0 FROM nb
    WHERE prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment
    UNION ALL
    SELECT segment_type, prev_segment, event_date, 0, 0, 1 FROM nb
    WHERE prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment
)
SELECT segment_type, seg AS user_segment, d AS flow_date, CAST(sum(s) AS BIGINT) AS starts,
       CAST(sum(i) AS BIGINT) AS moves_in, CAST(sum(o) AS BIGINT) AS moves_out,
       CAST(sum(s) + sum(i) - sum(o) AS BIGINT) AS net
FROM ev GROUP BY ALL
"""

FIRST_ENTRY_COUNTS_SQL = OBSERVATIONS_CTE + """
SELECT segment_type, user_segment, entry_date, CAST(count(*) AS BIGINT) AS users
FROM (SELECT user_id, segment_type, user_segment, min(event_date) AS entry_date FROM obs GROUP BY ALL)
GROUP BY ALL
"""

STAYS_CTE = OBSERVATIONS_CTE + """
, starts AS (
    SELECT * FROM nb WHERE prev_date IS NULL OR prev_segment IS DISTINCT FROM user_segment
)
, stays AS (
    SELECT user_id, segment_type, user_segment, event_date,
           lead(event_date) OVER (PARTITION BY user_id, segment_type ORDER BY event_date, user_segment NULLS FIRST) AS nxt
    FROM starts
)
"""

SEGMENT_DWELL_TIMES_SQL = STAYS_CTE + """
SELECT segment_type, user_segment, CAST(count(*) AS BIGINT) AS stays,
       CAST(avg(nxt - event_date) AS DOUBLE) AS mean_days,
       CAST(min(nxt - event_date) AS INTEGER) AS min_days, CAST(max(nxt - event_date) AS INTEGER) AS max_days
FROM stays WHERE nxt IS NOT NULL GROUP BY ALL
"""

DWELL_TIME_BY_COUNTRY_SQL = STAYS_CTE + """
SELECT segment_type, user_segment, upper(trim(country)) AS country, CAST(count(*) AS BIGINT) AS stays,
       CAST(avg(nxt - event_date) AS DOUBLE) AS mean_days,
       CAST(min(nxt - event_date) AS INTEGER) AS min_days, CAST(max(nxt - event_date) AS INTEGER) AS max_days
FROM stays LEFT JOIN listeners USING (user_id) WHERE nxt IS NOT NULL GROUP BY ALL
"""

# A calendar for each segment, joined with its census; the Spark plan fills gaps between census rows.
CENSUS_CHANGE_SCORES_SQL = f"""
WITH census AS ({DAILY_CENSUS_SQL}),
days AS (
    SELECT segment_type, user_segment,
           CAST(unnest(range(min(segment_date), DATE '2022-07-01', INTERVAL 1 DAY)) AS DATE) AS segment_date
    FROM census WHERE segment_date < DATE '2022-07-01' GROUP BY segment_type, user_segment
),
series AS (
    SELECT d.*, coalesce(c.users, 0) AS users
    FROM days d LEFT JOIN census c ON c.segment_type = d.segment_type AND c.segment_date = d.segment_date
        AND c.user_segment IS NOT DISTINCT FROM d.user_segment
),
changes AS (
    SELECT *, users - lag(users) OVER (PARTITION BY segment_type, user_segment ORDER BY segment_date) AS change FROM series
)
SELECT segment_type, user_segment, segment_date, CAST(users AS BIGINT) AS users, CAST(change AS BIGINT) AS change,
       CAST(avg(change) OVER w AS DOUBLE) AS usual_change,
       CASE WHEN max(change) OVER w > min(change) OVER w
            THEN (change - avg(change) OVER w) / stddev_samp(change) OVER w END AS score
FROM changes
WINDOW w AS (PARTITION BY segment_type, user_segment ORDER BY segment_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(change) OVER w = 28
"""

SEGMENT_NAME_REPAIR_SQL = OBSERVATIONS_CTE + """
, types AS (
    SELECT lower(trim(segment_type)) AS scheme, trim(segment_type) AS shown, count(*) AS n FROM obs GROUP BY ALL
)
, best_types AS (
    SELECT scheme, shown FROM types QUALIFY row_number() OVER (PARTITION BY scheme ORDER BY n DESC, shown) = 1
)
, segments AS (
    SELECT lower(trim(segment_type)) AS scheme, lower(trim(user_segment)) AS segment, trim(user_segment) AS shown,
           count(*) AS n
    FROM obs GROUP BY ALL
)
, best_segments AS (
    SELECT scheme, segment, shown FROM segments
    QUALIFY row_number() OVER (PARTITION BY scheme, segment ORDER BY n DESC, shown) = 1
)
SELECT user_id, t.shown AS segment_type, s.shown AS user_segment, event_date,
       bool_or(o.segment_type IS DISTINCT FROM t.shown OR o.user_segment IS DISTINCT FROM s.shown) AS renamed
FROM obs o
JOIN best_types t ON t.scheme = lower(trim(o.segment_type))
JOIN best_segments s ON s.scheme = t.scheme AND s.segment IS NOT DISTINCT FROM lower(trim(o.user_segment))
GROUP BY user_id, t.shown, s.shown, event_date
"""

COMMON_SEGMENT_PATHS_SQL = OBSERVATIONS_CTE + """
, steps AS (
    SELECT user_id, segment_type, user_segment, event_date FROM nb
    WHERE prev_date IS NULL OR prev_segment IS DISTINCT FROM user_segment
)
, triples AS (
    SELECT segment_type, user_segment AS first,
           lead(user_segment, 1) OVER st AS second, lead(user_segment, 2) OVER st AS third,
           lead(event_date, 2) OVER st AS d3
    FROM steps
    WINDOW st AS (PARTITION BY user_id, segment_type ORDER BY event_date, user_segment NULLS FIRST)
)
, counted AS (
    SELECT segment_type, first, second, third, CAST(count(*) AS BIGINT) AS occurrences
    FROM triples WHERE d3 IS NOT NULL GROUP BY ALL
)
SELECT segment_type, CAST(rank AS INTEGER) AS rank, first, second, third, occurrences FROM (
    SELECT *, row_number() OVER (PARTITION BY segment_type ORDER BY occurrences DESC,
           first NULLS FIRST, second NULLS FIRST, third NULLS FIRST) AS rank FROM counted
) WHERE rank <= 20
"""

WINBACK_MOVES_SQL = OBSERVATIONS_CTE + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, user_segment AS after_segment,
       CAST(count(*) AS BIGINT) AS users
FROM nb
WHERE segment_type = 'Value Segment' AND prev_date IS NOT NULL AND prev_segment = 'Been and Gone'
  AND user_segment IS DISTINCT FROM prev_segment
GROUP BY ALL
"""

TIME_TO_CHURN_SQL = OBSERVATIONS_CTE + """
, firsts AS (
    SELECT user_id, user_segment AS first_segment, event_date AS first_date FROM nb
    WHERE segment_type = 'Value Segment' AND prev_date IS NULL
)
, churn AS (
    SELECT user_id, min(event_date) AS churn_date FROM obs
    WHERE segment_type = 'Value Segment' AND user_segment = 'Been and Gone' GROUP BY user_id
)
SELECT first_segment, CAST(count(*) AS BIGINT) AS timelines, CAST(count(churn_date) AS BIGINT) AS churned,
       CAST(avg(churn_date - first_date) AS DOUBLE) AS mean_days
FROM firsts LEFT JOIN churn USING (user_id) GROUP BY first_segment
"""

MONTHLY_TRANSITION_RATES_SQL = CENSUS_CTE + """
, mv AS (
    SELECT segment_type, CAST(date_trunc('month', event_date) AS DATE) AS month,
           prev_segment AS before_segment, user_segment AS after_segment, CAST(count(*) AS BIGINT) AS moves
    FROM nb WHERE prev_date IS NOT NULL AND prev_segment IS DISTINCT FROM user_segment GROUP BY ALL
)
SELECT mv.segment_type, mv.month, mv.before_segment, mv.after_segment, mv.moves,
       CAST(coalesce(c.users, 0) AS BIGINT) AS base_users,
       CASE WHEN coalesce(c.users, 0) > 0 THEN mv.moves / c.users END AS rate
FROM mv LEFT JOIN census c ON c.segment_type = mv.segment_type AND c.segment_date = mv.month
     AND c.user_segment IS NOT DISTINCT FROM mv.before_segment
"""

CENSUS_BY_COUNTRY_SQL = USER_DAY_MEMBERSHIP_SQL.replace(
    "SELECT user_id, segment_type, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date, user_segment\nFROM iv WHERE s < e",
    """, m AS (
    SELECT user_id, segment_type, CAST(unnest(range(s, e, INTERVAL 1 DAY)) AS DATE) AS segment_date, user_segment
    FROM iv WHERE s < e
)
SELECT m.segment_date, m.segment_type, m.user_segment, upper(trim(l.country)) AS country,
       CAST(count(*) AS BIGINT) AS users
FROM m LEFT JOIN listeners l ON l.user_id = m.user_id GROUP BY ALL""",
)

FUTURE_DATED_FACTS_SQL = OBSERVATIONS_CTE + """
SELECT user_id, segment_type, user_segment, event_date, loaded_at,
       CAST(event_date - DATE '2022-07-01' AS INTEGER) AS days_ahead
FROM obs WHERE event_date >= DATE '2022-07-01'
"""

REPEATED_OBSERVATIONS_SQL = OBSERVATIONS_CTE + """
SELECT user_id, segment_type, user_segment, event_date, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM obs GROUP BY ALL HAVING count(*) > 1
"""

LOAD_LATENESS_SQL = OBSERVATIONS_CTE + """
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - event_date > 1) AS BIGINT) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - event_date) AS INTEGER) AS max_lag
FROM obs GROUP BY ALL
"""

BUSIEST_TIMELINES_SQL = OBSERVATIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY observations DESC, user_id, segment_type NULLS FIRST) AS INTEGER) AS rank,
       user_id, segment_type, observations, first_date, last_date
FROM (SELECT user_id, segment_type, CAST(count(*) AS BIGINT) AS observations, min(event_date) AS first_date,
             max(event_date) AS last_date FROM obs GROUP BY ALL)
ORDER BY observations DESC, user_id, segment_type NULLS FIRST LIMIT 20
"""

SEGMENT_LOG_QUALITY_REPORT_SQL = OBSERVATIONS_CTE + """
, distinct_rows AS (
    SELECT segment_type, count(*) AS n FROM (SELECT DISTINCT * FROM segment_facts) GROUP BY segment_type
)
SELECT d.segment_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d.user_id IS NULL) AS BIGINT) AS null_user_id,
       CAST(count(*) FILTER (WHERE d.user_segment IS NULL) AS BIGINT) AS null_segment,
       CAST(count(*) FILTER (WHERE d.event_date IS NULL) AS BIGINT) AS bad_date,
       CAST(count(*) FILTER (WHERE d.event_date >= DATE '2022-07-01') AS BIGINT) AS future,
       CAST(count(*) - any_value(r.n) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE d.event_date IS NOT NULL
                             AND d.loaded_at >= CAST(d.event_date + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT) AS late
FROM dated d LEFT JOIN distinct_rows r ON r.segment_type IS NOT DISTINCT FROM d.segment_type
GROUP BY d.segment_type
"""

SEGMENT_NAME_VARIANTS_SQL = """
WITH spellings AS (
    SELECT 'segment_type' AS "column", CAST(NULL AS VARCHAR) AS scheme_key, segment_type AS spelling,
           lower(trim(segment_type)) AS normal, CAST(count(*) AS BIGINT) AS rows
    FROM segment_facts WHERE segment_type IS NOT NULL GROUP BY segment_type
    UNION ALL
    SELECT 'user_segment', lower(trim(segment_type)), user_segment, lower(trim(user_segment)),
           CAST(count(*) AS BIGINT)
    FROM segment_facts WHERE user_segment IS NOT NULL GROUP BY lower(trim(segment_type)), user_segment
)
SELECT * FROM spellings s
WHERE (SELECT count(*) FROM spellings t WHERE t."column" = s."column"
       AND t.scheme_key IS NOT DISTINCT FROM s.scheme_key AND t.normal = s.normal) >= 2
"""

CENSUS_RESTATEMENTS_SQL = OBSERVATIONS_CTE + """
, days AS (
    SELECT CAST(last_day(d) AS DATE) AS segment_date
    FROM (SELECT unnest(range(date_trunc('month', min(event_date)), DATE '2022-07-01', INTERVAL 1 MONTH)) AS d FROM obs)
)
, seen AS (
    SELECT segment_date, user_id, segment_type, user_segment, event_date,
           CAST(loaded_at AS DATE) <= segment_date + 1 AS published
    FROM days JOIN obs ON event_date <= segment_date
)
, held AS (
    SELECT segment_date, segment_type, user_segment, 1 AS p, 0 AS c FROM seen WHERE published
    QUALIFY row_number() OVER (PARTITION BY segment_date, user_id, segment_type
                               ORDER BY event_date DESC, user_segment DESC NULLS LAST) = 1
    UNION ALL
    SELECT segment_date, segment_type, user_segment, 0, 1 FROM seen
    QUALIFY row_number() OVER (PARTITION BY segment_date, user_id, segment_type
                               ORDER BY event_date DESC, user_segment DESC NULLS LAST) = 1
)
SELECT segment_date, segment_type, user_segment,
       CAST(sum(p) AS BIGINT) AS published_users, CAST(sum(c) AS BIGINT) AS current_users
FROM held GROUP BY ALL
"""

VALUE_BY_LIFE_STAGE_CENSUS_SQL = USER_DAY_MEMBERSHIP_SQL.replace("\nSELECT user_id", "\n, held AS (SELECT user_id") + """)
SELECT v.segment_date, v.user_segment AS value_segment, l.user_segment AS life_stage, CAST(count(*) AS BIGINT) AS users
FROM held v JOIN held l USING (user_id, segment_date)
WHERE v.segment_type = 'Value Segment' AND l.segment_type = 'Life-stage'
GROUP BY ALL
"""
