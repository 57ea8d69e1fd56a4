"""Reference SQL for the jobs, in DuckDB's dialect, over tables registered as views.

Each constant states in plain SQL what one job returns, so tests can compare the
Spark plan with an independent engine. Views are named after the tables:
``tracking``, ``job``, ``master_publisher``, ``warehouse_hourly``,
``tracking_messages``, ``hourly_messages``.
"""

from __future__ import annotations

# Event-time text accepted by the rollup (same rule as functions.timeparse).
_EVENT_TIME = (
    r"TRY_CAST(replace(regexp_extract(ts, '^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?)\s*$', 1),"
    r" 'T', ' ') AS TIMESTAMP)"
)

_PARSED = f"parsed AS (SELECT *, {_EVENT_TIME} AS event_time FROM tracking)"

# Counted events with stored values, plus event_time, dates and hours.
_COUNTED_RAW = f"""{_PARSED},
counted_raw AS (
  SELECT *, CAST(event_time AS DATE) AS dates, CAST(hour(event_time) AS INTEGER) AS hours
  FROM parsed
  WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
    AND event_time IS NOT NULL AND event_time >= TIMESTAMP '1998-01-01 23:59:59'
)"""

_COUNTED = f"""{_COUNTED_RAW},
counted AS (
  SELECT create_time, event_time, dates, hours, job_id, custom_track, bid,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id
  FROM counted_raw
)"""

_GRAIN = "job_id, dates, hours, publisher_id, campaign_id, group_id"

_FUNNEL = f"""{_COUNTED},
funnel AS (
  SELECT {_GRAIN},
         CAST(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click') AS DOUBLE) AS spend_hour,
         CAST(nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS clicks,
         CAST(nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS BIGINT) AS conversions,
         CAST(nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS BIGINT) AS qualified,
         CAST(nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS BIGINT) AS unqualified,
         max(event_time) AS latest_event_time
  FROM counted GROUP BY {_GRAIN}
)"""

_FACT = f"""{_FUNNEL},
fact AS (
  SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
         f.unqualified AS disqualified_application, f.qualified AS qualified_application,
         f.conversions AS conversion, f.clicks, f.spend_hour / f.clicks AS bid_set, f.spend_hour,
         'Cassandra' AS sources, f.latest_event_time AS latest_update_time
  FROM funnel f LEFT JOIN job j ON f.job_id = j.id
)"""

_FACT_COLUMNS = (
    "job_id, dates, hours, publisher_id, company_id, campaign_id, group_id, disqualified_application, "
    "qualified_application, conversion, clicks, bid_set, spend_hour, sources"
)

# The warehouse with its load stamp read as UTC wall-clock time.
_WAREHOUSE = f"""warehouse AS (
  SELECT {_FACT_COLUMNS}, timezone('UTC', latest_update_time) AS latest_update_time FROM warehouse_hourly
)"""

# Exact mark (freshness) and its whole-second text (high-water mark).
_MARK = """mark AS (
  SELECT coalesce(max(timezone('UTC', latest_update_time)), TIMESTAMP '1998-01-01 23:59:59') AS mark,
         max(latest_update_time) IS NULL AS is_default
  FROM warehouse_hourly
)"""

_COMPACT = f"""{_WAREHOUSE},
compact AS (
  SELECT job_id, dates, hours, publisher_id, max(company_id) AS company_id, campaign_id, group_id,
         sum(disqualified_application) AS s_dis, sum(qualified_application) AS s_qual,
         sum(conversion) AS s_conv, sum(clicks) AS s_clicks, sum(spend_hour) AS s_spend,
         max(sources) AS sources, max(latest_update_time) AS latest_update_time
  FROM (SELECT DISTINCT * FROM warehouse) d
  GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
),
compacted AS (
  SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
         CAST(s_dis AS BIGINT) AS disqualified_application, CAST(s_qual AS BIGINT) AS qualified_application,
         CAST(s_conv AS BIGINT) AS conversion, CAST(s_clicks AS BIGINT) AS clicks,
         CASE WHEN s_clicks <> 0 THEN s_spend / s_clicks END AS bid_set, s_spend AS spend_hour,
         sources, latest_update_time
  FROM compact
)"""

JOB_HOURLY = f"WITH {_FACT} SELECT {_FACT_COLUMNS} FROM fact"

CLEAN_EVENTS = f"WITH {_COUNTED} SELECT * FROM counted"

HOURLY_FUNNEL = f"""WITH {_FUNNEL}
SELECT {_GRAIN}, spend_hour / clicks AS bid_set, clicks, spend_hour, conversions, qualified, unqualified
FROM funnel"""

HOURLY_CLICKS = f"""WITH {_FUNNEL}
SELECT {_GRAIN}, spend_hour / clicks AS bid_set, clicks, spend_hour FROM funnel WHERE clicks IS NOT NULL"""

HOURLY_CONVERSIONS = f"WITH {_FUNNEL} SELECT {_GRAIN}, conversions FROM funnel WHERE conversions IS NOT NULL"

HOURLY_QUALIFIED = f"WITH {_FUNNEL} SELECT {_GRAIN}, qualified FROM funnel WHERE qualified IS NOT NULL"

HOURLY_UNQUALIFIED = f"WITH {_FUNNEL} SELECT {_GRAIN}, unqualified FROM funnel WHERE unqualified IS NOT NULL"

ENRICH_COMPANY = f"""WITH {_FUNNEL}
SELECT f.job_id, f.dates, f.hours, f.publisher_id, f.campaign_id, f.group_id, j.company_id,
       f.spend_hour / f.clicks AS bid_set, f.clicks, f.spend_hour, f.conversions, f.qualified, f.unqualified
FROM funnel f LEFT JOIN job j ON f.job_id = j.id"""

SCAN_TRACKING = """SELECT create_time, bid, bn, campaign_id, cd, custom_track, de, dl, dt, ed, ev, group_id, id,
       job_id, md, publisher_id, rl, sr, ts, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source,
       utm_term, v, vp
FROM tracking"""

HIGH_WATER_MARK = f"""WITH {_MARK}
SELECT strftime(mark, '%Y-%m-%d %H:%M:%S') AS mark, is_default FROM mark"""

LATEST_EVENT_TIME = f"""WITH {_PARSED}
SELECT max(event_time) AS latest_ts, count(event_time) AS valid_rows, count(*) AS all_rows FROM parsed"""

EVENTS_SINCE = f"""WITH {_PARSED}, {_MARK}
SELECT create_time, ts, event_time, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM parsed, mark WHERE event_time >= date_trunc('second', mark.mark)"""

FRESHNESS = f"""WITH {_COUNTED}, {_MARK}
SELECT (SELECT max(event_time) FROM counted) AS source_latest, mark.mark AS mark,
       coalesce((SELECT max(event_time) FROM counted) > mark.mark, false) AS has_new_data
FROM mark"""

_DAY_SUMS = """CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversions,
       CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified,
       CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS disqualified,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend"""

DAILY_JOB_SUMMARY = f"""WITH {_FACT}
SELECT job_id, dates, company_id, clicks, conversions, qualified, disqualified, spend,
       CASE WHEN clicks <> 0 THEN spend / clicks END AS avg_bid
FROM (SELECT job_id, dates, max(company_id) AS company_id, {_DAY_SUMS} FROM fact GROUP BY job_id, dates) d"""

COMPANY_DAILY = f"""WITH {_FACT}
SELECT company_id, dates, count(DISTINCT job_id) AS jobs,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversions,
       CAST(coalesce(sum(qualified_application), 0) + coalesce(sum(disqualified_application), 0) AS BIGINT)
         AS applications,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend
FROM fact GROUP BY company_id, dates"""

PUBLISHER_DAILY = f"""WITH {_FACT}
SELECT publisher_id, dates, clicks, conversions, qualified + disqualified AS applications, spend,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS conversion_rate,
       CASE WHEN conversions <> 0 THEN spend / conversions END AS cost_per_conversion
FROM (SELECT publisher_id, dates, {_DAY_SUMS} FROM fact GROUP BY publisher_id, dates) d"""

CAMPAIGN_DAILY = f"""WITH {_FACT}
SELECT campaign_id, dates,
       count(DISTINCT job_id) FILTER (WHERE coalesce(clicks, 0) > 0) AS jobs,
       count(DISTINCT publisher_id) FILTER (WHERE coalesce(clicks, 0) > 0) AS publishers,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend
FROM fact GROUP BY campaign_id, dates"""

GROUP_DAILY = f"""WITH {_FACT}
SELECT group_id, dates, jobs, clicks, qualified + disqualified AS applications, spend,
       CASE WHEN qualified + disqualified <> 0 THEN qualified / (qualified + disqualified) END AS qualified_rate
FROM (SELECT group_id, dates, count(DISTINCT job_id) AS jobs, {_DAY_SUMS} FROM fact GROUP BY group_id, dates) d"""

TOP_JOBS_DAILY = f"""WITH {_FACT},
per_job AS (
  SELECT dates, job_id, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend
  FROM fact GROUP BY dates, job_id
),
ranked AS (
  SELECT dates, CAST(row_number() OVER (PARTITION BY dates ORDER BY clicks DESC, job_id) AS INTEGER) AS rank,
         job_id, clicks, spend
  FROM per_job WHERE clicks > 0
)
SELECT * FROM ranked WHERE rank <= 10"""

HOUR_OF_DAY_PROFILE = f"""WITH {_FACT},
per_day AS (
  SELECT publisher_id, hours, dates, coalesce(sum(clicks), 0) AS clicks
  FROM fact GROUP BY publisher_id, hours, dates
),
per_hour AS (
  SELECT publisher_id, hours, CAST(sum(clicks) AS BIGINT) AS clicks, count(*) AS active_days
  FROM per_day WHERE clicks > 0 GROUP BY publisher_id, hours
)
SELECT publisher_id, hours, clicks, active_days, clicks / active_days AS clicks_per_active_day,
       clicks / sum(clicks) OVER (PARTITION BY publisher_id) AS share
FROM per_hour"""

JOB_FUNNEL_RATES = f"""WITH {_FACT}
SELECT job_id, clicks, conversions, qualified, disqualified,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS conversion_rate,
       CASE WHEN qualified + disqualified <> 0 THEN qualified / (qualified + disqualified) END AS qualified_rate
FROM (SELECT job_id, {_DAY_SUMS} FROM fact GROUP BY job_id) d"""

COMPACT_WAREHOUSE = f"WITH {_COMPACT} SELECT * FROM compacted"

WAREHOUSE_DAILY_TOTALS = f"""WITH {_COMPACT}
SELECT dates, count(*) AS grains,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversion), 0) AS BIGINT) AS conversions,
       CAST(coalesce(sum(qualified_application), 0) AS BIGINT) AS qualified,
       CAST(coalesce(sum(disqualified_application), 0) AS BIGINT) AS disqualified,
       CAST(coalesce(sum(spend_hour), 0) AS DOUBLE) AS spend,
       max(latest_update_time) AS last_update
FROM compacted GROUP BY dates"""

_REASON = r"""CASE
  WHEN ts IS NULL THEN 'null_ts'
  WHEN event_time IS NULL THEN 'bad_ts'
  WHEN event_time < TIMESTAMP '1998-01-01 23:59:59' THEN 'too_old'
  WHEN job_id IS NULL THEN 'null_job'
  WHEN custom_track IS NULL THEN 'null_action'
  WHEN custom_track IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'ok'
  WHEN lower(regexp_replace(custom_track, '^\s+|\s+$', '', 'g'))
       IN ('click', 'conversion', 'qualified', 'unqualified') THEN 'near_action'
  ELSE 'other_action' END"""

TRACKING_QUALITY = f"""WITH {_PARSED}
SELECT reason, count(*) AS "rows", count(*) / (SELECT count(*) FROM tracking) AS share
FROM (SELECT {_REASON} AS reason FROM parsed) r GROUP BY reason"""

QUARANTINE_EVENTS = f"""WITH {_PARSED}
SELECT create_time, reason, ts, custom_track, job_id
FROM (SELECT *, {_REASON} AS reason FROM parsed) r WHERE reason <> 'ok'"""

ORPHAN_JOBS = f"""WITH {_COUNTED}
SELECT job_id, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event
FROM counted WHERE job_id NOT IN (SELECT id FROM job WHERE id IS NOT NULL)
GROUP BY job_id"""

ATTRIBUTE_MISMATCH = f"""WITH {_COUNTED_RAW}
SELECT c.job_id, count(*) AS events,
       count(*) FILTER (WHERE coalesce(c.campaign_id, 0) <> coalesce(j.campaign_id, 0)) AS campaign_mismatches,
       count(*) FILTER (WHERE coalesce(c.group_id, 0) <> coalesce(j.group_id, 0)) AS group_mismatches
FROM counted_raw c JOIN job j ON c.job_id = j.id
GROUP BY c.job_id
HAVING count(*) FILTER (WHERE coalesce(c.campaign_id, 0) <> coalesce(j.campaign_id, 0)) > 0
    OR count(*) FILTER (WHERE coalesce(c.group_id, 0) <> coalesce(j.group_id, 0)) > 0"""

UNKNOWN_PUBLISHERS = f"""WITH {_COUNTED_RAW}
SELECT publisher_id, count(*) AS events, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM counted_raw
WHERE publisher_id IS NOT NULL
  AND publisher_id NOT IN (SELECT id FROM master_publisher WHERE id IS NOT NULL)
GROUP BY publisher_id"""

DISTINCT_PUBLISHERS = "SELECT DISTINCT id AS publisher_id FROM master_publisher"

DUPLICATE_JOB_IDS = """SELECT id AS job_id, count(*) AS "rows", count(DISTINCT company_id) AS companies
FROM job GROUP BY id HAVING count(*) > 1"""

DOUBLE_CLICKS = f"""WITH {_COUNTED_RAW},
twins AS (
  SELECT job_id, dates, count(*) AS k FROM counted_raw
  GROUP BY bid, bn, campaign_id, cd, custom_track, de, dl, dt, ed, ev, group_id, id, job_id, md,
           publisher_id, rl, sr, ts, tz, ua, uid, utm_campaign, utm_content, utm_medium, utm_source,
           utm_term, v, vp, dates
)
SELECT job_id, dates, CAST(sum(k) AS BIGINT) AS events, CAST(sum(k - 1) AS BIGINT) AS repeated_rows,
       sum(k - 1) / sum(k) AS repeat_share
FROM twins GROUP BY job_id, dates HAVING sum(k - 1) > 0"""

TOPIC_OFFSETS = """SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS replayed_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       timezone('UTC', min("timestamp")) AS first_timestamp, timezone('UTC', max("timestamp")) AS last_timestamp
FROM (SELECT * FROM tracking_messages UNION ALL SELECT * FROM hourly_messages) m
GROUP BY topic, "partition\""""

JOB_DIMENSION = "SELECT id AS job_id, company_id, group_id, campaign_id FROM job"

BACKFILL_RANGE = f"""WITH {_FACT}, {_WAREHOUSE}
SELECT * FROM warehouse
WHERE dates IS NULL OR dates NOT BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'
UNION ALL
SELECT {_FACT_COLUMNS}, latest_update_time FROM fact
WHERE dates BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"""

INCREMENTAL_LOAD = f"""WITH {_FACT}, {_WAREHOUSE}, {_MARK},
gate AS (
  SELECT coalesce((SELECT max(event_time) FROM counted) > mark.mark, false) AS has_new,
         CAST(mark.mark AS DATE) AS first_day
  FROM mark
)
SELECT w.* FROM warehouse w, gate
WHERE NOT gate.has_new OR w.dates IS NULL OR w.dates < gate.first_day
UNION ALL
SELECT {_FACT_COLUMNS}, latest_update_time FROM fact, gate
WHERE gate.has_new AND fact.dates >= gate.first_day"""

RECONCILE_WAREHOUSE = f"""WITH {_FACT}, {_COMPACT}, {_MARK},
w AS (SELECT c.* FROM compacted c, mark WHERE c.dates BETWEEN DATE '2024-03-01' AND CAST(mark.mark AS DATE)),
k AS (SELECT f.* FROM fact f, mark WHERE f.dates BETWEEN DATE '2024-03-01' AND CAST(mark.mark AS DATE)),
j AS (
  SELECT coalesce(w.job_id, k.job_id) AS job_id, coalesce(w.dates, k.dates) AS dates,
         coalesce(w.hours, k.hours) AS hours, coalesce(w.publisher_id, k.publisher_id) AS publisher_id,
         coalesce(w.campaign_id, k.campaign_id) AS campaign_id, coalesce(w.group_id, k.group_id) AS group_id,
         CASE WHEN w.job_id IS NOT NULL AND k.job_id IS NOT NULL THEN 'both'
              WHEN w.job_id IS NOT NULL THEN 'warehouse_only' ELSE 'lake_only' END AS side,
         coalesce(w.clicks, 0) AS wc, coalesce(k.clicks, 0) AS kc,
         coalesce(w.spend_hour, 0) AS ws, coalesce(k.spend_hour, 0) AS ks,
         coalesce(w.conversion, 0) <> coalesce(k.conversion, 0)
           OR coalesce(w.qualified_application, 0) <> coalesce(k.qualified_application, 0)
           OR coalesce(w.disqualified_application, 0) <> coalesce(k.disqualified_application, 0) AS other_diff
  FROM w FULL OUTER JOIN k
    ON w.job_id = k.job_id AND w.dates = k.dates AND w.hours = k.hours AND w.publisher_id = k.publisher_id
   AND w.campaign_id = k.campaign_id AND w.group_id = k.group_id
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, side,
       CAST(wc AS BIGINT) AS warehouse_clicks, CAST(kc AS BIGINT) AS lake_clicks,
       CAST(ws AS DOUBLE) AS warehouse_spend, CAST(ks AS DOUBLE) AS lake_spend
FROM j WHERE wc <> kc OR ws <> ks OR other_diff"""

PUBLISHER_WEEKLY = f"""
SELECT publisher_id, CAST(date_trunc('week', dates) AS DATE) AS week_start,
       CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks, CAST(sum(coalesce(conversion, 0)) AS BIGINT) AS conversions,
       CAST(sum(coalesce(spend_hour, 0)) AS DOUBLE) AS spend,
       sum(coalesce(conversion, 0)) / nullif(sum(coalesce(clicks, 0)), 0) AS conversion_rate
FROM ({COMPACT_WAREHOUSE.strip().rstrip(";")}) GROUP BY ALL
"""

VISITOR_SESSIONS = f"""WITH {_PARSED},
seen AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY id ORDER BY event_time) > INTERVAL 30 MINUTE AS apart
  FROM parsed WHERE id IS NOT NULL AND event_time IS NOT NULL
),
visits AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY id ORDER BY event_time) AS visit FROM seen
)
SELECT id AS visitor_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(DISTINCT job_id) AS jobs, count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions
FROM visits GROUP BY id, visit"""

CONVERSION_ATTRIBUTION = f"""WITH {_COUNTED_RAW},
ranked AS (
  SELECT v.create_time, v.event_time, v.job_id, coalesce(v.publisher_id, 0) AS publisher_id,
         c.create_time AS click_create_time, c.event_time AS click_time, coalesce(c.publisher_id, 0) AS click_publisher_id,
         row_number() OVER (PARTITION BY v.create_time ORDER BY c.event_time DESC NULLS LAST, c.create_time DESC) AS place
  FROM counted_raw v LEFT JOIN counted_raw c
    ON c.custom_track = 'click' AND c.id = v.id AND c.job_id = v.job_id
    AND c.event_time BETWEEN v.event_time - INTERVAL 30 DAY AND v.event_time
  WHERE v.custom_track = 'conversion'
)
SELECT create_time, event_time, job_id, publisher_id, click_create_time,
       CASE WHEN click_create_time IS NOT NULL THEN click_publisher_id END AS click_publisher_id,
       (epoch_us(event_time) - epoch_us(click_time)) / 1e6 AS seconds_since_click
FROM ranked WHERE place = 1"""

# Every hour of the period for every job, so hours without events are there to be judged.
JOB_HOURLY_ANOMALIES = f"""WITH {_FUNNEL},
period AS (SELECT * FROM funnel WHERE dates BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'),
jobs AS (SELECT job_id, min(dates) AS since FROM period GROUP BY job_id),
calendar AS (
  SELECT job_id, since, CAST(day AS DATE) AS dates, CAST(hour AS INTEGER) AS hours
  FROM jobs, generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) AS days(day), range(24) AS clock(hour)
  WHERE day >= since
),
filled AS (
  SELECT job_id, since, dates, hours, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(spend_hour), 0) AS spend
  FROM calendar LEFT JOIN period USING (job_id, dates, hours) GROUP BY ALL
),
banded AS (
  SELECT *, avg(clicks) OVER week AS expected_clicks, 3 * stddev_pop(clicks) OVER week AS click_band,
         avg(spend) OVER week AS expected_spend, 3 * stddev_pop(spend) OVER week AS spend_band
  FROM filled WINDOW week AS (PARTITION BY job_id, hours ORDER BY dates ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
flagged AS (
  SELECT *, CASE WHEN abs(clicks - expected_clicks) > greatest(5, click_band) + 1e-9
              THEN CASE WHEN clicks > expected_clicks THEN 'high' ELSE 'low' END END AS clicks_flag,
         CASE WHEN abs(spend - expected_spend) > greatest(5, spend_band) + 1e-9
              THEN CASE WHEN spend > expected_spend THEN 'high' ELSE 'low' END END AS spend_flag
  FROM banded WHERE dates - 7 >= since
)
SELECT job_id, dates, hours, CAST(clicks AS BIGINT), expected_clicks, clicks_flag, CAST(spend AS DOUBLE), expected_spend, spend_flag
FROM flagged WHERE clicks_flag IS NOT NULL OR spend_flag IS NOT NULL"""
