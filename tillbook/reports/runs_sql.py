"""Independent DuckDB SQL implementations of the run reports, used as a reference in tests."""

from tillbook.plans.runs_sql import CURRENT_RUNS

DAILY_RUN_HEALTH = f"""
SELECT timezone('UTC', started_at)::DATE AS run_day, kind, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status NOT IN ('SUCCESS', 'FAILED')) AS unfinished,
       median(duration) AS median_seconds, max(duration) AS max_seconds,
       count(*) FILTER (duration > 1200) AS over_limit
FROM (SELECT *, CASE WHEN status IN ('SUCCESS', 'FAILED') AND finished_at >= started_at
                     THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS duration
      FROM ({CURRENT_RUNS}))
GROUP BY ALL
"""

OVERDUE_RUNS = f"""
WITH aged AS (
    SELECT *, epoch_us(greatest((SELECT max(started_at) FROM job_runs), (SELECT max(finished_at) FROM job_runs),
                                (SELECT max(event_time) FROM run_events))) - epoch_us(started_at) AS age
    FROM ({CURRENT_RUNS})
)
SELECT job_id, shop_id, status, started_at, age // 1000000 AS age_seconds,
       (SELECT min(upload_id) FROM uploads WHERE uploads.job_id = aged.job_id) AS upload_id
FROM aged WHERE status NOT IN ('SUCCESS', 'FAILED') AND age > 1200000000
"""

ERRORS_BY_CAUSE = f"""
SELECT lower(trim(split_part(line[8:], ':', 1), ' ')) AS cause, count(*) AS errors, count(DISTINCT job_id) AS runs,
       count(DISTINCT shop_id) AS shop_count, count(DISTINCT job_id) FILTER (status = 'SUCCESS') AS recovered_runs
FROM (SELECT job_id, shop_id, status, unnest(string_split(log, chr(10))) AS line FROM ({CURRENT_RUNS}))
WHERE starts_with(line, 'ERROR: ') GROUP BY ALL
"""

RUNS_MISSING_WEATHER = rf"""
SELECT job_id, shop_id, sale_days, weather_days, sale_days - weather_days AS missing_days
FROM (SELECT *, [l[12:]::INT FOR l IN lines IF regexp_full_match(l, 'sale days: \d{{1,9}}')][-1] AS sale_days,
                [l[15:]::INT FOR l IN lines IF regexp_full_match(l, 'weather days: \d{{1,9}}')][-1] AS weather_days
      FROM (SELECT *, string_split(log, chr(10)) AS lines FROM ({CURRENT_RUNS})))
WHERE status = 'SUCCESS' AND ready_for_prediction AND weather_days < sale_days
"""
