"""Independent DuckDB SQL reference implementation of the ledger jobs, used to verify them in tests."""

CURRENT_RUNS = """
SELECT job_id, shop_id, kind, started_by,
       coalesce(e.started_at, r.started_at) AS started_at, coalesce(e.finished_at, r.finished_at) AS finished_at,
       coalesce(e.last_status, r.status) AS status, coalesce(coalesce(r.log, '') || e.added, r.log) AS log,
       coalesce(e.last_ready, r.ready_for_prediction) AS ready_for_prediction
FROM job_runs r
LEFT JOIN (
    SELECT job_id,
           last(event_time ORDER BY seq) FILTER (status = 'RUNNING') AS started_at,
           last(event_time ORDER BY seq) FILTER (status IN ('SUCCESS', 'FAILED')) AS finished_at,
           last(status ORDER BY seq) FILTER (status IN ('RUNNING', 'SUCCESS', 'FAILED')) AS last_status,
           last(ready ORDER BY seq) FILTER (ready IS NOT NULL) AS last_ready,
           string_agg(message || chr(10), '' ORDER BY seq) AS added
    FROM (SELECT DISTINCT * FROM run_events) GROUP BY job_id
) e USING (job_id)
"""

RUN_GATES = f"""
SELECT job_id, shop_id, status, ready_for_prediction,
       CASE WHEN status = 'FAILED' THEN 'failed' WHEN status = 'SUCCESS' AND ready_for_prediction THEN 'open'
            ELSE 'waiting' END AS gate
FROM ({CURRENT_RUNS})
"""

UPLOAD_RUN_STATUSES = """
SELECT upload_id, job_id, status IS NOT NULL AS run_found, status, ready_for_prediction,
       replace(strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS started_at,
       replace(strftime(timezone('UTC', finished_at), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS finished_at,
       log
FROM uploads LEFT JOIN job_runs USING (job_id)
"""
