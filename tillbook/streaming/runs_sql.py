"""Independent DuckDB reference query for the final run statuses, used in tests to verify the stream."""

from tillbook.plans.runs_sql import CURRENT_RUNS

CONSOLE_STATUSES = f"""
SELECT job_id, status, started_at, finished_at, ready_for_prediction, log,
       (status = 'SUCCESS' AND ready_for_prediction) IS TRUE AS gate_open
FROM ({CURRENT_RUNS})
"""
