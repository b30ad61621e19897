WITH steps AS (
  SELECT unnest(['load_api_data', 'load_seeds', 'build_staging', 'check_staging',
                 'build_intermediate', 'check_intermediate', 'build_mart', 'check_mart']) AS step
), runs AS (SELECT run_id, min(run_date) AS run_date FROM refresh_run_events GROUP BY run_id),
s AS (
  SELECT run_id, step, count(DISTINCT attempt) AS attempts, max(attempt) AS last_attempt,
    min(recorded_at) FILTER (event = 'started') AS started_at
  FROM refresh_run_events GROUP BY run_id, step
), e AS (
  SELECT s.run_id, s.step, min(recorded_at) FILTER (event = 'succeeded') AS good, min(recorded_at) FILTER (event = 'failed') AS bad
  FROM s JOIN refresh_run_events r ON r.run_id = s.run_id AND r.step = s.step AND r.attempt = s.last_attempt
  GROUP BY s.run_id, s.step
)
SELECT run_id, step, run_date, coalesce(attempts, 0), started_at, coalesce(good, bad),
  CASE WHEN attempts IS NULL THEN 'not_run' WHEN good IS NOT NULL THEN 'succeeded' WHEN bad IS NOT NULL THEN 'failed' ELSE 'interrupted' END
FROM runs CROSS JOIN steps LEFT JOIN s USING (run_id, step) LEFT JOIN e USING (run_id, step)
