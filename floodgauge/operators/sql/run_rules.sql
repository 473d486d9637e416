-- The alert rule of each run's profile.
SELECT run_id,
       CASE WHEN profile = 'initial' THEN 500 ELSE 300 END AS threshold,
       CASE WHEN profile = 'initial' THEN 1 ELSE 3 END AS lookback,
       CASE WHEN profile = 'initial' THEN 60 ELSE 40 END AS served
FROM detector_runs
