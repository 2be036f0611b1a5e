-- uses: daily_forecasts
SELECT * EXCLUDE (run_date),
       CASE WHEN run_date = TIMESTAMP '{run_ts}' THEN TIMESTAMP '{run_ts_replay}' ELSE run_date END
         AS run_date
FROM daily_forecasts
