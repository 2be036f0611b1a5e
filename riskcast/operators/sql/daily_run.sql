-- uses: daily_forecasts
SELECT * FROM daily_forecasts
