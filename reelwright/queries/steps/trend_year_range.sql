SELECT * FROM ${time_trend_analysis}
