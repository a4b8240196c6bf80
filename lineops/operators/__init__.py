"""DataFrame-to-DataFrame operators: quality checks, series, reports, rankings, alerts, forecasts."""
