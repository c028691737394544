"""DataFrame-to-DataFrame operators: cleaning, sale lines, stock, reports, profiling, forecasts."""
