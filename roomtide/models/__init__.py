"""Models built on historical data: peer groups, room types, forecasts, outliers and root causes."""
