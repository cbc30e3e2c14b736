"""Property listings: outlier filtering, time on market, seasonality and slow-selling listings."""
