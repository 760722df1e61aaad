"""DataFrame operators: series windows and positions, aggregates, labels,
feature vectors, models and backtest reports."""
