"""Models trained on the bar table: chart shapes, ranges, regimes, volatility and anomalies."""
