"""Models trained on the event history: propensity, forecasts, segments, recommendations and outliers."""
