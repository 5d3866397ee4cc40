"""Statistical models of solar and wind resources: distributions, baselines, forecasts, regimes and fault scores."""
