"""Data quality audits for raw files, readings, time series and the live feed."""
