"""DataFrame -> DataFrame operators: cleaning, profiling, splits, features, models,
calibration, scoring and metrics."""
