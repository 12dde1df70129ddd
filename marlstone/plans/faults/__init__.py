"""Manufacturing fault jobs: data profiling, feature engineering and disposition models."""
