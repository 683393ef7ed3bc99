"""Runnable jobs: each function takes ``(spark, root)``, loads the cohort tables
stored under ``root`` and returns the report DataFrame of one job."""
