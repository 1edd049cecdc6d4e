"""Data quality checks and imputation for the wide diaries table, ahead of reporting."""
