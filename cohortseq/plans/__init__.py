"""End-to-end jobs: each reads the cohort tables from a folder and returns a DataFrame."""
