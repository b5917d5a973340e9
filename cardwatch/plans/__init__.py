"""Ready-made jobs: each function takes a session and the folder holding the
Parquet tables (plus parameters) and returns a lazy DataFrame."""
