"""Ready-made jobs. Each takes a session and a folder of Parquet tables
(``<folder>/<table>.parquet``) plus options, and returns a DataFrame."""
