"""Inputs and the prediction log: CSV uploads and inbox drops, the Parquet log."""
