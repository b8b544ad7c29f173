"""Structured Streaming jobs: incremental card file loads and live card reports.

Each job reads a folder (or one file) of Parquet input with `readStream`,
keeps its progress in a checkpoint folder, and writes every micro-batch
through a `BatchLog`, so a stop and restart at any point neither loses nor
repeats rows.
"""
