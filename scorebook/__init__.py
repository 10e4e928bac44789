"""Spark pipelines that turn dated baseball play-by-play CSV snapshots into validated tables, reports and models."""

__version__ = "0.1.0"
