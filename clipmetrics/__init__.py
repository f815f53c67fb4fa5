"""Spark jobs for short-video engagement data.

Stored platform payloads become tables of videos, creators, sounds, hashtags,
comments and playlists; cohorts of videos are followed over time to measure
growth, in batch or as a stream; post tables are profiled; and features,
models and scores predicting how far a post spreads are built on DataFrames
and ``pyspark.ml``.
"""
