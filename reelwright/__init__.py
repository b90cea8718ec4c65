"""Reelwright: ingest, clean and analyse a movie catalog on Apache Spark."""

__version__ = "0.1.0"
