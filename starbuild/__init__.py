"""Spark jobs that build, maintain and analyse a star schema from a music app's JSON feeds."""

__version__ = "0.1.0"
