"""Starfold: Spark jobs for a movie-rating site and a business directory."""

__version__ = "0.1.0"
