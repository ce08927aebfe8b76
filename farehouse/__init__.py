"""Farehouse: load, validate and analyse airline fare records with Apache Spark."""

__version__ = "0.1.0"
