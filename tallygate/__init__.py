"""Spark jobs for governed reporting on payment data."""

__version__ = "0.1.0"
