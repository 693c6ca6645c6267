"""PySpark jobs that load, validate, report on and model cumulative epidemic counts.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
the readers, writers and persisted state. ``plans`` composes them into batch jobs and ``streaming``
into Structured Streaming jobs.
"""

__version__ = "0.1.0"
