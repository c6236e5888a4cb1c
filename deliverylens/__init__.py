"""deliverylens: software-delivery analytics on Spark.

Loads version-control, tracker, CI/CD and incident data into canonical
tables, keeps them current with ordered upserts (batch and streaming) and
computes engineering metrics over them: build health, pull-request flow,
task stages, sprint and epic progress, and the four DORA measures.

Every job is a DataFrame-in, DataFrame-out function. Nothing collects data
to the driver; dates that bound a report come from an explicit ``as_of``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
