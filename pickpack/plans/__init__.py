"""The reports: pure functions from a :class:`~pickpack.Tables` bundle (and
parameters) to a lazy DataFrame, plus ``*_job(spark, path)`` entry points that
load the tables stored under ``path`` and run a report with its defaults."""
