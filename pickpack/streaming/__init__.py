"""Structured Streaming versions of the reports, fed by consignment (and
consignment line) version rows as they arrive."""
