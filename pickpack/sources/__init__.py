"""Input tables: declared schemas, loading, and publication of results."""
