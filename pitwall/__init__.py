"""pitwall: Spark jobs that turn raw motor-racing files and lap record streams
into typed tables, a race-results fact table and a keyed lap table."""

__version__ = "0.1.0"
