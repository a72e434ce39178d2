"""A Spark data warehouse for a real-estate brokerage: feed ingestion, data integrity jobs, reports and models."""

__version__ = "0.1.0"
