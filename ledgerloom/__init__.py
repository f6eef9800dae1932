"""Ledgerloom: ingest, decode and analyse token transactions of EVM chains on Apache Spark."""

__version__ = "0.1.0"
