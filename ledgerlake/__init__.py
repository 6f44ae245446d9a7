"""ledgerlake: a Spark batch and streaming engine that turns landed retail files
into bronze, silver and gold reporting tables with an audit trail."""

__version__ = "0.1.0"
