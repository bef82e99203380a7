"""Link analysis over wiki revision histories, built from Spark DataFrame operators."""

__version__ = "0.1.0"
