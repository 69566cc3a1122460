"""Card-fraud training, scoring and monitoring as Spark jobs."""

__version__ = "0.1.0"
