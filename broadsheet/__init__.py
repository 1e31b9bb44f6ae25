"""Find the main topics of a news archive, and the articles that best represent them, with Spark."""

__version__ = "0.1.0"
