"""Fit topic models on Spark, apply them to articles, and compare them."""
