"""Whole jobs. Every job takes a SparkSession and the folder holding the input tables."""
