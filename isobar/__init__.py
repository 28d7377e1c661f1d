"""Ensemble weather-forecast tables, selection and map analysis on Spark."""
