"""Exploratory analysis: cleaning raw reviews and computing chart data."""
