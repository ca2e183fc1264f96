"""Data quality profiles and audits for checking raw reviews before they are loaded."""
