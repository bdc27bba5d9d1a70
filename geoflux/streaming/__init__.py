"""Structured Streaming jobs: live minute residuals, live decomposition and hourly K."""
