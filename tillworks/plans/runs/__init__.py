"""Runs of deployed jobs: outcomes, monitoring and reliability."""
