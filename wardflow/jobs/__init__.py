"""Restartable batch jobs that compose operators and publish their results."""
