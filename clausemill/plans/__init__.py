"""Restartable batch jobs that compose operators end to end and persist their output."""
