"""Tests for the corpus operators. All texts, chat turns and vectors built here are synthetic."""
