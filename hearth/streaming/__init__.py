"""Structured Streaming jobs that keep curated exams and monthly rates current."""
