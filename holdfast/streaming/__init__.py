"""Structured Streaming jobs that update features, totals and scores as files arrive."""
