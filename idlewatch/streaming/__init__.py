"""Structured Streaming jobs that apply the batch logic to data as it arrives."""
