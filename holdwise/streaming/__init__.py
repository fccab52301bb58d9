"""Structured Streaming forms of the jobs; each equals its batch form once the input is drained."""
