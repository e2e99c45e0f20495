"""Structured Streaming versions of the pipeline's stages."""
