"""Jobs: the pipeline's operators wired to source and output tables."""
