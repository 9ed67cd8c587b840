"""Incremental versions of counting jobs over feeds read as streams."""
