"""Named jobs over a folder of feeds, exports and reference SQL."""
