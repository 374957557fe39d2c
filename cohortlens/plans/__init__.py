"""Named jobs over a folder of source tables, and the store for their outputs."""
