"""Jobs and the standard runs of every query over a folder of input tables."""
