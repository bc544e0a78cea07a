"""Reports over baskets, units and the catalogue. Each takes DataFrames
and returns a lazy DataFrame."""
