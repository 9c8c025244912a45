"""Reports over listings and price histories; each takes DataFrames and returns one."""
