"""Full and incremental loads from input files into the raw, silver and gold layers."""
