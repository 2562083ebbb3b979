"""Jobs and reports built from the operators, over a folder of input tables."""
