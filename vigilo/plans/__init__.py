"""Jobs: compositions of operators over named tables, ready to run on a cluster."""
