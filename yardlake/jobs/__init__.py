"""Jobs that write to the warehouse. All are safe to rerun, including after a failure."""
