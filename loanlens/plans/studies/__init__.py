"""Studies that snapshot their inputs and keep every report as a table, and the load job."""
