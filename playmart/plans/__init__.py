"""Jobs: read inputs, run operators, write and read back warehouse tables."""
