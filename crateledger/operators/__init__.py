"""Table-to-table transforms of the warehouse, one module per layer."""
