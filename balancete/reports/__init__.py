"""Reports on growth, states and insurers. Each takes fact rows or their subtotals and returns a DataFrame."""
