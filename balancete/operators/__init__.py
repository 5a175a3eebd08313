"""DataFrame transformations from raw ledger lines and registry rows to facts and summaries."""
