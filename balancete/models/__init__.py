"""Models trained on the ledger and registry: peer groups, segmentation, forecasting, risk and entity resolution."""
