"""Multi-step pipelines that read raw input and publish their results to a store."""
