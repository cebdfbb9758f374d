"""Multi-step pipelines that read, encrypt and publish data, and record run metadata."""
