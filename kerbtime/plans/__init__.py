"""Multi-step jobs that write tables: loads, builds and incremental updates."""
