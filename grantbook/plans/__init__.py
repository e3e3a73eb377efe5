"""Multi-step jobs that persist their output: rebuild, export, SQL views and incremental updates."""
