"""Multi-step jobs: gated refresh and layer rebuilds, upserts, incremental summaries, point-in-time rebuilds."""
