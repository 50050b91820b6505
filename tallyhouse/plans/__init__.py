"""End-to-end pipelines that combine loads and mart builds, for use as scheduler entry points."""
