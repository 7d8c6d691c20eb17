"""The incremental load as a Structured Streaming query over delivered batch files."""
