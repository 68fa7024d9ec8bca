"""File-stream jobs: landed text files read with Structured Streaming, micro-batch sinks that are safe to
replay, checkpointed progress and per-key state."""
