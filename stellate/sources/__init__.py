"""Raw sources (declared schemas, readers) and sinks (full refresh, append, history store)."""
