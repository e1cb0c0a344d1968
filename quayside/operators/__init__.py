"""DataFrame operators that are independent of sources and sinks."""
