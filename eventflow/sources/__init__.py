"""Table locations, message logs and the sinks that write them."""
