"""Table readers, the feed stream source, sinks and the bucket store."""
