"""Table loading, CSV, keyed-log codecs, streams and sinks."""
