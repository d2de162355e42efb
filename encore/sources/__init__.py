"""Topic sources, strict JSON decoding, encoding and sinks."""
