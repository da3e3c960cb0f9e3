"""Image processing inside Spark tasks: header parsing, pixel decoding and tensor conversion."""
