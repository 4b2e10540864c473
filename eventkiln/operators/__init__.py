"""DataFrame-to-DataFrame operators: ingest, watermarks, windows, sequences, joins, sketches."""
