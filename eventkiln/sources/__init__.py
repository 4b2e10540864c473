"""Sources and sinks: table loading, text and CSV tables, change feeds, dimension snapshots, sinks."""
