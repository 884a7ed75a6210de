"""Sources and sinks: typed reads, validation, gated appends, versioned replaces and CSV export."""
