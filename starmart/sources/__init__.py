"""Sources and sinks: landed CSV lines, clean CSV, quarantine, versioned tables."""
