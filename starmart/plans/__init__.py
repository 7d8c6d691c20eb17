"""Jobs composed from the operators: cleaning, full load, star build, reports, incremental loads."""
