"""Build, sweep and repair jobs that combine operators with reads and writes."""
