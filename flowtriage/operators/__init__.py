"""DataFrame operators of the triage pipeline."""
