"""Source table readers and storage for job output tables."""
