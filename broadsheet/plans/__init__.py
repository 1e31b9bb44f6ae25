"""Jobs that read from and write to storage. Each takes its paths as arguments and is safe to rerun."""
