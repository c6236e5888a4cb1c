"""Sources: table scans, raw sync output, endpoint calls and CI/CD events."""
