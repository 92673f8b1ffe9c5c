"""Output sinks and their readers: datasets, reject logs and catalog tables."""
