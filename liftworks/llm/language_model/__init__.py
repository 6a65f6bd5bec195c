"""A smoothed n-gram language model stored as memory-mapped Elias-Fano tries."""
