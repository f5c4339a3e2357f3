"""Column-level functions: keys, time, money and calendar attributes."""
