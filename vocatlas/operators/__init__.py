"""Domain-free DataFrame operators; column names are always arguments."""
