"""Column functions: sale times, money and sale messages."""
