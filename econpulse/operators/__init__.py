"""Generic DataFrame operators. Unless documented, none assumes a key's rows fit in one task."""
