"""Generic DataFrame operators, independent of the input feed schemas."""
