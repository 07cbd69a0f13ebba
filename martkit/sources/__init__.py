"""Reading inputs and storing tables."""
