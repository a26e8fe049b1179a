"""Column functions: text normal forms, sketches and null tests."""
