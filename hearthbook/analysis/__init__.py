"""Spending, payment and wealth analyses used to explain or prepare insights."""
