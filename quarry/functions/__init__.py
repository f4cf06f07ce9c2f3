"""Column expressions shared by the operators: money, dates, numbers and text classes."""
