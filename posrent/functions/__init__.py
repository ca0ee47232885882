"""Column expressions shared by the operators: dates, text, money and payloads."""
