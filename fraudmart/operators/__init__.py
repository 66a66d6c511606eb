"""Generic DataFrame operators that are independent of the banking domain and robust to data skew."""
