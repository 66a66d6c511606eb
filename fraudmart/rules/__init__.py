"""Fraud rules in corrected and parity modes, with their supporting lookups and transaction sequences."""
