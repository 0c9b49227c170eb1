"""Fraud, data quality and know-your-customer (KYC) analytics on payment data."""
