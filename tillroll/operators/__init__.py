"""Relational and graph operators that preserve parallelism under data skew."""
