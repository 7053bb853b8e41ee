"""Detect random-subdomain floods and amplification abuse in DNS query logs with Spark."""

__version__ = "0.1.0"
