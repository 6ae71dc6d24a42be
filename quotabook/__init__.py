"""Subscription billing and device quotas on Spark: reports, table maintenance and webhook processing."""
