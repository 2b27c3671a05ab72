"""Structured Streaming versions of the intraday metrics, alerts and daily KPIs."""
