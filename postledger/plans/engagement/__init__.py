"""Recipient engagement analysis based on opens and clicks."""
