"""Email deliverability analysis, from message acceptance to delivery."""
