"""Ticket sales: order ingestion and cleaning, demand, leaderboards and device comparison."""
